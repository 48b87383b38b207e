"""DuckDB reference SQL for ``queries.features``."""

from tallycast.queries.common_sql import ARCHIVE, vote_share_sql
from tallycast.queries.standings_sql import PARTY_STRENGTH, STANDINGS

_CURRENT_KEYS = "SELECT constituency, party FROM keyed WHERE year = 2021"
_NOMINATED_KEYS = """
SELECT DISTINCT constituency, party FROM nominations
WHERE constituency IS NOT NULL AND party IS NOT NULL"""

_SWING = """
votes_cur - votes_prev AS vote_change_abs,
if(votes_prev > 0, ((votes_cur - votes_prev) / votes_prev) * 100, 100) AS vote_change_pct,
vote_share_cur - vote_share_prev AS vote_share_change"""


def _period_columns_sql(period: str) -> str:
    return f"""
    coalesce({period}.votes, 0) AS votes_{period},
    coalesce({period}.total_votes, 0) AS total_votes_{period},
    {vote_share_sql(period + ".")} AS vote_share_{period},
    coalesce(party = {period}.winning_party, false)::INT AS was_winner_{period},
    ({period}.votes IS NOT NULL)::INT AS contested_{period}"""


def _history(keys_sql: str) -> str:
    return f"""
    WITH {ARCHIVE}
    SELECT constituency, party, {_period_columns_sql("prev")}, {_period_columns_sql("cur")}
    FROM ({keys_sql})
    LEFT JOIN (FROM keyed WHERE year = 2016) prev USING (constituency, party)
    LEFT JOIN (FROM keyed WHERE year = 2021) cur USING (constituency, party)"""


ALIGNED_PERIODS = f"""
SELECT *, was_winner_prev + was_winner_cur AS consecutive_wins FROM ({_history(_CURRENT_KEYS)})"""

NOMINEE_HISTORY = _history(_NOMINATED_KEYS)

VOTE_SWING = f"SELECT constituency, party, {_SWING} FROM ({ALIGNED_PERIODS})"

TURNOUT_CHANGE = f"""
WITH {ARCHIVE}, totals AS (
    SELECT constituency, year, max(total_votes) AS total FROM complete GROUP BY ALL)
SELECT c.constituency, p.total AS total_votes_prev, c.total AS total_votes_cur,
       if(p.total > 0, ((c.total - p.total) / p.total) * 100, 0) AS turnout_change
FROM totals c LEFT JOIN totals p ON p.constituency = c.constituency AND p.year = 2016
WHERE c.year = 2021"""

CANDIDACY_STRENGTH = f"""
WITH {ARCHIVE}
SELECT constituency, party, seats_won AS party_seats_won_cur,
       contested AS party_contested_constituencies_cur, avg_vote_share AS party_avg_vote_share_cur,
       count(*) FILTER (party = winning_party) AS local_seats_won, count(*) AS local_contested,
       avg({vote_share_sql()}) AS local_avg_vote_share
FROM complete JOIN ({PARTY_STRENGTH}) USING (party) WHERE year = 2021 GROUP BY ALL"""


def _features_sql(keys_sql: str) -> str:
    return f"""
    WITH standings AS (FROM ({STANDINGS}) WHERE year = 2021), contests AS (
        SELECT constituency, count(*) AS field, max(winner_vote_share) AS winner_share,
               max(votes) AS top_votes
        FROM standings GROUP BY constituency
    ), best AS (
        SELECT constituency, party, min(contest_rank) AS place,
               arg_min(margin_votes, contest_rank) AS margin
        FROM standings GROUP BY ALL)
    SELECT h.*, {_SWING}, was_winner_prev + was_winner_cur AS consecutive_wins,
           coalesce(field, 0) AS num_parties_cur,
           coalesce(winner_share, 0) AS winner_vote_share_cur,
           coalesce(t.turnout_change, 0) AS turnout_change,
           coalesce(seats_won, 0) AS party_seats_won_cur,
           coalesce(contested, 0) AS party_contested_constituencies_cur,
           coalesce(avg_vote_share, 0) AS party_avg_vote_share_cur,
           coalesce(place, field + 1, 99) AS rank_cur,
           coalesce(margin, -top_votes, 0) AS margin_votes,
           (party_seats_won_cur >= 5)::INT AS is_major_party,
           (party IN (SELECT party FROM party_groups WHERE group_name = 'national'))::INT
               AS is_national_party,
           (party IN (SELECT party FROM party_groups WHERE group_name = 'regional'))::INT
               AS is_regional_party
    FROM ({_history(keys_sql)}) h
    LEFT JOIN contests USING (constituency)
    LEFT JOIN best USING (constituency, party)
    LEFT JOIN (SELECT constituency, turnout_change FROM ({TURNOUT_CHANGE})) t USING (constituency)
    LEFT JOIN ({PARTY_STRENGTH}) USING (party)"""


_LABELS = f"WITH {ARCHIVE} SELECT constituency, party, winning_party FROM keyed WHERE year = 2021"

LABELLED_FEATURES = f"""
SELECT * FROM ({_features_sql(_CURRENT_KEYS)}) JOIN ({_LABELS}) USING (constituency, party)"""

NOMINEE_FEATURES = _features_sql(_NOMINATED_KEYS)

NOMINEE_LOCAL_FEATURES = f"""
SELECT f.* REPLACE (
    coalesce(local_seats_won, 0) AS party_seats_won_cur,
    coalesce(local_contested, 0) AS party_contested_constituencies_cur,
    coalesce(local_avg_vote_share, 0) AS party_avg_vote_share_cur,
    if(num_parties_cur = 1 AND was_winner_cur = 1, 0, margin_votes) AS margin_votes,
    coalesce(local_seats_won >= 5, false)::INT AS is_major_party)
FROM ({NOMINEE_FEATURES}) f
LEFT JOIN ({CANDIDACY_STRENGTH}) s ON s.constituency = f.constituency AND s.party = f.party"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT true AS is_training, COLUMNS(* EXCLUDE (constituency, party))::DOUBLE
    FROM ({_features_sql(_CURRENT_KEYS)})
    UNION ALL
    SELECT false, COLUMNS(* EXCLUDE (constituency, party))::DOUBLE FROM ({NOMINEE_FEATURES}))
SELECT feature_name, avg(figure) FILTER (is_training) AS mean_training,
       stddev_pop(figure) FILTER (is_training) AS stddev_training,
       avg(figure) FILTER (NOT is_training) AS mean_scoring,
       stddev_pop(figure) FILTER (NOT is_training) AS stddev_scoring,
       (mean_scoring - mean_training) / nullif(stddev_training, 0) AS shift
FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (is_training)) INTO NAME feature_name VALUE figure)
GROUP BY feature_name HAVING count(DISTINCT is_training) = 2"""

PARTY_FLAGS = f"""
SELECT constituency, party, is_major_party, is_national_party, is_regional_party
FROM ({LABELLED_FEATURES})"""

CLASS_DISTRIBUTION = f"""
SELECT winning_party, count(*) AS n_rows,
       row_number() OVER (ORDER BY count(*) DESC, winning_party) AS class_rank
FROM ({_LABELS}) GROUP BY winning_party"""

LABEL_CODES = f"""
WITH texts AS (
    SELECT DISTINCT unnest(['constituency', 'party', 'target']) AS encoder_name,
                    unnest([constituency, party, winning_party]) AS label_text
    FROM ({_LABELS}))
SELECT *, row_number() OVER (PARTITION BY encoder_name ORDER BY label_text) - 1 AS label_code
FROM texts"""

_CODE_JOINS = """
LEFT JOIN codes c ON c.encoder_name = 'constituency' AND c.label_text = constituency
LEFT JOIN codes p ON p.encoder_name = 'party' AND p.label_text = party"""

NOMINEE_CODES = f"""
WITH codes AS ({LABEL_CODES})
SELECT constituency, party, c.label_code AS constituency_encoded, p.label_code AS party_encoded,
       if(c.label_code IS NULL, if(p.label_code IS NULL, 'unseen_both', 'unseen_constituency'),
          if(p.label_code IS NULL, 'unseen_party', 'known')) AS encoding_status
FROM ({_NOMINATED_KEYS}) {_CODE_JOINS}"""

ENCODED_LABELS = f"""
SELECT constituency, party, label_code AS target_encoded, winning_party
FROM ({_LABELS}) JOIN ({LABEL_CODES}) ON encoder_name = 'target' AND label_text = winning_party"""

INPUT_VECTORS = f"""
WITH codes AS ({LABEL_CODES})
SELECT constituency, party, [
           c.label_code, p.label_code, votes_prev, total_votes_prev, vote_share_prev,
           was_winner_prev, contested_prev, votes_cur, total_votes_cur, vote_share_cur,
           was_winner_cur, contested_cur, vote_change_abs, vote_change_pct, vote_share_change,
           consecutive_wins, num_parties_cur, winner_vote_share_cur, turnout_change,
           party_seats_won_cur, party_contested_constituencies_cur, party_avg_vote_share_cur,
           rank_cur, margin_votes, is_major_party, is_national_party, is_regional_party
       ]::DOUBLE[] AS features,
       t.label_code AS target_encoded
FROM ({LABELLED_FEATURES}) {_CODE_JOINS}
JOIN codes t ON t.encoder_name = 'target' AND t.label_text = winning_party"""

CLASS_WEIGHTS = f"""
WITH sizes AS ({CLASS_DISTRIBUTION}), claims AS (
    SELECT winning_party, sum(n_rows) OVER () AS pool, (pool + 4) // 5 AS wanted,
           n_rows * wanted // pool AS whole, n_rows * wanted % pool AS remainder
    FROM sizes WHERE n_rows > 1
), quotas AS (
    SELECT winning_party,
           whole + (row_number() OVER (ORDER BY remainder DESC, winning_party)
                    <= wanted - sum(whole) OVER ())::INT AS n_test
    FROM claims)
SELECT winning_party, (n_rows - coalesce(n_test, 0))::BIGINT AS n_train,
       sum(n_train) OVER () / (count(*) OVER () * n_train) AS class_weight
FROM sizes LEFT JOIN quotas USING (winning_party)"""

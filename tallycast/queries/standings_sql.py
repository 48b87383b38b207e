"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``queries.standings``."""

from tallycast.queries.common_sql import ARCHIVE, LATEST, vote_share_sql

COUNTED_WINNERS = f"""
WITH {LATEST}
SELECT constituency, year, party AS winning_party, votes AS winning_votes,
       count(*) OVER (PARTITION BY constituency, year, votes) AS n_tied
FROM latest
QUALIFY row_number() OVER (PARTITION BY constituency, year ORDER BY votes DESC, party) = 1"""

COUNTED_RESULTS = f"""
WITH {LATEST}
SELECT constituency, year, party, votes, total_votes,
       first(party) OVER (
           PARTITION BY constituency, year ORDER BY votes DESC, party) AS winning_party
FROM latest"""

POSTAL_UPSETS = f"""
WITH {LATEST}, machine AS (
    SELECT * FROM latest QUALIFY row_number() OVER (
        PARTITION BY constituency, year ORDER BY machine_votes DESC, party) = 1
), overall AS (
    SELECT * FROM latest QUALIFY row_number() OVER (
        PARTITION BY constituency, year ORDER BY votes DESC, party) = 1)
SELECT constituency, year, m.party AS machine_leader, o.party AS winning_party,
       m.machine_votes - o.machine_votes AS machine_lead, o.votes - m.votes AS final_lead
FROM machine m JOIN overall o USING (constituency, year) WHERE m.party <> o.party"""

WITHDRAWN_VOTES = f"""
WITH {LATEST}
SELECT constituency, year, party,
       max(coalesce(evm_votes, 0) + coalesce(postal_votes, 0)) AS peak_votes, votes,
       peak_votes - votes AS withdrawn
FROM count_updates JOIN latest USING (constituency, year, party)
GROUP BY constituency, year, party, votes HAVING withdrawn > 0"""

STANDINGS = f"""
WITH {ARCHIVE}
SELECT constituency, year, row_number() OVER w AS contest_rank, party, votes,
       (votes / nullif(total_votes, 0)) * 100 AS vote_share, count(*) OVER w AS num_parties,
       coalesce(max(if(party = winning_party, vote_share, NULL)) OVER w, 0) AS winner_vote_share,
       if(party = winning_party, first(votes) OVER w - coalesce(nth_value(votes, 2) OVER w, 0),
          votes - first(votes) OVER w) AS margin_votes
FROM complete
WINDOW w AS (
    PARTITION BY constituency, year ORDER BY votes DESC, party, total_votes DESC, winning_party
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

WINNING_MARGINS = f"""
WITH {ARCHIVE}
SELECT constituency, party AS leading_party, votes,
       (votes / nullif(total_votes, 0)) * 100 AS vote_share, lead(party) OVER w AS runner_up_party,
       votes - coalesce(lead(votes) OVER w, 0) AS margin_votes
FROM keyed WHERE year = 2021
WINDOW w AS (PARTITION BY constituency ORDER BY votes DESC, party)
QUALIFY row_number() OVER w = 1"""

SEAT_FLOWS = f"""
WITH {ARCHIVE}, leaders AS (
    SELECT constituency, year, first(party ORDER BY votes DESC, party) AS leader
    FROM complete GROUP BY ALL)
SELECT b.year, a.leader AS from_party, b.leader AS to_party, count(*) AS seats,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY b.year, a.leader) AS pct_of_defended
FROM leaders a JOIN leaders b ON a.constituency = b.constituency AND a.year = b.year - 5
GROUP BY 1, 2, 3"""

CONSTITUENCY_SWINGS = f"""
WITH {ARCHIVE}
SELECT constituency, sum(abs({vote_share_sql("c.")} - {vote_share_sql("p.")})) / 2 AS volatility,
       first(party ORDER BY p.votes DESC NULLS LAST, party) AS leader_prev,
       first(party ORDER BY c.votes DESC NULLS LAST, party) AS leader_cur,
       (leader_prev <> leader_cur)::INT AS changed_hands
FROM (FROM keyed WHERE year = 2016) p
FULL JOIN (FROM keyed WHERE year = 2021) c USING (constituency, party)
GROUP BY constituency HAVING count(p.votes) > 0 AND count(c.votes) > 0"""

PARTY_STRENGTH = f"""
WITH {ARCHIVE}
SELECT party, count(*) FILTER (party = winning_party) AS seats_won, count(*) AS contested,
       avg({vote_share_sql()}) AS avg_vote_share
FROM complete WHERE year = 2021 GROUP BY party"""

PARTY_TRENDS = f"""
WITH {ARCHIVE}, totals AS (
    SELECT year, party, count(*) AS contested, list(constituency) AS places,
           count(*) FILTER (party = winning_party) AS seats_won, sum(k.votes)::BIGINT AS votes,
           100 * sum(k.votes) / nullif(sum(sum(k.votes)) OVER (PARTITION BY year), 0) AS vote_share
    FROM keyed k GROUP BY year, party
), paired AS (
    SELECT c.*, if(c.year - 5 IN (SELECT year FROM totals), 1, NULL) AS comparable,
           coalesce(p.seats_won, 0) AS seats_before, coalesce(p.contested, 0) AS contested_before,
           if(p.party IS NULL, 0, p.vote_share) AS share_before,
           len(list_intersect(c.places, coalesce(p.places, []))) AS retained
    FROM totals c LEFT JOIN totals p ON p.party = c.party AND p.year = c.year - 5)
SELECT year, party, contested, seats_won, votes, vote_share,
       comparable * (seats_won - seats_before) AS seat_change,
       comparable * (vote_share - share_before) AS share_change,
       comparable * (contested - retained) AS n_entered,
       comparable * (contested_before - retained) AS n_left
FROM paired"""

# Scale votes by 100 and by the other parties' total to keep the arithmetic in integers.
SEATS_UNDER_SWING = f"""
WITH {ARCHIVE}, field AS (
    SELECT constituency, party, votes::HUGEINT AS votes,
           sum(votes) OVER w - votes AS others, min(votes) OVER w AS fewest
    FROM keyed WHERE year = 2021 WINDOW w AS (PARTITION BY constituency)
), moved AS (
    SELECT *, others > 0 AND fewest >= 0 AS moves,
           least(greatest((votes + others) * swing, -100 * votes), 100 * others) AS hundredths
    FROM field, range(-10, 11) AS swings(swing)
), leaders AS (
    SELECT m.party, swing, f.party AS leader
    FROM moved m JOIN field f USING (constituency)
    QUALIFY row_number() OVER (
        PARTITION BY constituency, m.party, swing
        ORDER BY CASE WHEN NOT moves THEN f.votes
                      WHEN f.party = m.party THEN (100 * f.votes + hundredths) * m.others
                      ELSE f.votes * (100 * m.others - hundredths) END DESC, f.party) = 1
), tallied AS (
    SELECT party, swing, count(*) FILTER (leader = party) AS seats FROM leaders GROUP BY ALL)
SELECT party, swing::INTEGER AS swing_points, seats,
       seats - max(if(swing = 0, seats, NULL)) OVER (PARTITION BY party) AS seat_change
FROM tallied"""

"""DuckDB reference SQL for ``queries.archive``."""

from tallycast.queries.common_sql import ARCHIVE

TABLE_PROFILE = """
SELECT count(*) AS n_rows,
       6 * count(*) - count(constituency) - count(year) - count(party) - count(votes)
           - count(total_votes) - count(winning_party) AS n_null_cells,
       coalesce(array_to_string(list_sort(list(DISTINCT year)), ','), '') AS year_list,
       count(DISTINCT constituency) AS n_constituencies, count(DISTINCT party) AS n_parties
FROM contest_results"""

PERIOD_PROFILE = """
SELECT year, count(*) AS n_rows, count(DISTINCT constituency) AS n_constituencies,
       count(DISTINCT party) AS n_parties
FROM contest_results GROUP BY year"""

FIRST_ROWS = """
SELECT * FROM contest_results
ORDER BY year, constituency, party, votes NULLS FIRST, total_votes NULLS FIRST,
         winning_party NULLS FIRST
LIMIT 10"""

EXCESS_VOTES = """
SELECT *, votes - total_votes AS excess_votes FROM contest_results WHERE votes > total_votes"""

DEDUPLICATED_RESULTS = f"""
WITH {ARCHIVE}
SELECT * FROM keyed
JOIN (SELECT constituency, year, party, count(*) AS n_rows FROM complete GROUP BY ALL)
USING (constituency, year, party)"""

CONTEST_AUDIT = f"""
WITH {ARCHIVE}, leaders AS (
    SELECT constituency, year, list(party) AS parties FROM (
        SELECT * FROM complete QUALIFY votes = max(votes) OVER (PARTITION BY constituency, year))
    GROUP BY ALL
), figures AS (
    SELECT constituency, year, count(*) AS n, count(*) - count(DISTINCT party) AS repeated,
           count(DISTINCT total_votes) AS totals, sum(votes) - max(total_votes) AS excess,
           count(*) FILTER (NOT list_contains(parties, winning_party)) AS wrong
    FROM complete JOIN leaders USING (constituency, year) GROUP BY ALL)
SELECT constituency, year, n_all - coalesce(n, 0) AS n_null_rows,
       coalesce(repeated, 0) AS n_repeated_rows, coalesce(totals, 0) AS n_totals,
       greatest(coalesce(excess, 0), 0)::BIGINT AS excess_votes,
       coalesce(wrong, 0) AS n_wrong_winner_rows
FROM (SELECT constituency, year, count(*) AS n_all FROM contest_results GROUP BY ALL)
LEFT JOIN figures USING (constituency, year)
WHERE n_totals > 1 OR n_null_rows + n_repeated_rows + excess_votes + n_wrong_winner_rows > 0"""

# CTE over names(constituency, years): all ordered pairs with edit distance 1 and no year in common.
# Such names share a prefix and suffix around a single substituted, inserted or deleted character.
_RESPELLING_EDGES = """
gaps AS (
    SELECT constituency, years, left(constituency, kept) AS head,
           substr(constituency, kept + 1 + width) AS tail
    FROM (SELECT *, unnest([0, 1]) AS width
          FROM (SELECT *, unnest(range(length(constituency) + 1)) AS kept FROM names))
), links AS MATERIALIZED (
    SELECT DISTINCT a.constituency, b.constituency AS other
    FROM gaps a JOIN gaps b USING (head, tail) WHERE NOT list_has_any(a.years, b.years)
)"""

UNMATCHED_NAMES = f"""
WITH names AS (
    SELECT constituency, list(DISTINCT year) AS years FROM contest_results
    WHERE year IN (2016, 2021) GROUP BY constituency HAVING count(DISTINCT year) = 1
), {_RESPELLING_EDGES}
SELECT constituency, years[1] AS only_in_year, count(other) AS n_candidates,
       min(other) AS suggested_name
FROM names LEFT JOIN links USING (constituency) GROUP BY ALL"""

NAME_CLUSTERS = f"""
WITH RECURSIVE names AS (
    SELECT constituency, list(DISTINCT year) AS years FROM contest_results GROUP BY constituency
), {_RESPELLING_EDGES}, reached AS (
    SELECT constituency, constituency AS other FROM names
    UNION
    SELECT r.constituency, l.other FROM reached r JOIN links l ON l.constituency = r.other)
SELECT r.constituency, first(other ORDER BY list_max(years) DESC, other) AS canonical_name,
       count(*) AS n_spellings, len(list_distinct(flatten(list(years)))) AS n_years
FROM reached r JOIN names n ON n.constituency = r.other GROUP BY r.constituency"""

RESULTS_WITH_CANONICAL_NAMES = f"""
WITH named AS (
    SELECT r.*, canonical_name
    FROM contest_results r JOIN ({NAME_CLUSTERS}) f ON f.constituency = r.constituency
), ambiguous AS (
    SELECT canonical_name FROM named
    GROUP BY canonical_name, year HAVING count(DISTINCT constituency) > 1)
SELECT * EXCLUDE (canonical_name) REPLACE (
    if(canonical_name IN (FROM ambiguous), constituency, canonical_name) AS constituency)
FROM named"""

RESULTS_AFTER_CSV = """
SELECT nullif(constituency, '') AS constituency, year, nullif(party, '') AS party, votes,
       total_votes, nullif(winning_party, '') AS winning_party
FROM contest_results"""

MERGED_RESULTS = f"""
WITH {ARCHIVE}, fresh AS (
    SELECT *, coalesce(evm_votes, 0) + coalesce(postal_votes, 0) AS votes
    FROM count_updates WHERE total_votes IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY constituency, year, party ORDER BY reported_at DESC, update_id DESC) = 1
), merged AS (
    SELECT constituency, year, party, coalesce(f.votes, k.votes) AS votes,
           coalesce(f.total_votes, k.total_votes) AS total_votes, winning_party,
           CASE WHEN f.votes IS NULL THEN 'kept' WHEN k.votes IS NULL THEN 'inserted'
                ELSE 'updated' END AS merge_action
    FROM keyed k FULL JOIN fresh f USING (constituency, year, party))
SELECT * REPLACE (if(
    bool_and(merge_action = 'kept') OVER (PARTITION BY constituency, year),
    winning_party,
    first(party) OVER (PARTITION BY constituency, year ORDER BY votes DESC, party)
) AS winning_party)
FROM merged"""

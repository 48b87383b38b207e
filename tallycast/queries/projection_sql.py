"""DuckDB SQL equivalents of the queries in ``queries.projection``."""

from tallycast.queries.common_sql import ARCHIVE
from tallycast.queries.standings_sql import WINNING_MARGINS

_COMPLETE_RESULTS_SQL = f"(WITH {ARCHIVE} FROM complete)"
_LEADING_PARTY_EXPR = (
    "first(party) OVER (PARTITION BY constituency, year ORDER BY votes DESC, party)"
)


def _build_trends_sql(source: str) -> str:
    """Build SQL projecting each year of ``source`` five years ahead, as integer-valued doubles."""
    return f"""
    WITH parties AS MATERIALIZED (
        SELECT constituency, year, party, max(votes)::DOUBLE AS v, max(total_votes)::DOUBLE AS t
        FROM {source} GROUP BY ALL
    ), totals AS (SELECT constituency, year, max(t) AS t FROM parties GROUP BY ALL)
    SELECT c.constituency, c.year + 5 AS year, c.party,
           CASE WHEN p.v > 0 THEN 'trend' WHEN p.v <= 0 THEN 'zero_base' ELSE 'newcomer' END
               AS basis,
           trunc(c.v * CASE basis WHEN 'trend' THEN 1 + (c.v - p.v) / p.v
                       WHEN 'zero_base' THEN 1.1::DOUBLE ELSE 1.05::DOUBLE END) AS grown,
           trunc(ct.t * if(pt.t > 0, 1 + (ct.t - pt.t) / pt.t, 1.02::DOUBLE)) AS total,
           greatest(least(grown, total), 0) AS limited
    FROM parties c
    JOIN totals ct ON ct.constituency = c.constituency AND ct.year = c.year
    LEFT JOIN totals pt ON pt.constituency = c.constituency AND pt.year = c.year - 5
    LEFT JOIN parties p
           ON p.constituency = c.constituency AND p.party = c.party AND p.year = c.year - 5"""


def _build_projection_sql(source: str, predicate: str) -> str:
    return f"""
    SELECT constituency, year, party,
           if(sum(limited) OVER w > 0, trunc(limited * (total / sum(limited) OVER w)), limited)
               ::BIGINT AS votes,
           total::BIGINT AS total_votes
    FROM ({_build_trends_sql(source)}) WHERE {predicate} WINDOW w AS (PARTITION BY constituency, year)"""


PROJECTED_TURNOUT = f"""
SELECT DISTINCT constituency, total::BIGINT AS projected_total
FROM ({_build_trends_sql(_COMPLETE_RESULTS_SQL)}) WHERE year = 2026"""

PROJECTED_VOTES = f"""
SELECT constituency, party, basis, grown::BIGINT AS raw_votes,
       limited::BIGINT AS projected_votes, total::BIGINT AS projected_total
FROM ({_build_trends_sql(_COMPLETE_RESULTS_SQL)}) WHERE year = 2026"""

RESCALED_VOTES = f"""
SELECT constituency, year, party, votes, max(total_votes) OVER w AS contest_total,
       if(sum(votes) OVER w > 0,
          trunc(votes * (contest_total::DOUBLE / (sum(votes) OVER w)::DOUBLE))::BIGINT,
          votes) AS rescaled_votes
FROM {_COMPLETE_RESULTS_SQL} WINDOW w AS (PARTITION BY constituency, year)"""

_NEXT_PROJECTION_SQL = _build_projection_sql(_COMPLETE_RESULTS_SQL, "year = 2026")

NEXT_ELECTION = f"SELECT *, 'Unknown' AS winning_party FROM ({_NEXT_PROJECTION_SQL})"

ARCHIVE_WITH_PROJECTION = f"""
SELECT * FROM contest_results WHERE year <> 2026
UNION ALL
SELECT *, {_LEADING_PARTY_EXPR} FROM ({_NEXT_PROJECTION_SQL})"""

NEXT_THREE_ELECTIONS = f"""
WITH up_to_2021 AS (SELECT * EXCLUDE (winning_party) FROM {_COMPLETE_RESULTS_SQL} WHERE year <= 2021),
up_to_2026 AS MATERIALIZED (
    FROM up_to_2021 UNION ALL ({_build_projection_sql("up_to_2021", "year = 2026 AND abs(total) <= 1e15")})),
up_to_2031 AS MATERIALIZED (
    FROM up_to_2026 UNION ALL ({_build_projection_sql("up_to_2026", "year = 2031 AND abs(total) <= 1e15")})),
up_to_2036 AS MATERIALIZED (
    FROM up_to_2031 UNION ALL ({_build_projection_sql("up_to_2031", "year = 2036 AND abs(total) <= 1e15")}))
SELECT *, {_LEADING_PARTY_EXPR} AS winning_party FROM up_to_2036 WHERE year > 2021"""

PROJECTED_SEATS = f"""
WITH leads AS (
    SELECT constituency, party, party = leading_party AS now, party = {_LEADING_PARTY_EXPR} AS later
    FROM ({_NEXT_PROJECTION_SQL})
    JOIN (SELECT constituency, leading_party FROM ({WINNING_MARGINS})) USING (constituency))
SELECT party, count(*) FILTER (now) AS seats_cur, count(*) FILTER (later) AS seats_projected,
       count(*) FILTER (later AND NOT now) AS gains, count(*) FILTER (now AND NOT later) AS losses
FROM leads WHERE now OR later GROUP BY party"""

PROJECTION_ERRORS = f"""
WITH {ARCHIVE}, projected AS (
    SELECT *, party = {_LEADING_PARTY_EXPR} AS leads
    FROM ({_build_projection_sql("complete", "year - 10 IN (SELECT year FROM complete)")})
), actual AS (SELECT *, party = {_LEADING_PARTY_EXPR} AS leads FROM keyed)
SELECT year, party, count(*) AS n_compared, avg(p.votes - a.votes) AS mean_error,
       avg(abs(p.votes - a.votes)) AS mean_abs_error, count(*) FILTER (p.leads) AS seats_projected,
       count(*) FILTER (a.leads) AS seats_actual,
       count(*) FILTER (p.leads AND a.leads) AS seats_both
FROM projected p JOIN actual a USING (constituency, year, party) GROUP BY year, party"""

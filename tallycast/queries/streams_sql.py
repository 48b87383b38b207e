"""DuckDB SQL equivalents of the count-feed queries' final tables in ``queries.streams``."""

from tallycast.queries.common_sql import LATEST
from tallycast.queries.standings_sql import COUNTED_WINNERS, WINNING_MARGINS

LATEST_COUNTS = f"""
WITH {LATEST} SELECT constituency, year, party, update_id, votes, total_votes FROM latest"""

SEAT_TALLY = f"""
WITH stakes AS (
    SELECT winning_party AS leader, leading_party AS incumbent,
           unnest(list_distinct([winning_party, leading_party])) AS party
    FROM ({COUNTED_WINNERS}) LEFT JOIN ({WINNING_MARGINS}) USING (constituency) WHERE year = 2026)
SELECT party, count(*) FILTER (party = leader) AS seats_leading,
       count(*) FILTER (leader = incumbent) AS seats_held,
       count(*) FILTER (party <> incumbent) AS seats_gained,
       count(*) FILTER (incumbent IS NULL) AS seats_new,
       count(*) FILTER (party <> leader) AS seats_lost
FROM stakes GROUP BY party"""

HOURLY_AUDIT = """
SELECT date_trunc('hour', reported_at) AS hour_start, count(*) AS n_updates,
       count(DISTINCT (constituency, year)) AS n_contests,
       count(*) FILTER (received_at > reported_at + INTERVAL 15 MINUTE) AS n_late,
       count(*) FILTER (total_votes IS NULL) AS n_missing_total,
       count(*) FILTER (coalesce(evm_votes, 0) + coalesce(postal_votes, 0) > total_votes)
           AS n_over_total
FROM (SELECT DISTINCT * FROM count_updates) GROUP BY 1"""

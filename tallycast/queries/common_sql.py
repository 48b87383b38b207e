"""DuckDB SQL fragments shared by the reference query modules."""

# CTEs: drop archive rows with nulls, then deduplicate by constituency, year and party.
ARCHIVE = """
complete AS (
    SELECT * FROM contest_results
    WHERE votes IS NOT NULL AND total_votes IS NOT NULL AND winning_party IS NOT NULL
), keyed AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY constituency, year, party
        ORDER BY votes DESC, total_votes DESC, winning_party) = 1
)"""

# CTE: the latest count update per constituency, year and party.
LATEST = """
latest AS (
    SELECT constituency, year, party, update_id, total_votes,
           coalesce(evm_votes, 0) AS machine_votes,
           coalesce(evm_votes, 0) + coalesce(postal_votes, 0) AS votes
    FROM count_updates
    QUALIFY row_number() OVER (
        PARTITION BY constituency, year, party ORDER BY reported_at DESC, update_id DESC) = 1
)"""


def vote_share_sql(prefix: str = "") -> str:
    """Return a SQL expression for vote share, or 0 if the row is missing or no votes were cast.

    ``prefix`` is an optional table qualifier, such as ``"c."``.
    """
    return f"coalesce(({prefix}votes / nullif({prefix}total_votes, 0)) * 100, 0)"

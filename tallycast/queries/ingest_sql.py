"""DuckDB reference SQL for ``queries.ingest``."""

from tallycast.functions.csv_cells import NULL_MARKERS

_WHITESPACE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def _strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def _collapse_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '{_WHITESPACE}+', ' ', 'g')"


def _normalize_party(name: str) -> str:
    return _collapse_whitespace(f"rtrim({_strip(name)}, ',')")


def _normalize_constituency(name: str) -> str:
    cleaned = _collapse_whitespace(f"""replace({_strip(name)}, '"', '')""")
    spaced = rf"regexp_replace({cleaned}, 'Dr\.([A-Z])', 'Dr. \1', 'g')"
    tokens = rf"regexp_extract_all({spaced}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|.')"
    title_cased = (
        f"list_transform({tokens}, lambda word: upper(word[1]) || lower(word[2:]))"
    )
    return f"if({name} IS NULL, NULL, coalesce(array_to_string({title_cased}, ''), ''))"


def _parse_status(cell: str) -> str:
    return rf"""CASE
        WHEN coalesce({_strip(cell)}, '') = '' THEN 'blank'
        WHEN regexp_full_match({_strip(cell)}, '[+-]?[0-9]{{1,18}}(\.[0-9]*)?') THEN 'valid'
        ELSE 'junk' END"""


def _count(cell: str, blank_default: str = "NULL") -> str:
    return f"""CASE {_parse_status(cell)}
        WHEN 'valid' THEN TRY_CAST(split_part({_strip(cell)}, '.', 1) AS BIGINT)
        WHEN 'blank' THEN {blank_default} END"""


def _split_csv_record(record: str) -> str:
    return f"""list_transform(
        regexp_extract_all({record} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell))"""


def _is_valid_party(party: str) -> str:
    return f"""coalesce({party} <> '' AND NOT contains({party}, 'None of the Above')
        AND {party} <> if(layout = 'pair', 'None Of The Above', 'Nota'), false)"""


_CELLS_CTE = f"""
header_cells AS MATERIALIZED (
    SELECT sheet_id, layout, unnest(cells) AS header_name,
           (generate_subscripts(cells, 1) - 1)::INT AS cell_index
    FROM (SELECT *, {_split_csv_record("header_line")} AS cells FROM sheets)
), filled AS MATERIALIZED (
    SELECT line_id, cell_index, sheet_id, header_name, cell_text
    FROM (
        SELECT line_id, sheet_id, unnest(cells) AS cell_text,
               (generate_subscripts(cells, 1) - 1)::INT AS cell_index
        FROM (SELECT *, {_split_csv_record("line_text")} AS cells FROM sheet_lines))
    JOIN header_cells USING (sheet_id, cell_index)
    WHERE cell_text NOT IN ({_MISSING_MARKERS_SQL})
)"""

_TALLIES_CTE = f"""RECURSIVE {_CELLS_CTE},
header_roles AS MATERIALIZED (
    SELECT sheet_id, layout, cell_index, {_normalize_party("header_name")} AS party,
           if(layout = 'pair', contains(header_name, 'Ind Vote'),
              {_strip("header_name")} = '' OR contains(party, 'ALL IND')) AS stops,
           coalesce(if(layout = 'pair', lead(header_name) OVER w = 'Votes',
                       lead(header_name) OVER w = 'EVM Votes'
                       AND lead(header_name, 2) OVER w = 'PostalVotes'), false) AS starts_group
    FROM header_cells WHERE layout IN ('pair', 'triplet')
    WINDOW w AS (PARTITION BY sheet_id ORDER BY cell_index)
), visited AS (
    SELECT * FROM header_roles WHERE cell_index = if(layout = 'pair', 1, 3) AND NOT stops
    UNION ALL
    SELECT h.* FROM visited v JOIN header_roles h
      ON h.sheet_id = v.sheet_id
     AND h.cell_index = v.cell_index + if(v.starts_group, if(v.layout = 'pair', 2, 3), 1)
    WHERE NOT h.stops
), counts AS MATERIALIZED (
    SELECT f.line_id, v.cell_index, v.party,
           sum({_count("cell_text")})::BIGINT AS votes,
           bool_or({_parse_status("cell_text")} = 'junk') AS has_junk
    FROM visited v JOIN filled f
      ON f.sheet_id = v.sheet_id
     AND f.cell_index - if(f.header_name = 'PostalVotes', 2, 1) = v.cell_index
     AND (v.layout = 'triplet' OR f.header_name = 'Votes')
    WHERE v.starts_group AND {_is_valid_party("party")}
    GROUP BY ALL
), positions AS (
    SELECT sheet_id, if(layout = 'pair', 0, 1) AS name_at,
           if(layout = 'pair', min(cell_index) FILTER (header_name = 'Total'), 2) AS total_at
    FROM header_cells WHERE layout IN ('pair', 'triplet') GROUP BY sheet_id, layout
), verdicts AS MATERIALIZED (
    SELECT l.*, s.year, s.layout, {_normalize_constituency("n.cell_text")} AS constituency,
           {_count("t.cell_text")} AS total_votes,
           CASE WHEN p.sheet_id IS NULL THEN 'unknown_sheet'
                WHEN n.cell_text IS NULL THEN 'no_name'
                WHEN {_parse_status("t.cell_text")} = 'blank' THEN 'no_total'
                WHEN total_votes IS NULL THEN 'junk_total'
                WHEN s.layout = 'triplet'
                     AND l.line_id IN (SELECT line_id FROM counts WHERE has_junk) THEN 'junk_count'
                ELSE 'accepted' END AS verdict
    FROM sheet_lines l
    LEFT JOIN sheets s ON s.sheet_id = l.sheet_id
    LEFT JOIN positions p ON p.sheet_id = l.sheet_id
    LEFT JOIN filled n ON n.line_id = l.line_id AND n.cell_index = p.name_at
    LEFT JOIN filled t ON t.line_id = l.line_id AND t.cell_index = p.total_at
), tallies AS (
    SELECT line_id, cell_index, constituency, year, party, votes, total_votes, layout, sheet_id
    FROM verdicts JOIN counts USING (line_id)
    WHERE verdict = 'accepted' AND if(layout = 'pair', votes IS NOT NULL, votes > 0)
)"""

NON_EMPTY_CELLS = f"WITH {_CELLS_CTE} SELECT * FROM filled"

PAIR_TALLIES = f"""
WITH {_TALLIES_CTE} SELECT * EXCLUDE (layout, sheet_id) FROM tallies WHERE layout = 'pair'"""

TRIPLET_TALLIES = f"""
WITH {_TALLIES_CTE} SELECT * EXCLUDE (layout, sheet_id) FROM tallies WHERE layout = 'triplet'"""

TALLIES_WITH_WINNERS = f"""
WITH {_TALLIES_CTE}
SELECT * EXCLUDE (layout, sheet_id),
       first(party) OVER (
           PARTITION BY constituency, year ORDER BY votes DESC, line_id, cell_index
       ) AS winning_party
FROM tallies"""

SHEET_RESULTS = f"SELECT * EXCLUDE (line_id, cell_index) FROM ({TALLIES_WITH_WINNERS})"

LINE_AUDIT = f"""
WITH {_TALLIES_CTE}
SELECT s.sheet_id, count(verdict) AS n_lines,
       count(*) FILTER (verdict = 'no_name') AS n_no_name,
       count(*) FILTER (verdict = 'no_total') AS n_no_total,
       count(*) FILTER (verdict IN ('junk_total', 'junk_count')) AS n_junk,
       count(*) FILTER (verdict = 'accepted') AS n_accepted,
       (SELECT count(*) FROM tallies t WHERE t.sheet_id = s.sheet_id) AS n_result_rows
FROM sheets s LEFT JOIN verdicts v ON v.sheet_id = s.sheet_id
WHERE s.layout IN ('pair', 'triplet')
GROUP BY s.sheet_id"""

DROPPED_LINES = f"""
WITH {_TALLIES_CTE}
SELECT line_id, sheet_id, verdict AS reason, line_text FROM verdicts WHERE verdict <> 'accepted'"""

CLEAN_CONSTITUENCIES = f"""
SELECT tally_id, {_normalize_constituency("constituency")} AS constituency_clean FROM raw_tallies"""

CLEAN_PARTIES = (
    f"""SELECT tally_id, {_normalize_party("party")} AS party_clean FROM raw_tallies"""
)

PARSED_COUNTS = f"""
SELECT tally_id,
       {_count("votes_cell")} AS votes, {_parse_status("votes_cell")} AS votes_status,
       {_count("postal_cell")} AS postal_votes, {_parse_status("postal_cell")} AS postal_status,
       {_count("total_cell")} AS total_votes, {_parse_status("total_cell")} AS total_status
FROM raw_tallies"""

CHANNEL_SUMS = f"""
SELECT tally_id, {_count("votes_cell", "0")} AS evm_votes,
       {_count("postal_cell", "0")} AS postal_votes, evm_votes + postal_votes AS votes
FROM raw_tallies WHERE layout = 'triplet'"""

TALLY_VALIDATION = f"""
WITH screened AS (
    SELECT tally_id, total_votes,
           if(layout = 'pair', votes, coalesce(votes, 0) + coalesce(postal_votes, 0)) AS counted,
           CASE WHEN constituency IS NULL OR total_status = 'blank' THEN 'incomplete'
                WHEN total_status = 'junk' THEN 'junk_total'
                WHEN NOT {_is_valid_party(_normalize_party("party"))} THEN 'not_a_party'
                WHEN votes_status = 'junk' OR layout <> 'pair' AND postal_status = 'junk'
                    THEN 'junk_count'
                WHEN if(layout = 'pair', votes_status = 'blank', counted <= 0) THEN 'uncontested'
                ELSE 'kept' END AS verdict
    FROM raw_tallies JOIN ({PARSED_COUNTS}) USING (tally_id))
SELECT tally_id, verdict, if(verdict = 'kept', counted, NULL) AS votes,
       if(verdict = 'kept', total_votes, NULL) AS total_votes
FROM screened"""

TALLY_RESULTS = f"""
WITH kept AS (
    SELECT tally_id, {_normalize_constituency("constituency")} AS constituency, year,
           {_normalize_party("party")} AS party, votes, total_votes
    FROM raw_tallies JOIN ({TALLY_VALIDATION}) USING (tally_id) WHERE verdict = 'kept')
SELECT *, first(party) OVER (
    PARTITION BY constituency, year ORDER BY votes DESC, tally_id) AS winning_party
FROM kept"""

NAME_COLLISIONS = f"""
SELECT year, {_normalize_constituency("t.constituency")} AS constituency,
       count(DISTINCT constituency_id) AS n_ids, min(constituency_id) AS smallest_id,
       count(DISTINCT t.constituency) AS n_spellings, count(*) AS n_rows
FROM raw_tallies t WHERE t.constituency IS NOT NULL AND constituency_id IS NOT NULL
GROUP BY 1, 2 HAVING n_ids > 1"""

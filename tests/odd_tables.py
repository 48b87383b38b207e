"""Synthetic test tables with ties, nulls, duplicates, malformed values, hot keys and unusual names."""

import csv
import io
from datetime import datetime, timedelta
from random import Random

# The last two sort in opposite orders by code point and by UTF-16 code unit.
PARTIES = [
    "Red",
    "red",
    "Blue",
    " Blue",
    'The "Gold", Ltd',
    "",
    "None",
    "Élan",
    "ｚ",
    "𝒜",
]
PARTIES += [f"Minor {letter}" for letter in "ABCD"]
CONSTITUENCIES = [
    "Hot",
    "",
    " Ash ",
    "Ash",
    "ash",
    "Asp",
    "Assh",
    "NA",
    "a,b",
    'q"q',
    "two\nlines",
    "東区",
]
CONSTITUENCIES += ["東𝒜", "東ｚ", "back\\slash", "#1", "x" * 300, "x" * 301]
CONSTITUENCIES += [f"Ward {number}" for number in range(8, 22)]
YEARS = [2001, 2006, 2011, 2016, 2018, 2021, 2026]

RAW_CONSTITUENCIES = [
    "hot",
    "HOT ",
    '"Hot"',
    "Dr.Vel town",
    "DR.VEL",
    "o'BRAN 2nd",
    " ",
    '" ash"',
    "a\t b",
]
RAW_CONSTITUENCIES += [
    "слобода-СЕВЕР",
    "東区west",
    "élan\xa0 vale",
    "x, y",
    "two\r\nlines",
]
RAW_PARTIES = [
    "Red",
    " Red,, ",
    "Red ,",
    "Blue\xa0 front",
    "Gold",
    "Nota",
    ",",
    "Votes",
]
RAW_PARTIES += [
    "None Of The Above",
    "(None of the Above)",
    'The "Teal"',
    "PostalVotes",
    "NA",
]
COUNTS = [
    "0",
    "7",
    "7",
    "12",
    "40",
    " 5 ",
    "12.75",
    "+3",
    "-1",
    "007",
    "3.",
    "\xa09\x1f",
] * 4
COUNTS += ["", " ", "NA", "None", " NA", "1,204", "1e3", ".5", "-", "٣", "1" * 19]

# DST gap: 02:00 to 03:00 on this date does not exist in the test session's time zone.
START_TIME = datetime(2026, 3, 8, 0, 50)


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    sheets, lines = _sheets(rng)
    return {
        "sheets": sheets,
        "sheet_lines": lines,
        "raw_tallies": _generate_raw_tallies(rng),
        "contest_results": _results(rng),
        "party_groups": [
            ("Red", "national"),
            ("Red", "regional"),
            ("Élan", "regional"),
            ("Blue", "other"),
            ("Newcomers", "national"),
        ],
        "nominations": _generate_nominations(rng),
        "count_updates": _generate_count_updates(rng),
        "logged_predictions": _generate_predictions(rng),
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _random_constituency(rng):
    return "Hot" if rng.random() < 1 / 3 else rng.choice(CONSTITUENCIES)


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 30
    rng.shuffle(rows)
    return rows


def _results(rng):
    rows = [("Hot", 2021, "Red", 15, 100, "Red")]
    for _ in range(700):
        rows.append(
            (
                _random_constituency(rng),
                rng.choices(YEARS, [1, 3, 3, 5, 1, 5, 1])[0],
                rng.choice(PARTIES[: rng.choice([4, len(PARTIES)])]),
                _maybe_null(rng, rng.choice([-3, 0, 0, 1, 9, 15, 15, 40, 250, 90_000])),
                _maybe_null(rng, rng.choice([-5, 0, 1, 9, 15, 100, 100, 400_000])),
                _maybe_null(
                    rng, rng.choice(PARTIES[: rng.choice([4, 4, len(PARTIES)])])
                ),
            )
        )
    extreme_growth_rows = [
        ("Boom", 2016, "Red", 1, 1, "Red"),
        ("Boom", 2021, "Red", 10**6, 10**6, "Red"),
    ]
    year_by_spelling = {
        "Ok": 2011,
        "Oak": 2016,
        "Oaks": 2021,
        "oak": 2021,
        "Oaak": 2021,
        "Elm": 2016,
    }
    year_by_spelling |= {"Birch": 2011, "Berch": 2016, "Bergh": 2021}
    name_variant_rows = [
        (name, year, "Red", _maybe_null(rng, 5), 9, "Red")
        for name, year in year_by_spelling.items()
    ]
    return _add_duplicates(rng, rows) + extreme_growth_rows + name_variant_rows


def _generate_nominations(rng):
    return [
        (
            nomination_id,
            _maybe_null(
                rng, rng.choice([_random_constituency(rng)] * 9 + ["New Town"])
            ),
            _maybe_null(rng, rng.choice([*PARTIES, "Newcomers", "Strangers"])),
            None,
            START_TIME,
        )
        for nomination_id in range(250)
    ]


def _generate_count_updates(rng):
    rows = []
    for update_id in range(500):
        reported_at = START_TIME + timedelta(minutes=10 * rng.randrange(20))
        delay = timedelta(
            minutes=rng.choice([0, 15, 3000]), microseconds=rng.randrange(2)
        )
        key = (
            rng.choice([_random_constituency(rng)] * 9 + ["New Town"]),
            rng.choice([2021, 2026, 2026]),
        )
        counts = [
            _maybe_null(rng, rng.choice(values))
            for values in ([0, 5, 9], [0, 4, 6], [0, 9, 50])
        ]
        rows.append(
            (
                update_id,
                *key,
                rng.choice(PARTIES[:6]),
                *counts,
                reported_at,
                reported_at + delay,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_predictions(rng):
    rows_by_key = {}
    for _ in range(500):
        key = (
            rng.choice(["alder", "alder", "birch"]),
            _random_constituency(rng),
            rng.choice(PARTIES),
        )
        split = rng.choice(["train", "test", "all", "TEST", None])
        winner = _maybe_null(rng, rng.choice(PARTIES[:-1]))
        predicted = rng.choice([winner or "Red", rng.choice(PARTIES[1:])])
        confidence = rng.choice([0.0, 0.1, 0.3, 0.7, 0.7, 0.95, 1.0])
        rows_by_key[key] = (*key, split, winner, predicted, confidence, START_TIME)
    edge_case_rows = [
        ("always wrong", "Ash", "Red", "test", "Red", "Blue", 0.5, START_TIME),
        ("never declared", "Ash", "Red", None, None, "Red", 0.0, START_TIME),
    ]
    return _add_duplicates(rng, list(rows_by_key.values())) + edge_case_rows


def _generate_raw_tallies(rng):
    return [
        (
            tally_id,
            rng.choice([2016, 2021]),
            rng.choice(["pair", "pair", "triplet", "triplet", "other"]),
            _maybe_null(rng, rng.randrange(3)),
            _maybe_null(rng, rng.choice(RAW_CONSTITUENCIES)),
            _maybe_null(rng, rng.choice([*RAW_PARTIES, "", "\t"])),
            None,
            *[_maybe_null(rng, rng.choice(COUNTS)) for _ in range(3)],
        )
        for tally_id in range(500)
    ]


def to_csv_record(cells):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def _header(rng, layout):
    vote_columns = ["Votes"] if layout == "pair" else ["EVM Votes", "PostalVotes"]
    header = [""] if layout == "pair" else ["Id", "Name", "Polled"]
    for party in rng.choices(RAW_PARTIES, k=6):
        header += [party, *vote_columns, *rng.choice([[], [], ["Stray"], vote_columns])]
    if layout == "pair":
        total_column = rng.choice(["Total"] * 4 + ["Grand Total"])
        return [
            *header,
            "All Ind Votes",
            *vote_columns,
            "Best",
            *vote_columns,
            total_column,
            total_column,
        ]
    return [
        *header,
        rng.choice(["ALL  IND", "", " ", "ALL IND (sum),"]),
        *vote_columns,
        "Best",
        *vote_columns,
    ]


def _sheets(rng):
    sheets = [(99, "narrow.csv", 2021, "triplet", "Id,Name")]
    lines = [(99, "1,hot,5"), (77, "a,1")]
    for sheet_id, layout in enumerate(["pair", "triplet"] * 5 + ["other"]):
        header = _header(rng, layout)
        year = 2016 if layout == "pair" else 2021
        sheets.append(
            (sheet_id, f"{sheet_id}.csv", year, layout, to_csv_record(header))
        )
        for _ in range([60, 60, 0][sheet_id] if sheet_id < 3 else 12):
            width = len(header) + rng.choice([0] * 8 + [-9, 3])
            cells = [rng.choice(["", rng.choice(COUNTS)]) for _ in range(width)]
            cells[2], cells[-2] = rng.choices(COUNTS, k=2)
            cells[layout != "pair"] = rng.choice([*RAW_CONSTITUENCIES, "", "NULL"])
            lines.append((sheet_id, rng.choice([to_csv_record(cells)] * 20 + [""])))
    return sheets, [
        (line_id, *line) for line_id, line in enumerate(_add_duplicates(rng, lines))
    ]

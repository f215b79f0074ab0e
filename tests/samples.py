"""Small test tables. All users, titles and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from halfstar.sources.tables import SCHEMAS

# Ten ratings with a global mean of 3.2, few enough to compute every result by hand.
TRAIN = [
    (1, 10, 5),
    (1, 20, 3),
    (1, 30, 1),
    (2, 10, 4),
    (2, 20, 2),
    (2, 40, 5),
    (3, 10, 5),
    (3, 50, 5),
    (4, 30, 1),
    (4, 60, 1),
]
# User 9 and item 99 do not occur in TRAIN.
TEST = [
    (1, 40, 5),
    (2, 30, 2),
    (3, 20, 4),
    (4, 50, 2),
    (1, 99, 3),
    (9, 10, 5),
    (9, 99, 1),
]

MAX_ID = 2**63 - 1
HOT_USER = 7
HOT_ITEMS = (7, 8)

BAD_RATING_LINES = {
    "": "too_few_fields",
    "1\t10": "too_few_fields",
    "1,10,5": "too_few_fields",
    "user\titem\trating": "bad_id",
    "\t10\t5": "bad_id",
    "1\t\t10\t5": "bad_id",
    "1\t10.0\t5": "bad_id",
    "1\t١٠\t5": "bad_id",
    "1\x7f\t10\t5": "bad_id",
    "9223372036854775808\t10\t5": "bad_id",
    "9223372036854775808\t10\tfive": "bad_id",
    "1\t10\t": "bad_rating",
    "1\t10\tNaN": "bad_rating",
    "1\t10\t3,5": "bad_rating",
    "1\t10\t4.": "bad_rating",
    "1\t10\t4e0": "bad_rating",
    "1\t10\t4d": "bad_rating",
    "1\t10\t4 ": "bad_rating",
    "1\t10\t0.99": "off_scale",
    "1\t10\t-3": "off_scale",
    "1\t10\t" + "9" * 400: "off_scale",
}
EDGE_CASE_RATING_LINES = {
    "1\t10\t5\t881250949": (1, 10, 5.0),
    " 2 \t 20\t3.5 ": (2, 20, 3.5),
    "+3\t007\t4.00\r": (3, 7, 4.0),
    "\x00-4\x1f\t9223372036854775807\t\x011\tweb\t": (-4, MAX_ID, 1.0),
    "0" * 30 + "5\t10\t+2": (5, 10, 2.0),
}
# Maps each input line to its expected (status, item, title, rating).
SHEET_LINES = {
    "1,Alpha (1995),": ("ok", 1, "Alpha (1995)", None),
    "1,Alpha (1995)": ("ok", 1, "Alpha (1995)", None),
    "2,Beta, The (1996),4": ("ok", 2, "Beta, The (1996)", 4.0),
    ' 3 , "Gamma"  \U0001f3ac , 2.5 \r': ("ok", 3, '"Gamma"  \U0001f3ac', 2.5),
    "4,,3": ("ok", 4, None, 3.0),
    "5,5": ("ok", 5, "5", None),
    "6,": ("ok", 6, None, None),
    "9,Delta,seen": ("bad_rating", 9, "Delta", None),
    "10,Epsilon,8": ("off_scale", 10, "Epsilon", None),
    "id,title,rating": ("bad_id", None, "title", None),
    ",Zeta,4": ("bad_id", None, "Zeta", None),
    "11": ("too_few_fields", None, None, None),
    "": ("too_few_fields", None, None, None),
}

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name, rows):
    """Build an Arrow table from `rows` using the declared schema of table `name`."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder, **tables):
    """Append one Parquet file to each named table under `folder` and return the folder path."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def make_edge_case_tables():
    """Generate all tables with hot keys, duplicates, ties, nulls, extreme ids and out-of-range values."""
    rng = random.Random(1)
    users = [-3, 944, MAX_ID, *range(1, 45)]
    items = [-MAX_ID - 1, MAX_ID, *range(1, 60)]

    def make_rating_row():
        user = rng.choice([HOT_USER, rng.choice(users[:20]), rng.choice(users)])
        item = rng.choice(HOT_ITEMS) if rng.random() < 0.4 else rng.choice(items)
        timestamp = datetime(2023, 11, 1) + timedelta(
            hours=6 * rng.choice([1, rng.randrange(1000)])
        )
        row = [user, item, rng.choice([1, 2, 2.5, 3, 4, 4, 4.5, 5]), timestamp]
        if rng.random() < 0.04:
            row[2] = rng.choice([math.nan, math.inf, -1, 0, 5.5, 99])
        return tuple(None if rng.random() < 0.02 else value for value in row)

    def make_event_row(event_id):
        user, item, rating, timestamp = make_rating_row()
        received_at = datetime(2025, 3, 28) + timedelta(
            minutes=10 * rng.randrange(2000)
        )
        delay = timedelta(hours=rng.choice([0, 0, -1, 24, 25]))
        rated_at = timestamp and rng.choice(
            [timestamp, datetime(2025, 4, 1), received_at - delay]
        )
        event_type = rng.choice(
            ["rate"] * 12 + ["withdraw"] * 3 + ["RATE", "skip", None]
        )
        return event_id, user, item, event_type, rating, rated_at, received_at

    ratings = [make_rating_row() for _ in range(2000)]
    ratings += ratings[:40]
    # Users who give only five stars or only one star, have identical or near-identical item sets,
    # or belong to isolated components of the rating graph.
    ratings += [
        (100 + user, item, 5, None) for user in range(3) for item in range(20, 32)
    ]
    ratings += [(103, item, 1, None) for item in range(21, 33)]
    ratings += [
        (110, 200, 5, None),
        (110, 201, 1, None),
        (111, 201, 3, None),
        (111, 202, 3, None),
    ]
    ratings += [(112, 203, 5.5, None), (112, 204, 4.5, None)]
    held_out = [make_rating_row() for _ in range(400)]
    held_out += [
        (999, 1, 3, None),
        (1, 999, 3, None),
        (999, 999, 3, None),
        (100, 203, 4, None),
    ]
    events = [make_event_row(event_id) for event_id in range(-5, 500)]
    events += [(600, 998, 998, "rate", 4, None, datetime(2025, 6, 1)), *events[:30]]

    titles = ["Café (1999)", " CAFÉ  (1999) ", "Cafe (1999)", None, "", "  ", "\t"]
    titles += ["Same (2001) ", "Undated", "Year (2001) inside", "Newline (2001)\n"] * 3
    titles += [f"Film {year} ({year})" for year in range(1985, 2020)]
    lines = ["\t".join(map(str, row[:3])) for row in ratings[:900]]
    lines += [*BAD_RATING_LINES, *EDGE_CASE_RATING_LINES]
    file_names = ["train"] * 7 + ["test"] * 2 + ["", "007", "a/b=c"]
    sheet = [
        f"{item},Film {item},{rng.choice(['', '', '', 3, 5])}" for item in items[::2]
    ]
    durations = [0, 12.5, 80, 4e6, -1, None, math.nan, math.inf]
    predictors = ["global", "baseline", "user", "Global", None]
    genres = [
        None,
        [],
        [None],
        ["drama"],
        ["drama", "comedy"],
        ["comedy", None, "comedy"],
        ["war"],
    ]
    return {
        "ratings": ratings,
        "test_ratings": held_out,
        "rating_events": events,
        "movies": list(zip([500, *items], titles)),
        "newcomer_ratings": [(300, 1, None), (301, 777, 5)]
        + [(rng.choice([3, 302, 303]), *make_rating_row()[1:3]) for _ in range(120)],
        "rating_lines": [
            (line_no, rng.choice(file_names), line)
            for line_no, line in enumerate(lines)
        ],
        "sheet_lines": list(enumerate([*sheet, *SHEET_LINES])),
        "predictor_runs": [
            (n, rng.choice(predictors), rng.choice(durations)) for n in range(80)
        ],
        "movie_genres": [
            (item, rng.choice(genres)) for item in items if item not in HOT_ITEMS
        ]
        + [(item, ["drama", "war"]) for item in (*HOT_ITEMS, 999)],
    }

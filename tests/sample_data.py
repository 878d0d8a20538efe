"""Small test datasets. All ratings, titles and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kindred.sources.warehouse import SCHEMAS

RATING_SCHEMA = SCHEMAS["train_ratings"]

ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Twenty ratings that can be checked by hand. User 5 shares no item with anyone, user 3 has no positive
# cosine similarity, and users 3 and 4 share three items with a cosine similarity of exactly 0.
WORKED_TRAIN = [
    (user, item, float(rating))
    for user, ratings in {
        1: {1: 5, 2: 3, 3: 1},
        2: {1: 4, 2: 2, 4: 5, 5: 1},
        3: {1: 1, 3: 5, 4: 2, 5: 4},
        4: {2: 4, 3: 2, 4: 3, 5: 5},
        5: {6: 5, 7: 2},
        6: {1: 5, 3: 2, 4: 5},
    }.items()
    for item, rating in ratings.items()
]
WORKED_TEST = [
    (1, 4, 4.0),
    (1, 5, 2.0),
    (2, 3, 2.0),
    (3, 2, 3.0),
    (5, 1, 4.0),
    (6, 8, 3.0),
]

GUEST_USER_ID = 13
HOT_ITEM_IDS = (1, 2, 3)
EXTREME_IDS = [-(2**63), -7, 0, 2**53 + 1, 2**63 - 2, 2**63 - 1]
INVALID_RATINGS = [None, float("nan"), float("inf"), -1.0, 0.5, 5.5]

MALFORMED_RATING_LINES = [
    "",
    "user|item|rating",
    "1|2",
    "1|2|",
    "|1|2|3",
    " 4 |\x015\x1f|\x00 2.5 ",
    "+6|007|+4.0|extra|" + "x" * 3000,
    '"1"|2|3',
    "1|2|four",
    "1|2|3e0",
    "1|2|3.",
    "1|2|.5",
    "1|2|NaN",
    "1|2|5.01",
    "1|2|-3",
    "1.0|2|3",
    "\uff11|2|3",
    "1|2|3\u00a0",
    "1|2|3\u2028",
    "1\x7f|2|3",
    "9223372036854775808|2|3",
    "9223372036854775807|-9223372036854775808|3",
    "0|2|3",
    "5000|2|3",
    "1:::2::3",
]
MALFORMED_SHEET_LINES = [
    "",
    "id|title|rating",
    "7",
    "7|",
    "8||4",
    "9|Delta| The|3",
    "10|Bad|six",
    "11|Low|0",
    " 12 | Pad | -1 ",
]
TITLES = [
    None,
    "",
    " padded ",
    'Quote " and \\',
    "Semi;colon, comma",
    "Ünï 映画 🎬",
    "\uffff",
    "Same",
    "Same",
]


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = RATING_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow so that reading it starts no Python workers."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows with the schema of the warehouse table `name` to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SCHEMAS[name]), path)


def write_warehouse(warehouse_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every warehouse table; those missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_table(warehouse_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(warehouse_dir)


def generate_skewed_ratings(
    seed: int, n_users: int = 90, n_items: int = 70, extreme_ids: bool = True
) -> list[tuple]:
    """Generate valid ratings with a hot guest user, hot items, duplicates, and identical and zero-variance users."""
    rng = random.Random(seed)
    extra_ids = EXTREME_IDS if extreme_ids else []
    users = [*range(1, n_users + 1), *extra_ids]
    items = [*range(len(HOT_ITEM_IDS) + 1, n_items + 1), *extra_ids]

    def sample_rating() -> float:
        return rng.choice([1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 4.0, 4.5, 5.0, 5.0])

    rows = [
        (user, item, sample_rating())
        for user in users
        for item in rng.sample(HOT_ITEM_IDS, rng.randint(0, 3))
        + rng.sample(items, rng.choice([0, 1, 1, 2, 4, 9]))
    ]
    rows += [
        (GUEST_USER_ID, rng.choice(items), sample_rating())
        for _ in range(len(rows) // 2)
    ]
    rows += [
        (n_users + offset, item, r)
        for offset in range(1, 41)
        for item, r in ((1, 5.0), (4, 1.0), (5, 4.0))
    ]
    rows += [
        (n_users + 41 + i, item, r)
        for i, r in enumerate([1.0, 3.3, 5.0])
        for item in (1, 6, 7)
    ]
    rows += [(n_users + 44, 1, 1.0), (n_users + 44, 4, 5.0)]
    rng.shuffle(rows)
    return rows


def generate_hot_item_ratings(n_hot_items: int, n_users: int = 1200) -> list[tuple]:
    """Generate ratings where each user rates each hot item with probability 1/3, plus three long-tail items."""
    rng = np.random.default_rng(n_hot_items)
    return [
        (user, int(item), float(rng.integers(1, 6)))
        for user in range(n_users)
        for item in [
            *np.flatnonzero(rng.random(n_hot_items) < 1 / 3),
            *(1000 + rng.choice(n_users, 3, replace=False)),
        ]
    ]


def generate_long_tail_ratings(
    n_users: int, n_items: int = 20_000, flatness: int = 1
) -> list[tuple]:
    """Generate ratings with Zipf-distributed item ids. The median user has twelve ratings; a few have hundreds."""
    rng = np.random.default_rng(0)
    popularity = 1 / (np.arange(n_items) + flatness)
    users = np.repeat(
        np.arange(n_users), np.ceil(rng.lognormal(np.log(12), 0.8, n_users)).astype(int)
    )
    pairs = np.unique(
        users * n_items
        + rng.choice(n_items, len(users), p=popularity / popularity.sum())
    )
    return list(
        zip(
            *(ids.tolist() for ids in np.divmod(pairs, n_items)),
            map(float, rng.integers(1, 6, len(pairs))),
        )
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all warehouse tables with skewed ratings, nulls, duplicates, extreme ids and malformed text."""
    rng = random.Random(seed)

    def add_dirty_rows(rows: list[tuple]) -> list[tuple]:
        return (
            rows
            + rng.sample(rows, 20)
            + [(None, 1, 3.0), (1, None, 3.0), *((2, 9, r) for r in INVALID_RATINGS)]
        )

    def sample_timestamp(start: datetime, days: int) -> datetime | None:
        edge_cases = [
            None,
            datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
            start,
            start - timedelta(seconds=1),
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.1
            else start + timedelta(hours=rng.randrange(24 * days))
        )

    log_start, updates_start = (
        datetime(year, 1, 1, tzinfo=UTC) for year in (2023, 2024)
    )
    # Cover rating counts on both sides of the popularity threshold, and where the weight becomes non-negligible.
    repeats = [
        (GUEST_USER_ID, item, 4.0)
        for item, n in ((1, 420), (2, 352), (71, 379), (72, 381))
        for _ in range(n)
    ]
    messages = add_dirty_rows(generate_skewed_ratings(seed, n_items=80)) + [
        (500, item, 2.0) for item in range(1, 21)
    ]
    updates = [
        (i, *row, sample_timestamp(updates_start, 20), updates_start)
        for i, row in enumerate(messages)
    ]
    n_rated_by_user = {5: 3, 900: 0, 901: 30, 2**63 - 1: 8}
    return {
        "ratings": [
            (*row, sample_timestamp(log_start, 365))
            for row in add_dirty_rows(generate_skewed_ratings(seed + 1) + repeats)
        ],
        "train_ratings": add_dirty_rows(generate_skewed_ratings(seed + 2)),
        "test_ratings": add_dirty_rows(
            generate_skewed_ratings(seed + 3, n_users=100, n_items=75)
        ),
        "rating_updates": rng.sample(
            updates + updates[::5], len(updates) + len(updates[::5])
        ),
        "movies": [
            (item, rng.choice([f"Movie {item}", *TITLES]))
            for item in [*range(1, 78), *EXTREME_IDS[1:]]
        ],
        "personal_sheets": [
            *(
                (user, *entry)
                for user, n_rated in n_rated_by_user.items()
                for entry in _generate_sheet(rng, n_rated)
            ),
            *((902, 1, "Movie 1", r) for r in INVALID_RATINGS),
            (903, 1, "Movie 1", 9.0),
        ],
        **_generate_rating_files(seed),
        **_generate_sheet_files(rng),
    }


def _generate_sheet(rng: random.Random, n_rated: int) -> list[tuple]:
    items = rng.choices(range(1, 80), k=n_rated + 15)
    ratings = [float(rng.randint(1, 5)) for _ in range(n_rated)] + rng.choices(
        [None, -1.0], k=15
    )
    return [
        (item, rng.choice([f"Movie {item}", f"movie {item}", *TITLES]), r)
        for item, r in zip(items, ratings)
    ]


def _generate_rating_files(seed: int) -> dict[str, list[tuple]]:
    """Generate four complete files, two with line count mismatches, one missing, one empty and one undeclared."""
    files = [(90, "train", ",", 5, 10, 10), (91, "test", ",", 0, 10, 10)]
    lines = [(99, 1, "1,2,3")]
    complete_specs = [
        ("train", "\t", 0),
        ("train", "::", 0),
        ("test", "|", 0),
        ("test", "\\E$", 0),
    ]
    for file_id, (split, sep, count_delta) in enumerate(
        [*complete_specs, ("train", ",", 1), ("test", ";", -1)]
    ):
        ratings = generate_skewed_ratings(seed + file_id, extreme_ids=False)
        raw_lines = [
            f"{user}|{item}|{rating:g}|978" for user, item, rating in ratings
        ] + MALFORMED_RATING_LINES
        files.append(
            (file_id, split, sep, len(raw_lines) + count_delta, 120 + 20 * file_id, 65)
        )
        lines += [
            (file_id, line_number, text.replace("|", sep))
            for line_number, text in enumerate(raw_lines, 1)
        ]
    return {"rating_files": files, "rating_lines": lines}


def _generate_sheet_files(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate sheets for new, existing and repeated users, including unrated, truncated and undeclared sheets."""
    files, lines = [], [(99, 1, "1,Movie 1,3")]
    specs = [
        (900, ";", 25, 0),
        (900, ",", 2, 0),
        (901, ",", 0, 0),
        (5, "|", 0, 0),
        (902, ";", 4, 0),
        (903, ";", 9, 2),
    ]
    for sheet_id, (user, sep, n_rated, count_delta) in enumerate(specs):
        raw_lines = [
            f"{item}|{title or ''}"
            + (f"|{rating}" if rating else rng.choice(["", "|"]))
            for item, title, rating in _generate_sheet(rng, n_rated)
        ]
        raw_lines += MALFORMED_SHEET_LINES if n_rated else []
        files.append((sheet_id, user, sep, len(raw_lines) + count_delta))
        lines += [
            (sheet_id, line_number, text.replace("|", sep))
            for line_number, text in enumerate(raw_lines, 1)
        ]
    return {"sheet_files": files, "sheet_lines": lines}

"""A small test catalog with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed CSV records.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

NAN = float("nan")

# Names that are substrings of each other, differ only in case, contain the delimiter or are unsafe as column names.
GENRES = [
    "Saga",
    "saga",
    "Saga Cycle",
    "Law, Order",
    "It's `odd`.",
    "Épopée",
    " Padded\n",
    "name",
    "",
    "Unused",
]
NETWORKS = ["One", "one", "nan", "", None, 'Two, "Ltd"\n', "Ω"]
EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    "null",
    "NA",
    "é",
    "é",
    "Ｚ",
    "😀",
    "back\\",
    'a "b",\r\nc',
]
EDGE_CASE_FIELDS = [
    " 12 ",
    "+12",
    "7.5",
    "1e2",
    "1e999",
    ".5",
    "1d",
    "٣",
    "\t3",
    str(2**31),
    '"12,5"',
    'a"b',
    '"',
]
GENRE_LINKS = [1, 1, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 77, None]
HOT_TITLE, HOT_SHOW = "To Follow", 7
IDS = [*range(1, 300), 5_000_000_001, 2**63 - 1, -(2**63)]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, skewed towards one hot title and one hot show ID."""
    rng = random.Random(seed)
    show_ids = IDS[:250] + IDS[-3:]
    shows = [
        _random_show(rng, show_id)
        for show_id in show_ids
        + rng.choices(show_ids, k=40)
        + [HOT_SHOW] * 60
        + [None] * 3
    ]
    tables = {
        "shows": shows,
        "show_votes": [
            (show_id, *_random_votes(rng))
            for show_id in IDS[5:] + _ids(rng, 40, hot=0.1)
        ],
        "genres": [
            (show_id, rng.choice(GENRE_LINKS)) for show_id in _ids(rng, 450, hot=0.1)
        ],
        "networks": [
            (show_id, rng.choice([*range(1, 9), None]))
            for show_id in _ids(rng, 300, hot=0.05)
        ],
        "air_dates": [
            (show_id, rng.choice([1, 1, 0, 2, None]), _random_date(rng))
            for show_id in _ids(rng, 1200)
        ],
        "show_feed": [
            (i, _random_timestamp(rng), _random_csv_record(rng, show_id))
            for i, show_id in enumerate(_ids(rng, 250))
        ],
        "vote_updates": [
            (i, _random_timestamp(rng), show_id, *_random_votes(rng))
            for i, show_id in enumerate(_ids(rng, 300))
        ],
        "app_requests": [
            (i, _random_timestamp(rng), *_random_request(rng, shows))
            for i in range(400)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    lookups = {
        "genre_types": GENRES,
        "network_types": NETWORKS,
        "status_types": ["Ended", "Running"],
        "show_types": ["Staged", "Saga"],
    }
    return tables | {
        table: list(enumerate(names, 1)) for table, names in lookups.items()
    }


def _ids(rng: random.Random, count: int, hot: float = 1 / 3) -> list[int | None]:
    return [
        HOT_SHOW if rng.random() < hot else rng.choice([*IDS, None, None])
        for _ in range(count)
    ]


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return default if rng.random() < 0.85 else rng.choice(edge_cases)


def _random_show(rng: random.Random, show_id: int | None) -> tuple:
    return (
        show_id,
        _maybe_edge_case(
            rng,
            rng.choice([HOT_TITLE, f"Show {show_id}", f"Show {rng.randrange(60)}"]),
            EDGE_CASE_TITLES,
        ),
        _maybe_edge_case(
            rng,
            rng.choice([0.6, round(rng.uniform(0, 260), 3)]),
            [None, NAN, 0.0, 50.0, 200.0, -1.0],
        ),
        _maybe_edge_case(
            rng, rng.choice([1, 1, 1, 2, 3, 4, 7, 8]), [None, 0, -2, 1000]
        ),
        _maybe_edge_case(rng, rng.choice([6, 10, 25]), [None, 0, -5]),
        _maybe_edge_case(rng, rng.choice([0, 45, 179]), [None, None, -1, 180]),
        _maybe_edge_case(rng, 0, [None, 1, 2]),
        rng.choice([1, 2, 9, None]),
        rng.choice([1, 2, 9, None]),
        rng.choice([None, "", "Plain.", ' Two\nlines, "quoted"\r\nand a slash\\']),
    )


def _random_votes(rng: random.Random) -> tuple:
    count = _maybe_edge_case(
        rng, rng.choice([9, 10, 10, rng.randrange(1, 600)]), [None, 0, -100, 1]
    )
    return count, _maybe_edge_case(
        rng,
        rng.choice([6.0, 7.25, 7.35, round(rng.uniform(0, 10), 2)]),
        [None, NAN, 0.0, 10.0],
    )


def _random_date(rng: random.Random) -> date | None:
    edge_cases = [
        None,
        date(1899, 12, 31),
        date(1900, 1, 1),
        date(2029, 12, 31),
        date(2030, 1, 1),
    ]
    return _maybe_edge_case(
        rng, date(2007, 1, 1) + timedelta(rng.randrange(5000)), edge_cases
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(
        2025, 3, rng.randint(1, 4), rng.choice([0, 23]), rng.choice([0, 59])
    )


def _random_csv_record(rng: random.Random, show_id: int | None) -> str | None:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",\r\n') or rng.random() < 0.1
            else text
        )

    fields = [format_field(value) for value in _random_show(rng, show_id)]
    if rng.random() < 0.3:
        fields[rng.randrange(5)] = rng.choice(EDGE_CASE_FIELDS)
    record = ",".join(fields)
    return _maybe_edge_case(
        rng, record, [None, "", record + ",", record + "\n", ",".join(fields[1:])]
    )


def _random_request(rng: random.Random, shows: list[tuple]) -> tuple:
    return (
        _maybe_edge_case(
            rng, rng.choice(["title", "search", "search", "genre"]), ["Search", "other"]
        ),
        _maybe_edge_case(rng, rng.choice(shows)[1], [None, "to follow", "Unknown"]),
        rng.choice(
            [
                *GENRES,
                "Tous",
                "Tous",
                "Tous",
                None,
                None,
                "a",
                ", ",
                "Saga, S",
                "renseigné",
                "S.ga",
            ]
        ),
        rng.choice(
            [
                "Toutes",
                "Toutes",
                None,
                "",
                "2000",
                "2010",
                "2010",
                "1900",
                "02010",
                "2015",
            ]
        ),
        rng.choice([None, 0.0, 0.0, 6.0, 6.0, 7.3, 10.0, -1.0, NAN]),
        rng.choice([None, 0, 10, 10, 11, 250, -5]),
        *rng.choice(
            [
                (None, None),
                (None, None),
                (1, 1),
                (2, 3),
                (8, 999),
                (1, None),
                (None, 3),
                (-5, 0),
                (3, 2),
            ]
        ),
    )

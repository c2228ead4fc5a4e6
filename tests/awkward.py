"""Synthetic edge-case rows appended to a copy of the sample tables."""

from __future__ import annotations

import struct
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

EDGE_CASE_IDS = [
    "",
    " ",
    " mv1",
    "MV1",
    "mv1",
    '"mv',
    "#mv",
    "\\N",
    "café",
    "cafe\u0301",
    "映画🎬",
    "a\0b",
]
EDGE_CASE_IDS.append("long-é-" * 400)
_SITE = 7


def blob(m: int, k: int, *words: int, used: int | None = None) -> bytes:
    """Serialize a filter file. ``used`` overrides the word count in the header."""
    return struct.pack(
        f">iii{len(words)}q", m, k, len(words) if used is None else used, *words
    )


def _march_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute, tzinfo=timezone.utc)


def _with_negative_ids(*rows: tuple) -> list[tuple]:
    return [(-i, *row) for i, row in enumerate(rows, 1)]


_RATING_TEXTS = [
    *("0.5", "10.4999", "10.5", "+.5E+1", "100e-1", "1e400", "1e-400", "-7"),
    *("7e", ".", "7d", "0x7"),
    *(
        "0.4999999999999999995",
        "0.4999999999999999994",
        "6.4999999999999999995",
        "٧",
        "7\u2028",
    ),
    *("  2.0  \tx", "\u00a02.0", "0000000000000000000000000000000000000000007"),
]
_RATING_LINES = [f"{key}\t6.5" for key in EDGE_CASE_IDS] + [
    f"odd\t{text}" for text in _RATING_TEXTS
]
_RATING_LINES += ["", "\t", "no tab", "mv1\t1", "mv1\t1"]
_COUNT_LINES = ["007\t0005", "7\t2147483647", "8\t2147483648", "0\t1", "9\t1 "]
_COUNT_LINES.append("9" * 30 + "\t1")

_EXTRA_ROWS = {
    "rating_lines": [
        ("odd.tsv", line_no, line) for line_no, line in enumerate(_RATING_LINES, 1)
    ]
    + [
        ("headed.tsv", 1, "id\trating"),
        ("headed.tsv", 2, "mv2\t5"),
        ("clean.tsv", 1, "mv3\t5"),
    ],
    "title_ratings": [
        (key, Decimal("6.5"), None, date(2025, 2, 1)) for key in EDGE_CASE_IDS
    ]
    + [
        ("mv1", Decimal(rating), 1, date(2025, 2, 2))
        for rating in ("0.5", "0.5", "10.499", "1e19")
    ]
    + [(None, None, None, date(2025, 1, 1)), ("unrated", None, 0, date(2025, 1, 2))],
    "rating_updates": _with_negative_ids(
        ("mv1", "rate", Decimal(2), _march_timestamp(9), _march_timestamp(9, 23, 59)),
        ("", "withdraw", Decimal("1e19"), _march_timestamp(2), _march_timestamp(2)),
        ("", "rate", Decimal(9), _march_timestamp(2), _march_timestamp(3)),
        ("café", "rate", Decimal("6.6"), _march_timestamp(2), _march_timestamp(2)),
        ("ghost", "withdraw", None, _march_timestamp(2), _march_timestamp(2)),
        ("MV1", "rate", None, _march_timestamp(2), _march_timestamp(2)),
        (
            None,
            "rate",
            Decimal(5),
            _march_timestamp(2),
            datetime(2025, 4, 20, tzinfo=timezone.utc),
        ),
    )
    * 2,
    "title_lookups": _with_negative_ids(
        *(
            (key, b, _SITE, _march_timestamp(1, 23, 45), _march_timestamp(2))
            for key in EDGE_CASE_IDS
            for b in (1, 2, 7)
        ),
        (
            "mv1",
            10,
            None,
            datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
            _march_timestamp(2),
        ),
        ("mv1", 2**31 - 1, _SITE, None, _march_timestamp(2)),
        (None, None, None, None, _march_timestamp(31)),
    )
    * 2,
    "title_catalog": [
        (
            key,
            key,
            ["", "film", None][n % 3],
            None,
            -1,
            [None, [], [None, "", "", "x"]][n % 3],
        )
        for n, key in enumerate(EDGE_CASE_IDS)
    ],
    "count_lines": [
        (_SITE, "part", line_no, line) for line_no, line in enumerate(_COUNT_LINES, 1)
    ]
    + [(_SITE, "é", 1, "1\t3"), (_SITE, "z", 9, "1\t4"), (8, "_SUCCESS", 1, "1\t1")],
    "filter_files": [
        (_SITE, "filter1", blob(64, 40, -1) + b"trailing"),
        (_SITE, "filter2", blob(100_000, 1)),
        (_SITE, "filter3", blob(63, 1, -1)),
        (_SITE, "filter4", blob(64, 1, used=2**31 - 1)),
        (_SITE, "filter5", blob(64, 1, used=-1)),
        (_SITE, "filter6", blob(0, 1)),
        (_SITE, "filter7", blob(70_000, 2, *[-2] * 600)),
        (_SITE, "filter8", blob(0, 0)[:11]),
        (_SITE, "filter9", blob(130, 1, 1, 0, 0)),
        (_SITE, "filter01", blob(0, 0)),
        (9, "filter1\n", blob(0, 0)),
    ],
    "stored_filters": _with_negative_ids(
        (_SITE, 1, 0, 1, "murmur3", 200, 1, [1 - 2**63, 0, 0, 0]),
        (_SITE, 1, 0, 2, "murmur3", 200, 1, [1, 0, 4, 0]),
        (_SITE, 2, 0, 1, "murmur3", 64, 1, [None]),
        (_SITE, 2, 0, 2, "murmur3", 2**63 - 1, 1, []),
        (_SITE, 3, 0, 1, "murmur2", -(2**63), -1, [1]),
        (_SITE, 3, 0, 3, "murmur2", 1, 1, [0]),
        (_SITE, 4, 0, 1, "murmur2", 1, 1, [2]),
        (_SITE, 5, 0, 2, "murmur2", 64 * 513, 2, [-1] * 513),
    ),
    "filter_settings": [
        (-1, "murmur2", 0.999999),
        (-2, "murmur3", 1e-9),
        (-3, "murmur3", -0.1),
    ],
    "events": _with_negative_ids(
        (datetime(2024, 1, 2, 23, 59), -1, "", None, None),
        (datetime(2030, 1, 1), -1, "", None, None),
        (None, 1, "view", None, None),
        (datetime(2024, 1, 2), None, "view", None, None),
    ),
    "documents": _with_negative_ids(
        *(
            (text, lang, None, None)
            for text in ("", None, EDGE_CASE_IDS[-1])
            for lang in ("en", "", None)
        )
    ),
}

# Drop bucket 2 from the ratings and bucket 3 from the dump, so each has a bucket the other lacks.
_RATING = pc.field("rating").cast(pa.float64())
_ROW_FILTERS = {
    "title_ratings": _RATING.is_null() | (_RATING < 1.5) | (_RATING >= 2.5),
    "rating_lines": ~pc.match_substring_regex(
        pc.field("line_text"), r"\t(2\.[5-9]|3\.[0-4])"
    ),
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name, rows in _EXTRA_ROWS.items():
        table = pq.read_table(
            source_dir / f"{name}.parquet", filters=_ROW_FILTERS.get(name)
        )
        records = [dict(zip(table.column_names, row)) for row in rows]
        extra_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), target_dir / f"{name}.parquet"
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    for file in source_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(file).empty_table(), target_dir / file.name)

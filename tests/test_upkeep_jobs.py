from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from unittest.mock import Mock

import pytest

from bitsieve.jobs.upkeep import (
    CountingFilters,
    append_to_saved_filters,
    merge_updates_and_rebuild,
)
from bitsieve.operators.build import build_filters, filters_for
from bitsieve.sources.filter_table import FilterTable, load_filters, save_filters
from bitsieve.sources.quarantine import Quarantine
from bitsieve.sources.tables import SCHEMAS
from bitsieve.sources.versioned import BatchId, VersionedTable
from tests.bruteforce import ReferenceFilter, build_sized_filter
from tests.frames import (
    KEYED_SCHEMA,
    SHAPES_SCHEMA,
    checksum_by_group,
    make_df,
    collect_tuples,
)

RATED = [
    ("moves", 1),
    ("moves", 2),
    ("stays", 2),
    ("stays", 2),
    ("goes", 3),
    ("idle", 4),
]


@pytest.fixture
def rated(spark):
    rows = [(key, bucket, Decimal(bucket)) for key, bucket in RATED]
    return make_df(spark, rows, f"{KEYED_SCHEMA}, rating decimal(38,18)")


@pytest.fixture
def updates(spark):
    early, late = (datetime(2025, 3, day, tzinfo=timezone.utc) for day in (1, 2))
    rows = [
        (9, "moves", "withdraw", None, early, late),
        (1, "moves", "rate", Decimal(6), late, late),
        (2, "moves", "rate", Decimal(2), late, late),
        (3, "goes", "withdraw", Decimal(3), early, early),
        (4, "new", "rate", Decimal(5), early, early),
        (5, "stays", "rate", Decimal(11), late, late),
    ]
    return make_df(spark, rows * 2, SCHEMAS["rating_updates"])


@pytest.fixture
def filters_path(rated, tmp_path) -> str:
    save_filters(filters_for(rated), str(tmp_path / "filters"))
    return str(tmp_path / "filters")


def test_append_preserves_shapes_adds_groups_and_is_idempotent(spark, filters_path):
    new_keys = make_df(spark, [("extra", 1), ("new", 5), ("new", 5), (None, 6)])
    for _ in range(2):
        checksums = checksum_by_group(append_to_saved_filters(new_keys, filters_path))
        assert sorted(checksums) == [1, 2, 3, 4, 5]
        assert checksums[1] == ReferenceFilter(["moves", "extra"], 10, 7).checksum()
        assert checksums[5] == build_sized_filter(["new", "new"]).checksum()


def test_rebuild_recovers_from_failure_and_is_idempotent(
    spark, rated, updates, filters_path, tmp_path, monkeypatch
):
    ratings_path = str(tmp_path / "ratings")
    quarantine_path = str(tmp_path / "aside")
    ratings = VersionedTable(spark, ratings_path)
    ratings.replace(rated)

    def run_rebuild():
        return merge_updates_and_rebuild(
            ratings.read(),
            updates,
            ratings_path,
            filters_path,
            quarantine=Quarantine(quarantine_path),
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FilterTable, "replace", Mock(side_effect=InterruptedError))
        run_rebuild()
    assert collect_tuples(ratings.read(), "title_id", "bucket") == sorted(RATED)

    assert [run_rebuild(), run_rebuild()] == [[1, 3, 5], []]
    members = {2: ["moves", "stays", "stays"], 4: ["idle"], 5: ["new"]}
    expected_rows = sorted(
        (key, bucket) for bucket, keys in members.items() for key in keys
    )
    assert collect_tuples(ratings.read(), "title_id", "bucket") == expected_rows
    expected_checksums = {
        bucket: build_sized_filter(keys).checksum() for bucket, keys in members.items()
    }
    assert checksum_by_group(load_filters(spark, filters_path)) == expected_checksums
    assert collect_tuples(spark.read.parquet(quarantine_path), "update_id") == [
        (5,),
        (5,),
    ]


def test_counting_filters_delete_keys_and_apply_batches_idempotently(
    spark, rated, updates, tmp_path
):
    shapes = make_df(
        spark, [(bucket, "murmur3", 10, 7) for bucket in (1, 2, 3)], SHAPES_SCHEMA
    )
    filters = CountingFilters(shapes, str(tmp_path))
    filters.fill(rated)
    for _ in range(2):
        filters.apply(rated, updates, BatchId("feed", 0))
    reference = ReferenceFilter([], 10, 7)
    expected = Counter(reference.positions("moves") + reference.positions("stays"))
    assert collect_tuples(filters.counters()) == sorted(
        (2, *counter) for counter in expected.items()
    )
    members = make_df(spark, [("moves", 2), ("stays", 2)])
    assert collect_tuples(filters.filters()) == collect_tuples(
        build_filters(members, shapes)
    )

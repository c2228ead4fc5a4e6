"""Test streaming jobs across multiple input batches, with restarts and batch retries."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from bitsieve.model import get_filter_shapes
from bitsieve.operators.build import filters_for
from bitsieve.sources.filter_table import load_filters, save_filters
from bitsieve.sources.quarantine import Quarantine
from bitsieve.sources.tables import SCHEMAS, stream_table
from bitsieve.sources.versioned import BatchId, VersionedTable
from bitsieve.streaming import counts, first_seen, growing, renewal, screening, upkeep
from bitsieve.streaming.ledger import LookupLedger
from bitsieve.streaming.members import MemberShards
from bitsieve.streaming.renewal import AutoRebuildScreeningJob
from bitsieve.streaming.replay import replay
from bitsieve.streaming.schedule import StreamSchedule
from tests.awkward import EDGE_CASE_IDS
from tests.bruteforce import ReferenceFilter, shape, build_sized_filter
from tests.frames import (
    make_arrow_table,
    checksum_by_group,
    make_df,
    read_output_lines,
    collect_tuples,
)

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


class FileStreamSource:
    """A Parquet streaming source with one file per input batch, and its consumer's schedule."""

    def __init__(self, spark, base_dir: Path, table_name: str) -> None:
        self._path = base_dir / f"{table_name}.parquet"
        self._schema = SCHEMAS[table_name]
        self._path.mkdir()
        self.stream = stream_table(spark, str(base_dir), table_name)
        self.schedule = StreamSchedule(str(base_dir / "progress"))

    def deliver(self, rows: list[tuple]) -> None:
        staging_file = self._path / "_draft"
        pq.write_table(make_arrow_table(rows, self._schema), staging_file)
        staging_file.rename(self._path / f"{uuid.uuid4()}.parquet")

    def run(self, start_query, *batches: list[tuple]) -> None:
        """Restart the query for each input batch, then force it to reprocess the last one."""
        for rows in batches:
            self.deliver(rows)
            start_query(self.stream, schedule=self.schedule).awaitTermination()
        delete_last_commit(Path(self.schedule.checkpoint_path))
        start_query(self.stream, schedule=self.schedule).awaitTermination()


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Simulate each query failing after writing its last batch but before the checkpoint commit."""
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_batch_no = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_no)).unlink()
        (commits_dir / f".{last_batch_no}.crc").unlink(missing_ok=True)


def rate(update_id: int, key: str, bucket: int, op: str = "rate") -> tuple:
    return (update_id, key, op, Decimal(bucket), START_TIME, START_TIME)


def make_lookup_row(
    lookup_id: int, key: str | None, bucket: int | None = 1, hour: float = 0
) -> tuple:
    event_time = START_TIME + timedelta(hours=hour)
    return (lookup_id, key, bucket, 1, event_time, event_time)


def test_bucket_counts(spark, tmp_path):
    (tmp_path / "in").mkdir()
    paths = [str(tmp_path / name) for name in ("in", "counts", "invalid")]

    def process_available():
        schedule = StreamSchedule(str(tmp_path / "progress"))
        for query in counts.start_bucket_counts(spark, *paths, schedule):
            query.awaitTermination()

    for name, text in (("a.tsv", "id\trating\na\t6.5\n"), ("b.tsv", "a\t6.5\n\t1\n\n")):
        (tmp_path / "in" / name).write_text(text)
        process_available()
    delete_last_commit(tmp_path / "progress")
    process_available()
    bucket_counts = VersionedTable(spark, paths[1]).read()
    assert collect_tuples(bucket_counts, "bucket", "n", "m", "k") == [
        (1, 1, 10, 7),
        (7, 2, 19, 7),
    ]
    assert sorted(read_output_lines(tmp_path / "invalid")) == ["", "id\trating"]


def test_incremental_filter_updates(spark, tmp_path):
    path = str(tmp_path / "filters")
    quarantine_path = str(tmp_path / "aside")
    initial_keys = [f"mv{n}" for n in range(9000)]
    save_filters(
        filters_for(make_df(spark, [(key, 1) for key in initial_keys] + [("a", 2)])),
        path,
    )
    FileStreamSource(spark, tmp_path, "rating_updates").run(
        partial(
            upkeep.start_filter_upkeep,
            filters_path=path,
            quarantine=Quarantine(quarantine_path),
        ),
        [rate(1, "x", 1), rate(2, "a", 2, "withdraw")],
        [rate(1, "x", 1), rate(3, "", 1), rate(4, "homeless", 3)],
    )
    assert checksum_by_group(load_filters(spark, path)) == {
        1: ReferenceFilter([*initial_keys, "x", ""], *shape(9000, 0.01)).checksum(),
        2: build_sized_filter(["a"]).checksum(),
    }
    assert collect_tuples(spark.read.parquet(quarantine_path), "title_id") == [
        ("homeless",)
    ]


def test_running_query_ingests_new_files(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "rating_updates")
    path = str(tmp_path / "filters")
    save_filters(filters_for(make_df(spark, [("a", 1)] * 50)), path)
    schedule = StreamSchedule(str(tmp_path / "progress"), every="50 milliseconds")
    query = upkeep.start_filter_upkeep(source.stream, path, schedule)
    try:
        for expected_keys in ("ab", "abc"):
            source.deliver([rate(len(expected_keys), expected_keys[-1], 1)])
            # The first call may return after a file listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            expected = ReferenceFilter(expected_keys, *shape(50, 0.01)).checksum()
            assert checksum_by_group(load_filters(spark, path)) == {1: expected}
    finally:
        query.stop()


def test_merging_shards(spark, tmp_path):
    def make_shard_row(filter_id: int, m: int, word: int) -> tuple:
        return (filter_id, 1, 1, filter_id, 1, "murmur2", m, 1, [word])

    path = str(tmp_path / "united")
    quarantine_path = str(tmp_path / "aside")
    group_cols = ["site_id"]
    FileStreamSource(spark, tmp_path, "stored_filters").run(
        partial(
            upkeep.start_merging,
            groups=group_cols,
            table_path=path,
            quarantine=Quarantine(quarantine_path),
        ),
        [make_shard_row(1, 8, 1), make_shard_row(2, 9, 2)],
        [make_shard_row(3, 8, 4), make_shard_row(4, 8, 4), make_shard_row(5, 8, 256)],
    )
    merged = upkeep.merged_filters_table(spark, path, group_cols).read()
    assert collect_tuples(merged, "m", "inputs", "words") == [(8, 3, [5]), (9, 1, [2])]
    assert collect_tuples(spark.read.parquet(quarantine_path), "filter_id") == [(5,)]


def test_ids_expire_from_rolling_filters(spark, tmp_path):
    path = str(tmp_path / "daily")
    FileStreamSource(spark, tmp_path, "title_lookups").run(
        lambda stream, schedule: upkeep.start_daily_filters(
            stream, 100, path, schedule
        ),
        [
            make_lookup_row(1, "a", hour=23.9),
            make_lookup_row(2, "b", hour=24),
            make_lookup_row(3, None, hour=99),
        ],
        [make_lookup_row(4, "late", hour=1), make_lookup_row(2, "b", hour=24)],
    )
    keys_by_day = {1: ["a", "late"], 2: ["a", "late", "b"], 3: ["b"]}
    assert checksum_by_group(
        upkeep.rolling_filters(load_filters(spark, path), days=2)
    ) == {
        date(2025, 3, day): ReferenceFilter(keys, *shape(100, 0.01)).checksum()
        for day, keys in keys_by_day.items()
    }


def test_screening_routes_lookups_exactly_once_despite_late_data(
    spark, tmp_path, either_way
):
    filters_path = str(tmp_path / "filters")
    ledger_path = str(tmp_path / "routed")
    save_filters(
        filters_for(make_df(spark, [("a", 1), ("b", 3)]), p=1e-6), filters_path
    )
    source = FileStreamSource(spark, tmp_path, "title_lookups")
    source.run(
        lambda stream, schedule: screening.start_screening(
            stream, filters_path, ledger_path, schedule
        ),
        [make_lookup_row(1, "a"), make_lookup_row(1, "a"), make_lookup_row(2, "b")],
        [],
        [make_lookup_row(3, "a", 2, hour=9000), make_lookup_row(4, "a", 11, hour=9000)],
        [
            make_lookup_row(1, "a"),
            make_lookup_row(5, None),
            make_lookup_row(6, "a", None),
            make_lookup_row(3, "a", 2, hour=9000),
        ],
    )
    expected_routes = ["forward", "refuse", "refuse", "invalid", "invalid", "invalid"]
    routed = LookupLedger(source.stream, ledger_path).read()
    assert collect_tuples(routed, "lookup_id", "route") == list(
        enumerate(expected_routes, 1)
    )


def test_deduplicating_late_lookup_reads_only_its_original_batch(spark, tmp_path):
    def record_batch(batch_no: int, hours: list[int]):
        df = make_df(
            spark,
            [make_lookup_row(x, "a", hour=x) for x in hours],
            SCHEMAS["title_lookups"],
        )
        ledger = LookupLedger(df, str(tmp_path))
        batch_id = BatchId("feed", batch_no)
        return ledger.record(
            df,
            batch_id,
            lambda new_lookups: new_lookups.withColumn("route", lit("refuse")),
        )

    for batch_no, hours in enumerate([[0, 1], [5, 30], [50]]):
        record_batch(batch_no, hours)
    pruned_files = list(tmp_path.glob("batch=feed-[12]/*/*.parquet"))
    for file in pruned_files:
        file.write_bytes(b"unreadable")
    assert pruned_files and collect_tuples(record_batch(3, [1, 99]), "lookup_id") == [
        (99,)
    ]


def test_small_batch_reads_only_matching_member_shard(spark, tmp_path):
    ratings = make_df(spark, [(f"mv{n}", 1) for n in range(800)])
    members = MemberShards(ratings, str(tmp_path), shard_rows=100)
    shard_members = members.rows.where(members.needed_by(make_df(spark, [("mv7", 1)])))
    ((shard,),) = collect_tuples(shard_members.where("title_id = 'mv7'"), "shard")
    for pruned_file in tmp_path.glob(f"rows-*/shard=[!{shard}]/*.parquet"):
        pruned_file.write_bytes(b"unreadable")
    assert 50 < len(shard_members.collect()) < 200


def test_incremental_batch_writes_only_affected_pages(spark, tmp_path):
    path = tmp_path / "daily"
    FileStreamSource(spark, tmp_path, "title_lookups").run(
        lambda stream, schedule: upkeep.start_daily_filters(
            stream, 10**6, str(path), schedule
        ),
        [make_lookup_row(1, "a")],
        [make_lookup_row(2, "b")],
    )
    delta_pages, initial_pages = sorted(
        pq.read_table(data_dir).num_rows for data_dir in path.glob("rows-*")
    )
    assert delta_pages <= 7 and initial_pages == 293


def test_late_lookups_update_their_event_time_window(spark, tmp_path):
    ratings = make_df(spark, [("a", 1)])
    reference = build_sized_filter(["a"])
    false_positive = next(key for key in map(str, range(10**5)) if key in reference)
    true_negative = next(key for key in map(str, range(10**5)) if key not in reference)
    paths = str(tmp_path / "ledger"), str(tmp_path / "hourly")
    FileStreamSource(spark, tmp_path, "title_lookups").run(
        lambda stream, schedule: screening.start_hourly_monitor(
            stream, ratings, filters_for(ratings), *paths, schedule
        ),
        [
            make_lookup_row(1, false_positive, hour=0.1),
            make_lookup_row(2, "a", hour=500),
            make_lookup_row(3, "a", 2),
        ],
        [
            make_lookup_row(1, false_positive, hour=0.1),
            make_lookup_row(4, true_negative, hour=0.9),
            make_lookup_row(5, None),
        ],
    )
    hourly = (
        screening.hourly_errors_table(spark, paths[1])
        .read()
        .toArrow()
        .sort_by("hour_start")
    )
    assert [tuple(row.values()) for row in hourly.to_pylist()] == [
        (START_TIME, 1, 2, 2, 1, 0.5),
        (START_TIME + timedelta(hours=500), 1, 1, 0, 0, None),
    ]


def test_first_seen_deduplicates_ids_across_restarts(spark, tmp_path):
    keys = [f"mv{n % 90_000}" for n in range(120_000)] + (
        EDGE_CASE_IDS + ["hot"] * 20_000 + [None]
    ) * 2
    rows = [make_lookup_row(lookup_id, key) for lookup_id, key in enumerate(keys)]
    path = str(tmp_path / "emitted")
    sizes = iter([900_000, 64, 10**7])
    FileStreamSource(spark, tmp_path, "title_lookups").run(
        lambda stream, schedule: first_seen.start_first_seen(
            stream, next(sizes), path, schedule
        ),
        rows[:60_000],
        rows[50_000:],
    )
    emitted = collect_tuples(spark.read.parquet(path))
    assert all(keys[lookup_id] == key is not None for key, lookup_id in emitted)
    assert 0.99 * len(set(keys)) < len(emitted) == len(dict(emitted))


def test_growing_filters_meet_target_fp_rate_across_tiers(spark, tmp_path):
    path = str(tmp_path / "filters")
    batch_bounds = (0, 100, 300, 900, 12_000)
    members = [(f"mv{n}", 1) for n in range(batch_bounds[-1])] + [("", 2)]
    FileStreamSource(spark, tmp_path, "rating_updates").run(
        partial(growing.start_growing_filters, filters_path=path, slice_capacity=5000),
        *(
            [rate(n, *members[n]) for n in [*range(start // 2, end), -1]]
            for start, end in zip(batch_bounds, batch_bounds[1:])
        ),
    )
    filters = load_filters(spark, path)
    tiers = collect_tuples(
        get_filter_shapes(filters).select("bucket", "tier", "slices").distinct()
    )
    assert tiers == [(1, 1, 1), (1, 2, 1), (1, 3, 3), (2, 1, 1)]

    probes = spark.range(10_000, 40_000).selectExpr("'mv' || id AS title_id")
    report = sorted(
        growing.audit_growing_filters(
            filters, make_df(spark, members), probes
        ).collect()
    )
    assert [row[:4] for row in report] == [(1, 12_000, 0, 28_000), (2, 1, 0, 30_000)]
    for row in report:
        assert row.false_positives <= 0.01 * row.negatives
        assert 0 < row.total_bits <= 100 * row.members + 20_000


def test_drifted_filter_is_swapped_after_failure_and_restart(
    spark, tmp_path, monkeypatch
):
    ratings = make_df(spark, [(f"mv{n}", n % 2 + 1) for n in range(200)])
    updates = FileStreamSource(spark, tmp_path, "rating_updates")
    lookups = FileStreamSource(spark, tmp_path, "title_lookups")
    job = AutoRebuildScreeningJob(ratings, str(tmp_path / "screen"))

    def process_available():
        job.start(updates.stream, lookups.stream, lookups.schedule).awaitTermination()

    def make_lookup_batch(start_id: int) -> list[tuple]:
        probes = [(f"new{n}", 1) for n in range(300)] + [("loner", 3), ("mv0", 1)]
        probes += [(f"unknown{n}", bucket) for n in range(1000) for bucket in (1, 2)]
        return [
            make_lookup_row(lookup_id, *probe)
            for lookup_id, probe in enumerate(probes, start_id)
        ]

    inserts = [rate(n, f"new{n}", 1) for n in range(300)]
    updates.deliver([*inserts, rate(300, "loner", 3), rate(301, "mv0", 1, "withdraw")])
    lookups.deliver(make_lookup_batch(0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            AutoRebuildScreeningJob, "_swap", Mock(side_effect=InterruptedError)
        )
        process_available()
    lookups.deliver(make_lookup_batch(0) + make_lookup_batch(10_000))
    process_available()

    history = {(row.batch_no, row.bucket): row for row in job.history().collect()}
    assert [key for key, row in history.items() if row.rebuilt] == [(0, 1)]
    assert history[0, 1].fp_rate > 0.3 > 0.02 > history[1, 1].fp_rate
    assert (history[1, 1].lookups, history[1, 1].negatives) == (1301, 1001)
    assert history[1, 2].negatives == 2000

    current_keys = [f"mv{n}" for n in range(2, 200, 2)] + [
        f"new{n}" for n in range(300)
    ]
    filters = load_filters(spark, str(tmp_path / "screen/filters"))
    checksums = checksum_by_group(filters.drop("slices", "slice_no"))
    assert (
        checksums[1]
        == ReferenceFilter(
            current_keys, *shape(1.25 * len(current_keys), 0.01)
        ).checksum()
    )
    routed = LookupLedger(lookups.stream, str(tmp_path / "screen/lookups")).read()
    assert (
        collect_tuples(routed.where("title_id RLIKE '^(new|loner)'"), "route")
        == [("forward",)] * 602
    )


def test_query_detects_recent_drift_and_swaps_filter_without_restart(spark, tmp_path):
    """Day 0 has high volume and no drift. Titles are withdrawn on day 1 and queried on days 1-3."""
    ratings = make_df(spark, [(f"mv{n}", 1) for n in range(2000)])
    withdrawn_at = START_TIME + timedelta(hours=25)
    withdrawals = [
        (n, f"mv{n}", "withdraw", None, withdrawn_at, withdrawn_at) for n in range(100)
    ]
    probes = [(f"unknown{n}", 0) for n in range(50_000)]
    probes += [(f"mv{n}", day) for n in range(300) for day in (1, 2, 3)]
    logs = [
        make_df(spark, withdrawals, SCHEMAS["rating_updates"]),
        make_df(
            spark,
            [
                make_lookup_row(n, key, hour=24 * day)
                for n, (key, day) in enumerate(probes)
            ],
            SCHEMAS["title_lookups"],
        ),
    ]
    job = AutoRebuildScreeningJob(
        ratings, str(tmp_path), window=2, slice_bits=5000, shard_rows=700
    )
    start_spy = Mock(wraps=job.start)
    replay(logs, start_spy, periods=4)

    history = sorted(job.history().where("bucket = 1").collect())
    assert start_spy.call_count == 1
    assert [row.rebuilt for row in history] == [False, False, True, False]
    outcomes = [(row.batch_false_positives, row.refused) for row in history]
    assert outcomes[1:3] == [(0, 0), (100, 0)] and 95 <= outcomes[3][1] <= 100
    assert (
        sum(x.batch_false_positives for x in history)
        < 0.02 * history[0].batch_negatives
    )
    assert load_filters(spark, f"{tmp_path}/filters").where("m > 5000").isEmpty()


def test_latest_update_determines_membership_despite_out_of_order_arrival(
    spark, tmp_path
):
    ratings = make_df(
        spark, [("kept", 1), ("kept", 2), ("moved", 3), ("gone", 4), ("back", 5)]
    )
    updates = FileStreamSource(spark, tmp_path, "rating_updates")
    lookups = FileStreamSource(spark, tmp_path, "title_lookups")
    job = AutoRebuildScreeningJob(ratings, str(tmp_path / "screen"), tolerance=100)

    early_updates = [
        rate(5, "moved", 6),
        rate(6, "gone", 4, "withdraw"),
        rate(7, "back", 5, "withdraw"),
    ]
    late_updates = [rate(1, "moved", 7), rate(2, "gone", 4), rate(8, "back", 5)]
    titles = ["kept", "kept", "moved", "gone", "back", "moved", "moved"]
    lookup_rows = [
        make_lookup_row(bucket, key, bucket) for bucket, key in enumerate(titles, 1)
    ]
    for source, rows in [
        (updates, early_updates),
        (updates, late_updates),
        (lookups, lookup_rows),
    ]:
        source.deliver(rows)
        job.start(updates.stream, lookups.stream, lookups.schedule).awaitTermination()

    history = job.history().where("lookups > 0")
    assert collect_tuples(history, "refused") == [(0,)] * len(lookup_rows)
    assert collect_tuples(history.where("batch_false_positives != 0"), "bucket") == [
        (3,),
        (4,),
        (7,),
    ]


def test_rebuild_merges_only_updates_for_titles_in_target_buckets(
    spark, tmp_path, monkeypatch, either_way
):
    ratings = make_df(spark, [("kept", 2), ("kept", 3), ("left", 2), ("gone", 2)])
    updates = FileStreamSource(spark, tmp_path, "rating_updates")
    lookups = FileStreamSource(spark, tmp_path, "title_lookups")
    relevant_updates = [
        rate(1, "left", 1),
        rate(2, "gone", 2, "withdraw"),
        rate(3, "came", 2),
    ]
    relevant_updates += [rate(4, "passed", 2), rate(5, "passed", 1)]
    relevant_updates += [rate(100 + n, f"new{n}", 2) for n in range(50)]
    updates.deliver(
        relevant_updates + [rate(1000 + n, f"other{n}", 1) for n in range(500)]
    )
    probes = [("kept", 2), ("kept", 2), ("kept", 1), ("came", 1)]
    probes += [(f"unknown{n}", 1) for n in range(50)]
    lookups.deliver(
        [make_lookup_row(lookup_id, *probe) for lookup_id, probe in enumerate(probes)]
    )
    job = AutoRebuildScreeningJob(ratings, str(tmp_path / "screen"), tolerance=100)
    job.start(updates.stream, lookups.stream, lookups.schedule).awaitTermination()
    history = job.history().where("lookups > 0")
    metrics = collect_tuples(
        history, "bucket", "lookups", "batch_negatives", "batch_false_positives"
    )
    assert metrics == [(1, 52, 51, 51), (2, 2, 0, 0)]

    monkeypatch.setattr(
        renewal, "latest_updates", merge_spy := Mock(wraps=renewal.latest_updates)
    )
    members = sorted(
        (key, 2) for key in ["kept", "came", *(f"new{n}" for n in range(50))]
    )
    assert collect_tuples(job._members([2])) == members
    assert [call.args[0].count() for call in merge_spy.call_args_list] == [53]


def test_replay_delivers_rows_exactly_once_in_arrival_order(spark):
    log = make_df(
        spark,
        [make_lookup_row(n, "a", hour=n) for n in (9, 0, 5, 1, 8)],
        SCHEMAS["title_lookups"],
    )
    batches = []

    def start_query(stream, schedule):
        return schedule.for_each_batch(
            stream, lambda df, _: batches.append(collect_tuples(df, "lookup_id"))
        )

    replay([log], start_query, periods=3)
    assert batches == [[(0,), (1,)], [(5,)], [(8,), (9,)]]

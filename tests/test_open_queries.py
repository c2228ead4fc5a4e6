"""Check queries with no SQL equivalent against exact values, within their error bounds."""

import math

import pytest

from bitsieve.queries import audits, designs, estimating, streams
from bitsieve.queries.statements import load_statement
from tests.bruteforce import cascade_levels, shape
from tests.comparing import sql_rows
from tests.frames import collect_tuples


def test_sampled_audit(spark, awkward_dir):
    full_audit = sorted(
        sql_rows(load_statement("audits/bucket_error_rates"), awkward_dir)
    )
    estimates = sorted(audits.sampled_audit(spark, awkward_dir).collect())
    for row, (bucket, _, _, negatives, _, fp_rate) in zip(
        estimates, full_audit, strict=True
    ):
        assert (row.bucket, row.negatives) == (bucket, negatives)
        assert abs(row.sampled - 0.1 * negatives) <= 5 * math.sqrt(0.09 * negatives)
        assert abs(row.hits - row.sampled * fp_rate) <= 5 * math.sqrt(
            row.sampled * fp_rate
        )


def test_filter_cascade(spark, awkward_dir):
    ids_by_bucket = sql_rows(
        "WITH $rated SELECT bucket, list(title_id) FROM rated GROUP BY 1", awkward_dir
    )
    expected = cascade_levels({bucket: set(ids) for bucket, ids in ids_by_bucket})
    assert collect_tuples(designs.filter_cascade(spark, awkward_dir)) == expected


def test_estimate_distinct_from_bits(spark, awkward_dir):
    sql = """WITH seen AS (SELECT make_timestamp(epoch_us(arrived_at))::DATE AS day, title_id
                           FROM title_lookups WHERE title_id IS NOT NULL)
             SELECT d.day, count(DISTINCT title_id) FILTER (s.day = d.day), count(DISTINCT title_id)
             FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day <= d.day
             GROUP BY d.day ORDER BY d.day"""
    result = collect_tuples(estimating.estimate_distinct_from_bits(spark, awkward_dir))
    for row, exact in zip(result, sql_rows(sql, awkward_dir), strict=True):
        assert row[0] == exact[0]
        assert row[1:] == pytest.approx(exact[1:], rel=0.03)


def test_estimate_dump_overlap(spark, awkward_dir):
    sql = """WITH $rated, $dump
             SELECT bucket, count(was), count(now), count(*), count(was + now)
             FROM (SELECT DISTINCT bucket, title_id, 1 AS was FROM rated)
             FULL JOIN (SELECT DISTINCT bucket, title_id, 1 AS now FROM dump)
             USING (bucket, title_id)
             GROUP BY bucket ORDER BY bucket"""
    result = collect_tuples(estimating.estimate_dump_overlap(spark, awkward_dir))
    for row, exact in zip(result, sql_rows(sql, awkward_dir), strict=True):
        assert row[0] == exact[0]
        assert row == pytest.approx(exact, abs=0.03 * exact[3])


def test_size_from_distinct_estimate(spark, awkward_dir):
    sql = """SELECT asked_bucket, count(*), count(DISTINCT title_id) FROM title_lookups
             WHERE title_id IS NOT NULL AND asked_bucket BETWEEN 1 AND 10 GROUP BY 1 ORDER BY 1"""
    result = sorted(
        estimating.size_from_distinct_estimate(spark, awkward_dir).collect()
    )
    for row, (bucket, n, distinct_count) in zip(
        result, sql_rows(sql, awkward_dir), strict=True
    ):
        assert (row.asked_bucket, row.n, row.m_by_rows) == (
            bucket,
            n,
            shape(n, 0.01)[0],
        )
        assert row.distinct_estimate == pytest.approx(distinct_count, rel=0.05)
        assert (row.m, row.k) == shape(row.distinct_estimate, 0.01)


def test_stream_first_seen_ids(spark, awkward_dir):
    sql = "SELECT title_id, lookup_id FROM title_lookups WHERE title_id IS NOT NULL"
    input_pairs = set(sql_rows(sql, awkward_dir))
    emitted = collect_tuples(streams.stream_first_seen_ids(spark, awkward_dir))
    assert input_pairs.issuperset(emitted)
    assert 0.99 * len(dict(input_pairs)) <= len(emitted) == len(dict(emitted))


def test_stream_growing_filters(spark, awkward_dir):
    sql = """WITH $updates
             SELECT bucket, count(DISTINCT u.title_id),
                    (SELECT count(*) FROM title_catalog) - count(DISTINCT c.title_id)
             FROM rate_updates u LEFT JOIN title_catalog c ON c.title_id = u.title_id
             GROUP BY bucket ORDER BY bucket"""
    result = sorted(streams.stream_growing_filters(spark, awkward_dir).collect())
    for row, exact in zip(result, sql_rows(sql, awkward_dir), strict=True):
        assert (row.bucket, row.members, row.negatives, row.false_negatives) == (
            *exact,
            0,
        )
        assert row.false_positives <= 0.02 * row.negatives
        assert 0 < row.total_bits <= 100 * row.members + 20_000


def test_stream_rebuild_and_swap(spark, awkward_dir):
    sql = """SELECT asked_bucket, count(DISTINCT lookup_id) FROM title_lookups
             WHERE title_id IS NOT NULL AND asked_bucket BETWEEN 1 AND 10 GROUP BY 1 ORDER BY 1"""
    history = streams.stream_rebuild_and_swap(spark, awkward_dir)
    assert collect_tuples(history.groupBy("bucket").sum("lookups")) == sql_rows(
        sql, awkward_dir
    )
    for row in history.collect():
        assert 0 <= row.false_positives <= row.negatives
        assert not row.rebuilt or row.fp_rate > 0.02

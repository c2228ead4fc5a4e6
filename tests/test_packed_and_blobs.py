import random

import pytest

from bitsieve.jobs.exchange import export_filters, import_filters, merge_shard_filters
from bitsieve.model import InvalidInput
from bitsieve.operators.blobs import export_filter_blobs, import_filter_blobs
from bitsieve.operators.packed import (
    compare_filters,
    describe_filters,
    pack_filters,
    unpack_filters,
)
from bitsieve.sources.filter_files import (
    load_filter_files,
    read_filter_files,
    write_filter_files,
)
from bitsieve.sources.filter_table import load_filters
from bitsieve.sources.quarantine import Quarantine
from tests.awkward import blob
from tests.frames import PACKED_SCHEMA, make_df, collect_tuples

_RANDOM = random.Random(1)
VALID_FILTERS = [
    (1, "murmur2", 0, 0, []),
    (2, "murmur2", 200, 1, [1 - 2**63, 0, 0, 0]),
    (3, "murmur2", 100, 3, [36046423565008896, 268701728]),
    (
        4,
        "murmur2",
        64 * 1100,
        2,
        [_RANDOM.getrandbits(64) - 2**63 for _ in range(600)] + [0] * 500,
    ),
    (5, "murmur2", 65, 1, [0, 0]),
]
INVALID_FILTER = (6, "murmur2", 3, 1, [8])


def test_exported_blobs_match_known_bytes(spark):
    blobs = dict(
        collect_tuples(
            export_filter_blobs(make_df(spark, VALID_FILTERS, PACKED_SCHEMA)),
            "bucket",
            "blob",
        )
    )
    assert blobs[1] == bytes(12)
    assert blobs[2].hex() == "000000c800000001000000018000000000000001"
    assert blobs[3].hex() == "00000064000000030000000200801008000400000000000010041020"


def test_blob_export_import_round_trip(spark):
    blobs = export_filter_blobs(make_df(spark, VALID_FILTERS, PACKED_SCHEMA))
    files = blobs.selectExpr("'filter' || bucket AS file_name", "blob AS file_bytes")
    assert (
        collect_tuples(import_filter_blobs(files).drop("file_name", "status"))
        == VALID_FILTERS
    )


def test_unpack_pack_round_trip(spark):
    assert (
        collect_tuples(
            pack_filters(
                unpack_filters(make_df(spark, VALID_FILTERS, PACKED_SCHEMA), ["bucket"])
            )
        )
        == VALID_FILTERS
    )


def test_filter_files_match_blobs_and_round_trip(spark, tmp_path):
    packed = make_df(
        spark,
        VALID_FILTERS + [(bucket + 5, *rest) for bucket, *rest in VALID_FILTERS],
        PACKED_SCHEMA,
    )
    write_filter_files(unpack_filters(packed, ["bucket"]), str(tmp_path))
    for bucket, data in collect_tuples(export_filter_blobs(packed), "bucket", "blob"):
        assert (tmp_path / f"filter{bucket}").read_bytes() == data
    assert collect_tuples(
        pack_filters(load_filter_files(spark, str(tmp_path)))
    ) == collect_tuples(packed)


def test_describe_filters_reports_validity_and_bit_stats(spark):
    stats_df = describe_filters(
        make_df(spark, [*VALID_FILTERS[:3], INVALID_FILTER], PACKED_SCHEMA)
    )
    assert collect_tuples(
        stats_df, "bucket", "sound", "bit_length", "set_bits", "fill"
    ) == [
        (1, True, 0, 0, 0.0),
        (2, True, 64, 2, 0.01),
        (3, True, 93, 8, 0.08),
        (6, False, None, None, None),
    ]


def test_compare_filters_reports_shape_mismatch_despite_equal_bits(spark):
    left, right = (
        make_df(spark, [(1, "murmur2", m, 1, [5])], PACKED_SCHEMA) for m in (10, 11)
    )
    assert collect_tuples(compare_filters(left, right, ["bucket"])) == [
        (1, "other_shape", None, None)
    ]


def test_export_quarantines_invalid_filters(spark, tmp_path):
    packed = make_df(spark, [*VALID_FILTERS, INVALID_FILTER], PACKED_SCHEMA)
    quarantine_path = str(tmp_path / "aside")
    assert export_filters(
        packed, str(tmp_path / "blobs"), Quarantine(quarantine_path)
    ).count() == len(VALID_FILTERS)
    assert collect_tuples(spark.read.parquet(quarantine_path)) == [INVALID_FILTER]


def test_import_reads_partition_dirs_and_quarantines_corrupt_files(spark, tmp_path):
    files = {
        "filter1": blob(130, 2, 5),
        "filter2": blob(64, 1, 1)[:-1],
        "filter3": b"",
        "x": b"x",
    }
    for site in (1, 2):
        (tmp_path / f"in/site={site}").mkdir(parents=True)
        for name, data in files.items():
            (tmp_path / f"in/site={site}/{name}").write_bytes(data)
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "aside")
    files_df = read_filter_files(spark, str(tmp_path / "in"))
    import_filters(files_df, table_path, ["site"], Quarantine(quarantine_path))

    saved = collect_tuples(pack_filters(load_filters(spark, table_path)))
    assert saved == [(site, 1, "murmur2", 130, 2, [5, 0, 0]) for site in (1, 2)]
    corrupt = collect_tuples(spark.read.parquet(quarantine_path), "site", "file_name")
    assert corrupt == [
        (site, name) for site in (1, 2) for name in ("filter2", "filter3")
    ]


def test_shard_merge_raises_or_quarantines_on_shape_mismatch(spark, tmp_path):
    shards = [(1, 9, 1), (1, 9, 4), (2, 8, 1), (2, 9, 1)]
    rows = [(bucket, "murmur2", m, 1, [word]) for bucket, m, word in shards]
    packed = make_df(spark, rows, PACKED_SCHEMA)
    table_path = str(tmp_path / "table")
    with pytest.raises(InvalidInput, match="differ in shape"):
        merge_shard_filters(packed, ["bucket"], table_path, Quarantine(strict=True))
    merge_shard_filters(
        packed, ["bucket"], table_path, Quarantine(str(tmp_path / "aside"))
    )
    assert collect_tuples(pack_filters(load_filters(spark, table_path))) == [
        (1, "murmur2", 9, 1, [5])
    ]
    assert collect_tuples(spark.read.parquet(str(tmp_path / "aside/mismatched"))) == [
        (2, 2)
    ]

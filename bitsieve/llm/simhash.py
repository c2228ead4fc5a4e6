"""SimHash near-duplicate detection, using the anchors of a covering code to generate candidates.

Every bit string lies within the code's covering radius of some anchor, its *home*. If two strings
differ in at most ``t`` bits, each lies within the radius plus ``t`` of the other's home. So each
string is *indexed* at its home and *probes* all anchors within that distance, and each anchor
compares its indexed strings with its probes. See Afrati et al., "Anchor-Points Algorithms for
Hamming and Edit Distances Using MapReduce" (2014).

A code over all 64 bits would need thousands of probes per fingerprint, or have so few anchors that
each receives much of the corpus. The anchors are therefore the 2**26 codewords of the perfect
Hamming code of length 31 and radius 1, applied to each half of the fingerprint. The halves share
the threshold: fingerprints within 4 bits are within 2 in the first half or within 1 in the second.
That takes about 170 probes, has no false negatives, and compares one unrelated pair in 400,000.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
    xxhash64,
)

from bitsieve.llm.batches import concat_ranges, rebatch_by_size
from bitsieve.llm.columns import null_to_empty
from bitsieve.llm.components import connected_components, find_local_roots
from bitsieve.plans.materialize import checkpoint
from bitsieve.plans.skew import join_lookup, join_salted, shuffle_partitions

HASH_SEED = 42
CODE_BITS = 31
COVERING_RADIUS = 1
_PARITY_BITS = 5
_MAX_SUPPORTED_DISTANCE = 7

_SHINGLES_PER_BATCH = 2**16
_PAIRS_PER_BATCH = 2**19
_BLOCK_BYTES = 4 * 2**20
# Ratio of a cell's probe capacity to its capacity for indexed fingerprints.
_PROBES_PER_INDEXED_FINGERPRINT = 64
# Expected number of indexed fingerprints that skew detection samples from a full cell.
_SAMPLES_PER_CELL = 64


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, 64-bit ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. It is null only if all those ids
    are null. Null, empty and blank texts have the fingerprint 0, which is matched like any other.
    Duplicate input rows produce identical output rows, and empty input produces no rows.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    fingerprinted = checkpoint(docs.select(col(id_col).alias("id"), fingerprint))
    distinct = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    )

    edges = find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    root = coalesce("root", "fingerprint")
    with_roots = checkpoint(
        distinct.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = join_salted(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    clustered = join_salted(fingerprinted, assignments, ["fingerprint"])
    return clustered.select(col("id").alias(id_col), "fingerprint", "component_id")


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lower-cased. Repeated shingles count each
    time, and a text that is shorter than a shingle is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64()
        )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted)),
        itertools.repeat(HASH_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_capacity: int = 2048
) -> DataFrame:
    """Return edges ``(left, right)`` with the same components as all pairs within ``max_distance``.

    ``fingerprints`` holds distinct values of ``fingerprint``. Tasks emit a spanning forest of the
    pairs that they find, so a dense cluster of near duplicates does not yield all its pairs. An
    anchor with more than about ``cell_capacity`` indexed fingerprints, or with very many probes, is
    salted into a grid of cells that still compares every indexed fingerprint with every probe.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    spark = fingerprints.sparkSession
    probe_masks = broadcast(_build_probe_masks(spark, max_distance))
    repartitioned = fingerprints.repartition(shuffle_partitions(spark), "fingerprint")
    skewed_anchors = _find_skewed_anchors(fingerprints, probe_masks, cell_capacity)
    probes = join_lookup(
        _generate_anchor_probes(repartitioned, probe_masks),
        skewed_anchors,
        ["anchor"],
        "left",
    )

    # Replicate each indexed fingerprint across one grid row ("lane") and each probe across one grid
    # column ("stripe"), so that every pair shares a cell.
    grid_rows = coalesce("lanes", lit(1))
    grid_cols = coalesce("stripes", lit(1))
    salt = F.abs(F.hash("fingerprint").cast("long"))
    num_replicas = when(col("home"), grid_cols).otherwise(grid_rows)
    cell = when(col("home"), salt % grid_rows * grid_cols + col("copy")).otherwise(
        col("copy") * grid_cols + salt % grid_cols
    )
    salted = (
        probes.withColumn("copy", explode(sequence(lit(0), num_replicas - 1)))
        .select((cell * 2**32 + col("anchor")).alias("cell"), "home", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _rebatch_by_cell(batches):
            nodes = roots = np.empty(0, np.int64)
            for left, right in _iter_near_duplicate_pairs(cells, max_distance):
                nodes, roots = find_local_roots(
                    np.append(nodes, left), np.append(roots, right)
                )
            yield pa.record_batch(
                {"left": nodes[nodes != roots], "right": roots[nodes != roots]}
            )

    return salted.mapInArrow(build_edges, "left long, right long")


def _build_probe_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks that map a fingerprint half to each anchor in range, keyed by syndrome.

    A word's syndrome is the XOR of the 1-based positions of its set bits, and anchors have the
    syndrome 0. The home anchor's mask is listed twice, once for indexing and once for probing.
    There are about 5,500 rows for a distance of 4, and 73,000 for the maximum supported distance.
    """
    thresholds = [max_distance // 2, (max_distance - 1) // 2]
    probe_masks = [
        {
            "half": half,
            "syndrome": functools.reduce(operator.xor, positions, 0),
            "flips": sum(1 << position - 1 for position in positions),
            "home": is_indexed,
        }
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
        for is_indexed, radius in [
            (True, COVERING_RADIUS),
            (False, COVERING_RADIUS + threshold),
        ]
        for num_flips in range(radius + 1)
        for positions in itertools.combinations(range(1, CODE_BITS + 1), num_flips)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(probe_masks))


def _generate_anchor_probes(
    fingerprints: DataFrame, probe_masks: DataFrame
) -> DataFrame:
    """Return ``(anchor, home, fingerprint)`` for every anchor in range of each fingerprint half."""
    word = expr(f"shiftright(fingerprint, 32 * half) & {2**CODE_BITS - 1}")
    parity_masks = [
        sum(
            1 << position - 1
            for position in range(1, CODE_BITS + 1)
            if position >> bit & 1
        )
        for bit in range(_PARITY_BITS)
    ]
    syndrome = sum(
        bit_count(word.bitwiseAND(x)) % 2 * 2**bit for bit, x in enumerate(parity_masks)
    )
    anchor = word.bitwiseXOR(col("flips")) * 2 + col("half")
    return (
        fingerprints.select("fingerprint", explode(lit([0, 1])).alias("half"))
        .withColumn("syndrome", syndrome)
        .join(probe_masks, ["half", "syndrome"])
        .select(anchor.alias("anchor"), "home", "fingerprint")
    )


def _find_skewed_anchors(
    fingerprints: DataFrame, probe_masks: DataFrame, cell_capacity: int
) -> DataFrame:
    """Estimate ``(anchor, lanes, stripes)`` from a sample, for anchors that need multiple cells."""
    sample_stride = max(cell_capacity // _SAMPLES_PER_CELL, 1)
    sample = fingerprints.where(xxhash64("fingerprint") % sample_stride == 0)

    def estimate_splits(condition: Column, capacity: int) -> Column:
        return greatest(ceil(count_if(condition) * sample_stride / capacity), lit(1))

    grid_sizes = (
        _generate_anchor_probes(sample, probe_masks)
        .groupBy("anchor")
        .agg(
            estimate_splits(col("home"), cell_capacity).alias("lanes"),
            estimate_splits(
                ~col("home"), cell_capacity * _PROBES_PER_INDEXED_FINGERPRINT
            ).alias("stripes"),
        )
    )
    return grid_sizes.where("lanes * stripes > 1")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows that are sorted by cell so that no cell is split across tables."""
    pending = []
    for block in rebatch_by_size(batches, _BLOCK_BYTES):
        rows = pa.concat_tables([*pending, block])
        cells = rows["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield rows[:last_cell_start]
        pending = [rows[last_cell_start:]]
    yield from pending


def _iter_near_duplicate_pairs(
    cells: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each cell's indexed fingerprints with its probes in bounded batches; yield matches."""
    cell, is_indexed, fingerprint = (column.to_numpy() for column in cells.columns)
    indexed = fingerprint[is_indexed]
    probes = fingerprint[~is_indexed]
    starts, ends = (
        np.searchsorted(cell[~is_indexed], cell[is_indexed], side)
        for side in ("left", "right")
    )
    batch_ids = np.cumsum(ends - starts) // _PAIRS_PER_BATCH
    for batch_rows in np.split(
        np.arange(len(indexed)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        left = np.repeat(indexed[batch_rows], ends[batch_rows] - starts[batch_rows])
        right = probes[concat_ranges(starts[batch_rows], ends[batch_rows])]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        if is_match.any():
            yield left[is_match], right[is_match]

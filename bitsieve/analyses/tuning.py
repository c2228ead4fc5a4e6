"""Tune filter sizes, hash counts and hash schemes by measuring them on the actual ids."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
)

from bitsieve.analyses.set_audits import explode_memberships, count_non_member_errors
from bitsieve.functions.hashing import bit_position, hash_chain
from bitsieve.functions.murmur import SCHEMES
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL, KEY_COL
from bitsieve.operators.audit import count_false_positives
from bitsieve.operators.build import build_filters
from bitsieve.operators.contents import count_set_bits
from bitsieve.operators.counting import count_by_group, union_by_name, sum_by
from bitsieve.operators.probe import Sieve
from bitsieve.operators.ratings import collect_bucket_lists
from bitsieve.operators.sizing import size_filters, enforce_max_bits
from bitsieve.plans.materialize import checkpoint, localize_or_checkpoint

# Most filters meet their target within a few sizes, so the first pass tries this many at once.
_INITIAL_CANDIDATE_COUNT = 4
# Spark keeps up to 128 sets in a task's memory, so at this size they use tens of megabytes.
_HASHES_PER_SET = 8192


def tune_filter_size(
    rows: DataFrame, p: float = DEFAULT_FP_RATE, max_rounds: int = 20
) -> DataFrame:
    """Grow each bucket's filter in 2% steps until its false-positive rate is at most ``p``.

    Returns each bucket's first size that ``met`` the target, or the last size tried; ``rounds`` is
    its 1-based index. Candidate sizes are known up front, so each pass over the ids evaluates a
    batch of them, and later batches cover only the buckets that still miss the target.
    """
    group_cols = [GROUP_COL, "rounds"]
    keys = checkpoint(collect_bucket_lists(rows))
    candidate_size = expr(
        "aggregate(array_repeat(0, rounds - 1), m, (bits, _) -> bits + ceil(bits / 50))"
    )
    pending = localize_or_checkpoint(
        size_filters(count_by_group(explode_memberships(keys)), p)
        .withColumn("rounds", explode(sequence(lit(1), lit(max_rounds))))
        .withColumn("m", candidate_size)
    )
    meets_target = col("false_positives") <= col("negatives") * Decimal(str(p))
    earliest_result = expr(
        "min(struct(rounds, m, k, negatives, false_positives, met)) AS last_try"
    )

    results, batch_end = [], _INITIAL_CANDIDATE_COUNT
    while not results or not pending.isEmpty():
        batch = pending.where(f"rounds <= {batch_end}").withColumn(
            "m", enforce_max_bits(col("m"))
        )
        filters = build_filters(
            explode_memberships(keys), batch, groups=group_cols, on=[GROUP_COL]
        )
        finished = localize_or_checkpoint(
            count_non_member_errors(
                filters, keys, batch.select(*group_cols, "n", "m", "k")
            )
            .withColumn("met", meets_target)
            .where(f"met OR rounds = {max_rounds}")
            .groupBy(GROUP_COL)
            .agg(earliest_result)
            .select(GROUP_COL, "last_try.*")
        )
        results.append(finished)
        pending = localize_or_checkpoint(
            pending.where(f"rounds > {batch_end}").join(
                finished, GROUP_COL, "left_anti"
            )
        )
        batch_end *= 3
    return union_by_name(*results)


def tune_hash_count(
    rows: DataFrame, p: float = DEFAULT_FP_RATE, max_k: int = 10
) -> DataFrame:
    """Audit each bucket's filter, sized for ``p``, with 1 to ``max_k`` hashes and flag the best count."""
    group_cols = [GROUP_COL, "hashes"]
    shapes = (
        size_filters(count_by_group(rows), p)
        .withColumn("hashes", explode(sequence(lit(1), lit(max_k))))
        .withColumn("k", col("hashes"))
    )
    filters = checkpoint(build_filters(rows, shapes, groups=group_cols, on=[GROUP_COL]))
    rank = row_number().over(
        Window.partitionBy(GROUP_COL).orderBy("false_positives", "k")
    )
    return (
        sum_by(
            group_cols,
            count_set_bits(filters).drop("scheme"),
            count_false_positives(Sieve(filters), rows),
        )
        .withColumn("is_best", rank == 1)
        .select(GROUP_COL, "k", "m", "set_bits", "false_positives", "is_best")
    )


def check_hash_uniformity(
    ids: DataFrame, steps: int = 7, cells: int = 1000, key: str = KEY_COL
) -> DataFrame:
    """Measure how uniformly step ``i`` of each scheme distributes the ids over ``cells`` positions.

    For a good hash, ``chi_square`` is close to ``cells - 1`` and ``distinct_hashes`` differs from
    ``ids`` only by the collisions expected of a 32-bit hash.

    Equal hashes map to the same position, so they are shuffled and deduplicated as one set per
    position. As the id count grows, each cell is split into more positions to keep the sets small.
    """
    num_positions = cells * (ids.count() // (cells * _HASHES_PER_SET) + 1)

    def count_by_cell(scheme: str, parity: int) -> DataFrame:
        # Pack position and step into one key: Spark sorts by it, much faster than by two columns.
        slot = bit_position(col("hash"), num_positions, scheme) * steps + col("step")
        step = expr(f"int(slot % {steps}) AS step")
        cell = expr(f"slot div {steps} % {cells} AS cell")
        return (
            ids.select(posexplode(hash_chain(key, scheme, steps)).alias("step", "hash"))
            .where(col("step") % 2 == parity)
            .groupBy(slot.alias("slot"))
            .agg(expr("count(*) AS ids"), expr("size(collect_set(hash)) AS hashes"))
            .groupBy(lit(scheme).alias("scheme"), step, cell)
            .agg(expr("sum(ids) AS in_cell"), expr("sum(hashes) AS hashes"))
        )

    # Each task sorts all its hashes, so scan odd and even steps separately to halve sort memory.
    counts = [count_by_cell(scheme, parity) for scheme in SCHEMES for parity in (0, 1)]
    all_steps = ids.sparkSession.range(steps, numPartitions=1).select(
        explode(lit(list(SCHEMES))).alias("scheme"), expr("int(id) AS step")
    )
    # The sum of (count - e)^2 / e over all cells, rearranged to be exact and to skip empty cells.
    chi_square_sql = (
        f"try_divide(double({cells} * squares - ids::decimal(16) * ids), ids)"
    )
    return (
        union_by_name(*counts, all_steps)
        .fillna(0)
        .groupBy("scheme", expr("step + 1 AS i"))
        .agg(
            expr("sum(in_cell) AS ids"),
            expr("sum(hashes) AS distinct_hashes"),
            expr("max(in_cell) AS fullest_cell"),
            expr("sum(in_cell::decimal(16) * in_cell) AS squares"),
        )
        .withColumn("chi_square", expr(chi_square_sql))
        .drop("squares")
    )

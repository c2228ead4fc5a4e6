"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006).
Each document gets an exponentially distributed key divided by its quality. Selecting a source's
documents in key order is equivalent to quality-weighted sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from bitsieve.llm.columns import let, null_to_empty
from bitsieve.llm.ordering import with_running_totals
from bitsieve.plans.materialize import checkpoint
from bitsieve.plans.skew import join_lookup

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_MIN_QUALITY = 1e-9


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up source weights in ``weights``, defaulting to ``default``."""
    non_null_weights = {
        source: weight for source, weight in weights.items() if source is not None
    }

    def add_weights(sources: DataFrame) -> DataFrame:
        names = lit(list(non_null_weights)).cast("array<string>")
        weight_map = map_from_arrays(
            names, lit([float(x) for x in non_null_weights.values()])
        )
        fallback = when(isnull("source"), weights.get(None, default)).otherwise(default)
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], fallback)
        )

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that cycles ``weights`` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", isnull("source"))
        ranked = with_running_totals(
            with_null_flag, ["unnamed", "source"], {"rank": lit(1)}
        )
        weight = lit([float(x) for x in weights])[col("rank") % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def prose_quality(text: Column | str) -> Column:
    """Return a score in (0, 1] that penalizes duplicate lines and punctuation runs; 1 for null."""
    non_null_text = null_to_empty(text)
    distinct_line_ratio = let(
        split(non_null_text, "\n"), lambda x: F.size(array_distinct(x)) / F.size(x)
    )
    punctuation_runs = regexp_count(non_null_text, lit(r"\p{Punct}\p{Punct}+"))
    return distinct_line_ratio / (
        1 + 100.0 * punctuation_runs / (octet_length(non_null_text) + 1)
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column,
    quality: Column,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The token budget is ``share`` times the corpus total of ``size``, allocated to sources by
    weight. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed by weight. Documents are never split, so a source misses its target by at most
    half a document. The sample depends on the ids and ``seed``, not on the partitioning.

    Returns one row per row of ``docs``: its id, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken``, which is ``size * copies``.

    Null sources and ids are treated as ordinary values. A null or negative size counts as 0, and a
    source without tokens or weight gets no copies. Documents whose quality is null, NaN or not
    positive are sampled last. Duplicate rows are separate documents, sampled consecutively. Empty
    input produces no rows.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    uniform = (shiftrightunsigned(xxhash64(lit(seed), id_col), 12) + 0.5) / 2.0**52
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    keyed_docs = checkpoint(
        docs.select(
            col(id_col).alias("id"),
            col(source_col).alias("source"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            (-log(uniform) / weight).alias("key"),
        )
    )
    sources = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(weight_fn(sources), share, max_epochs)
    with_offsets = with_running_totals(
        keyed_docs, ["key", "id", "size"], {"before": col("size")}, ["source"]
    )

    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("group")
    budgets = targets.select(join_key, "source_size", "target")
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    copies = full_epochs + (col("before") + col("size") / 2 < remainder).cast("long")
    return join_lookup(with_offsets.select("*", join_key), budgets, ["group"]).select(
        col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)`` as ``scale * weight``, capped per source.

    This is a water-filling allocation: as the scale grows, sources saturate in order of cap divided
    by weight. Assuming that only the sources before a given one are saturated yields a lower bound
    on the scale, which is exact for the first unsaturated source. The scale is therefore the
    maximum of these candidates.
    """
    with_caps = checkpoint(
        sources.withColumn("ceiling", col("source_size") * float(max_epochs))
    )
    weighted = with_caps.where("weight > 0").withColumn(
        "full_at", expr("ceiling / weight")
    )
    total_tokens, total_weight = with_caps.agg(
        F.sum("source_size"), expr("sum(greatest(weight, 0))")
    ).first()
    sum_exprs = {"spent": col("ceiling"), "retired": col("weight")}
    remaining_budget = share * (total_tokens or 0) - col("spent")
    candidate_scale = remaining_budget / greatest(
        (total_weight or 0) - col("retired"), "weight"
    )
    scale = (
        with_running_totals(weighted, ["full_at", "source"], sum_exprs)
        .agg(F.max(candidate_scale))
        .first()[0]
    )
    target = least(greatest("weight", lit(0.0)) * (scale or 0.0), "ceiling")
    return with_caps.withColumn("target", target).drop("ceiling")

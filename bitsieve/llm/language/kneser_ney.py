"""Interpolated Kneser-Ney character models, estimated in Spark and stored as sorted hash arrays.

The probability of a symbol is ``discounted_prob(ngram) + backoff(context) * p``, where ``p`` is its
probability at the next lower order, down to a uniform distribution. The highest order uses raw
counts, and lower orders use continuation counts (distinct preceding symbols). See Chen and Goodman,
"An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, shiftrightunsigned

from bitsieve.llm.batches import rebatch_by_size
from bitsieve.llm.language.gram_table import HASH_MULTIPLIER, NgramTable
from bitsieve.llm.language.grams import ORDER, SYMBOL_BITS, iter_ngram_windows
from bitsieve.plans.materialize import checkpoint
from bitsieve.plans.skew import join_lookup

# (sorted n-gram hashes, discounted probabilities, sorted context hashes, backoff weights)
Model = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

DISCOUNT = 0.75
TEXT_BATCH_BYTES = 2**20
# A task resets its tables at this many n-grams, or this many cached costs across all languages.
_MOST_HELD_GRAMS = 2**21
_MOST_HELD_COSTS = 2**23


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """Aggregate ``(label, text)`` rows into ``(label, gram, count)``, with a map-side combine."""

    def flush_counts(tables: dict[str, NgramTable]) -> Iterator[pa.RecordBatch]:
        while tables:
            label, table = tables.popitem()
            ngrams = table.grams[: table.size]
            counts = table.values[0, : table.size]
            labels = pa.repeat(label, table.size)
            yield pa.record_batch({"label": labels, "gram": ngrams, "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = defaultdict(lambda: NgramTable(1, np.int64))
        for batch in rebatch_by_size(batches, TEXT_BATCH_BYTES):
            for label in batch["label"].unique().to_pylist():
                texts = (
                    batch["text"].filter(pc.equal(batch["label"], label)).to_pylist()
                )
                for ngrams, _ in iter_ngram_windows(texts):
                    if (
                        sum(x.size for x in tables.values()) + len(ngrams)
                        >= _MOST_HELD_GRAMS
                    ):
                        yield from flush_counts(tables)
                    indices = tables[label].places(ngrams)
                    np.add.at(tables[label].values[0], indices, 1)
        yield from flush_counts(tables)

    partial_counts = labelled.mapInArrow(
        count_partition, "label string, gram long, count long"
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def estimate(counts: DataFrame, max_ngrams: int) -> dict[str, Model]:
    """Estimate one model per label from the output of ``count_ngrams``.

    ``max_ngrams`` caps the n-grams across all models, which bounds the data collected and
    broadcast. Above the cap, the n-grams that are rarest within their language are pruned, and
    their probability mass moves to their contexts' backoff weights.
    """
    counts_by_order = [counts.withColumn("seen", col("count"))]
    for length in range(ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND(2 ** (SYMBOL_BITS * length) - 1).alias("gram")
        by_suffix = counts_by_order[-1].groupBy("label", suffix)
        counts_by_order.append(
            by_suffix.agg(F.count("*").alias("count"), F.sum("seen").alias("seen"))
        )
    symbol_totals = (
        counts_by_order[-1].groupBy("label").agg(F.sum("seen").alias("symbols"))
    )
    # A context has at most one n-gram per symbol, so these window partitions are bounded in size.
    context = shiftrightunsigned("gram", SYMBOL_BITS)
    discounted_prob = (col("count") - DISCOUNT) / F.sum("count").over(
        Window.partitionBy("label", context)
    )
    rarity = floor(16 * log2(col("symbols") / col("seen")))
    ngrams = checkpoint(
        join_lookup(
            functools.reduce(DataFrame.unionByName, counts_by_order),
            symbol_totals,
            ["label"],
        ).select(
            "label", "gram", discounted_prob.alias("share"), rarity.alias("rarity")
        )
    )

    histogram = sorted(ngrams.groupBy("rarity").count().collect())
    num_retained_bins = np.searchsorted(
        np.cumsum([count for _, count in histogram]), max_ngrams, "right"
    )
    max_rarity = histogram[num_retained_bins - 1].rarity if num_retained_bins else -1
    retained_ngrams = ngrams.where(col("rarity") <= max_rarity).drop("rarity").toArrow()
    return {
        label: _to_model_arrays(
            retained_ngrams.filter(pc.field("label") == label).sort_by("gram")
        )
        for label in sorted(retained_ngrams["label"].unique().to_pylist())
    }


def compute_cross_entropies(
    texts: list[str], models: list[Model], cost_cache: NgramTable | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-model matrix of bits per symbol, and each text's symbol count.

    Calls with the same models can share ``cost_cache``, which holds one negative log probability
    per model for each n-gram. Cached n-grams are not looked up in the models again.
    """
    cost_cache = NgramTable(len(models)) if cost_cache is None else cost_cache
    capacity = min(_MOST_HELD_GRAMS, _MOST_HELD_COSTS // max(len(models), 1))
    bits = np.zeros((len(texts), len(models)))
    num_symbols = np.zeros(len(texts), np.int64)
    for ngrams, offsets in iter_ngram_windows(texts, capacity // 2):
        if cost_cache.size + len(ngrams) >= capacity:
            cost_cache.clear()
        num_cached = cost_cache.size
        indices = cost_cache.places(ngrams)
        new_entries = slice(num_cached, cost_cache.size)
        suffix_levels = _hash_suffixes(cost_cache.grams[new_entries])
        text_indices = np.flatnonzero(np.diff(offsets))
        num_symbols += np.diff(offsets)
        for model_idx, (model, costs) in enumerate(zip(models, cost_cache.values)):
            costs[new_entries] = -np.log2(
                _interpolate_probabilities(suffix_levels, model)
            )
            bits[text_indices, model_idx] += np.add.reduceat(
                costs.take(indices), offsets[text_indices]
            )
    return bits / np.maximum(num_symbols, 1)[:, None], num_symbols


def ngram_probabilities(ngrams: np.ndarray, model: Model) -> np.ndarray:
    """Return the conditional probability of each n-gram's last symbol given its context."""
    return _interpolate_probabilities(_hash_suffixes(ngrams), model)


def _hash_suffixes(ngrams: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Return the distinct hashes of the n-grams' suffixes and their contexts, lowest order first.

    Hashes are sorted so that lookups access a large model in one sequential pass. Each level
    includes inverse indices that map from contexts to suffixes, and from suffixes to longer ones.
    """
    current, levels = ngrams.view(np.uint64), []
    for length in range(ORDER, 0, -1):
        suffixes = current & np.uint64(2 ** (SYMBOL_BITS * length) - 1)
        hashes, suffix_idx = np.unique(suffixes * HASH_MULTIPLIER, return_inverse=True)
        current = np.empty_like(hashes)
        current[suffix_idx] = suffixes
        contexts, context_idx = np.unique(
            (current >> SYMBOL_BITS) * HASH_MULTIPLIER, return_inverse=True
        )
        levels.append((hashes, suffix_idx, contexts, context_idx))
    return levels[::-1]


def _interpolate_probabilities(
    suffix_levels: list[tuple[np.ndarray, ...]], model: Model
) -> np.ndarray:
    ngram_hashes, discounted_probs, context_hashes, backoffs = model
    probability = 2.0**-SYMBOL_BITS
    for hashes, suffix_idx, contexts, context_idx in suffix_levels:
        backoff_prob = (
            probability
            * _looked_up(contexts, context_hashes, backoffs, 1.0)[context_idx]
        )
        probability = (
            backoff_prob + _looked_up(hashes, ngram_hashes, discounted_probs, 0.0)
        )[suffix_idx]
    return probability


def _to_model_arrays(table: pa.Table) -> Model:
    ngrams = table["gram"].to_numpy().view(np.uint64)
    discounted_probs = table["share"].to_numpy()
    context_hashes, context_idx = np.unique(
        (ngrams >> SYMBOL_BITS) * HASH_MULTIPLIER, return_inverse=True
    )
    sort_idx = np.argsort(ngrams * HASH_MULTIPLIER)
    backoffs = 1 - np.bincount(context_idx, discounted_probs)
    return (
        ngrams[sort_idx] * HASH_MULTIPLIER,
        discounted_probs[sort_idx],
        context_hashes,
        backoffs,
    )


def _looked_up(
    wanted: np.ndarray, hashes: np.ndarray, values: np.ndarray, otherwise: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return np.where(hashes[indices] == wanted, values[indices], otherwise)

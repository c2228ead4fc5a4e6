"""Assign each text the language with the lowest cross-entropy, or reject it as an outlier.

The rejection threshold is calibrated on a held-out tenth of the labelled texts, scored by models
trained on the rest. The final models are then trained on all labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    floor,
    greatest,
    lit,
    log2,
    map_from_arrays,
    sqrt,
    when,
    xxhash64,
)

from bitsieve.llm.batches import rebatch_by_size
from bitsieve.llm.columns import null_to_empty
from bitsieve.llm.language import kneser_ney
from bitsieve.llm.language.gram_table import NgramTable
from bitsieve.llm.language.kneser_ney import (
    TEXT_BATCH_BYTES,
    Model,
    compute_cross_entropies,
)
from bitsieve.plans.materialize import checkpoint

UNDETERMINED = "und"
_NUM_FOLDS = 10
# Label prefixes that distinguish held-out calibration texts from training texts during counting.
_ASIDE, _FITTED = "a", "f"
# Cross-entropy has higher variance in texts shorter than roughly this many symbols.
_SHORT_TEXT_SYMBOLS = 200
# Lower bound on the rejection threshold, since a small calibration set may contain no outliers.
_MIN_THRESHOLD_BITS = 1.0
_BINS_PER_BIT = 32


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and typical bits per symbol, with a rejection threshold on the excess."""

    models: dict[str, Model]
    typical_bits: dict[str, float]
    limit_bits: float


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train language models on all labelled rows and calibrate the rejection threshold.

    ``false_rejection_rate`` is the fraction of in-distribution texts that may be rejected.
    ``max_ngrams`` caps the n-grams across all models, at up to 32 bytes each. Rows are not
    deduplicated. A language gets a model if any of its texts contains a letter. If the calibration
    set is empty, no text is rejected for high cross-entropy.
    """
    # Duplicate texts hash to the same fold, so training data never leaks into calibration.
    fold = when(xxhash64(text_col) % _NUM_FOLDS == 0, _ASIDE).otherwise(_FITTED)
    label = concat(fold, col(language_col).cast("string")).alias("label")
    labelled = docs.select(label, col(text_col).alias("text")).dropna()
    counts = checkpoint(kneser_ney.count_ngrams(labelled))

    def fit_models(fold_counts: DataFrame) -> dict[str, Model]:
        by_language = fold_counts.groupBy(expr("substring(label, 2) AS label"), "gram")
        return kneser_ney.estimate(
            by_language.agg(F.sum("count").alias("count")), max_ngrams
        )

    is_holdout = col("label").startswith(_ASIDE)
    typical_bits, threshold = _calibrate(
        labelled.where(is_holdout),
        fit_models(counts.where(~is_holdout)),
        false_rejection_rate,
    )
    models = fit_models(counts)
    default_bits = max(typical_bits.values(), default=0.0)
    return LanguageIdentifier(
        models,
        {lang: typical_bits.get(lang, default_bits) for lang in models},
        threshold,
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``cross_entropy``, ``score`` and ``rejected`` columns.

    Each text is scored independently and in full. ``lang_pred`` is the language with the lowest
    cross-entropy, in bits per symbol, with ties going to the first name. ``score``, from 0 to 1, is
    that language's posterior probability, penalized for excess cross-entropy so that it is halved
    at the threshold. Texts above the threshold are ``rejected`` but keep their predicted language.
    Null texts and texts without letters are ``und`` with score 0 and are rejected. If there are no
    trained models, other texts are also ``und`` but are not rejected.
    """
    text = null_to_empty(text_col)
    prediction = _predict_language(docs.sparkSession, text, identifier.models)
    languages = lit(list(identifier.typical_bits)).cast("array<string>")
    typical_bits = map_from_arrays(languages, lit([*identifier.typical_bits.values()]))
    excess = (
        prediction["bits"] - typical_bits[prediction["language"]]
    ) / _length_uncertainty_factor(prediction["symbols"])
    outlier_score = greatest(excess, lit(0.0)) / identifier.limit_bits
    has_letters = text.rlike(r"\p{L}")
    score = when(
        has_letters,
        prediction["probability"] * F.pow(0.5, outlier_score * outlier_score),
    )
    return docs.withColumns(
        {
            "lang_pred": coalesce(
                when(has_letters, prediction["language"]), lit(UNDETERMINED)
            ),
            "cross_entropy": when(has_letters, prediction["bits"]),
            "score": coalesce(score, lit(0.0)),
            "rejected": ~has_letters | (outlier_score > 1),
        }
    )


def _predict_language(
    spark: SparkSession, text: Column, models: dict[str, Model]
) -> Column:
    """Return the best model's ``(language, bits, probability, symbols)``, or null if no models."""
    schema = (
        "struct<language: string, bits: double, probability: double, symbols: long>"
    )
    if not models:
        return lit(None).cast(schema)
    languages = list(models)
    broadcast_models = spark.sparkContext.broadcast(list(models.values()))

    @arrow_udf(schema)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_batches = (pa.record_batch({"text": batch}) for batch in batches)
        cost_cache = NgramTable(len(languages))
        for text_batch in rebatch_by_size(text_batches, TEXT_BATCH_BYTES):
            bits, num_symbols = compute_cross_entropies(
                text_batch["text"].to_pylist(), broadcast_models.value, cost_cache
            )
            min_bits = bits.min(axis=1)
            odds = np.exp2((min_bits[:, None] - bits) * num_symbols[:, None])
            yield pa.StructArray.from_arrays(
                [
                    pa.array(languages).take(bits.argmin(axis=1)),
                    min_bits,
                    1 / odds.sum(1),
                    num_symbols,
                ],
                ["language", "bits", "probability", "symbols"],
            )

    # Mark the UDF nondeterministic so Spark does not inline it into later filters and rerun it.
    return predict.asNondeterministic()(text)


def _length_uncertainty_factor(num_symbols: Column) -> Column:
    return sqrt(1 + _SHORT_TEXT_SYMBOLS / greatest(num_symbols, lit(1)))


def _calibrate(
    holdout_df: DataFrame, models: dict[str, Model], false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's median holdout cross-entropy and the threshold on excess over it."""
    prediction = _predict_language(holdout_df.sparkSession, col("text"), models)
    scored = (
        holdout_df.select(prediction.alias("nearest"))
        .select("nearest.*")
        .where("symbols > 0")
    )
    bits_bin = ceil(col("bits") * _BINS_PER_BIT) / _BINS_PER_BIT
    uncertainty_bin = F.pow(
        2, floor(8 * log2(_length_uncertainty_factor(col("symbols")))) / 8
    )
    bins = scored.groupBy(
        "language", bits_bin.alias("bits"), uncertainty_bin.alias("unsteadiness")
    )
    histogram = bins.count().toArrow().to_pandas()
    if histogram.empty:
        return {}, math.inf

    def weighted_quantile(values, q: float) -> float:
        weights = histogram["count"][values.index]
        return float(np.quantile(values, q, weights=weights, method="inverted_cdf"))

    typical_bits = {
        lang: weighted_quantile(group["bits"], 0.5)
        for lang, group in histogram.groupby("language")
    }
    excess = (histogram["bits"] - histogram["language"].map(typical_bits)) / histogram[
        "unsteadiness"
    ]
    return typical_bits, max(
        weighted_quantile(excess, 1 - false_rejection_rate), _MIN_THRESHOLD_BITS
    )

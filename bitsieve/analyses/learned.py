"""Learned Bloom filters: a model scores each title, and filters compensate for its errors.

``LearnedFilter`` follows Kraska et al., "The Case for Learned Index Structures" (2018), and
``build_score_band_filters`` follows Vaidya et al., "Partitioned Learned Bloom Filters" (2021).
Neither has false negatives, provided the title's catalog entry is unchanged since build time.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from bitsieve.analyses.budget import share_bits
from bitsieve.analyses.lookups import aggregate_lookups_by_id
from bitsieve.functions.formulas import LN2_SQUARED, optimal_num_hashes
from bitsieve.functions.hashing import first_position
from bitsieve.functions.murmur import MURMUR2, MURMUR3
from bitsieve.model import GROUP_COL, KEY_COL, InvalidInput
from bitsieve.operators.audit import with_fp_rate
from bitsieve.operators.build import build_filters, filters_for
from bitsieve.operators.counting import union_by_name, sum_by
from bitsieve.operators.probe import might_contain
from bitsieve.operators.slices import (
    SLICE_BITS,
    SLICE_COLUMNS,
    slice_shapes,
    with_slice_columns,
)
from bitsieve.plans.materialize import checkpoint, localize_or_checkpoint
from bitsieve.sources.files import StoragePath
from bitsieve.sources.filter_table import load_filters, save_filters

MIN_MEMBER_BUCKET = 8
FEATURES = ("kind", "release_year", "run_minutes", "genres")

# Encodes a title's features as string tokens. Null features produce no token.
_FEATURE_TOKENS_SQL = """
    sort_array(array_except(
        array('kind=' || kind, 'years=' || release_year div 15, 'length=' || int(log2(run_minutes)))
            || coalesce(genres, array()),
        array(NULL)))"""
_NUM_HASHED_FEATURES = 2**14
# Prior precision of the weights. It matters for rare features, less so as the training set grows.
_REGULARIZATION_STRENGTH = 4.0
_HISTOGRAM_BINS = 2**14


def train_scorer(titles_df: DataFrame, path: str) -> LogisticRegressionModel:
    """Train and save a model predicting ``is_member`` from kind, release year, run time and genres.

    Titles with identical features are pre-aggregated, so training runs on a small weighted table.
    """
    spark = titles_df.sparkSession
    examples_df = titles_df.selectExpr(
        f"{_FEATURE_TOKENS_SQL} AS traits", "double(is_member) AS label"
    )
    example_counts_df = examples_df.groupBy("traits", "label").count()
    pseudocounts_df = spark.sql(
        "SELECT array()::array<string> AS traits, explode(array(0D, 1D)) AS label, 1L AS count"
    )
    train_df = checkpoint(
        _with_features(union_by_name(example_counts_df, pseudocounts_df))
    )
    num_examples = train_df.agg(F.sum("count")).first()[0]
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION_STRENGTH / num_examples,
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(train_df)
    model.write().overwrite().save(path)
    return model


def with_scores(titles_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``score``, the predicted probability that the title is a member."""
    scored_df = model.transform(
        _with_features(titles_df.withColumn("traits", expr(_FEATURE_TOKENS_SQL)))
    )
    return scored_df.select(
        *titles_df.columns, vector_to_array("probability")[1].alias("score")
    )


def _with_features(titles_df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(titles_df)


def label_titles(
    catalog_df: DataFrame, ratings_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Label titles with ``is_member`` and flag a 20% holdout split as ``held_out``.

    A title is a member if it is rated in ``MIN_MEMBER_BUCKET`` or above.
    """
    max_bucket_df = ratings_df.groupBy(KEY_COL).agg(F.max(GROUP_COL).alias("highest"))
    return catalog_df.join(max_bucket_df, KEY_COL, how).select(
        KEY_COL,
        *FEATURES,
        expr(f"(highest >= {MIN_MEMBER_BUCKET}) IS TRUE AS is_member"),
        _is_held_out().alias("held_out"),
    )


def _is_held_out() -> Column:
    return first_position(KEY_COL, MURMUR2, 5) == 0


def find_min_threshold(scores_df: DataFrame, max_fraction: float) -> float:
    """Return the lowest threshold exceeded by at most ``max_fraction`` of the ``score`` values.

    The exact quantile is found without sorting the data, by iteratively narrowing a histogram to
    the bin that contains it.
    """
    low, high, remaining_rank = 0.0, 1.0, None
    while low < high:
        score = col("score")
        bins = (
            scores_df.where(score.between(low, high))
            .groupBy(floor((score - low) / (high - low) * _HISTOGRAM_BINS))
            .agg(F.count("*"), F.min(score), F.max(score))
            .collect()
        )
        if remaining_rank is None:
            remaining_rank = math.floor(
                Fraction(str(max_fraction)) * sum(count for _, count, _, _ in bins)
            )
        for _, count, low, high in sorted(bins, reverse=True):
            if count > remaining_rank:
                break
            remaining_rank -= count
        else:
            return -math.inf
    return low


@dataclass(frozen=True)
class LearnedFilter:
    """Accepts a title whose score exceeds ``threshold`` or whose id passes the backup filter."""

    model: LogisticRegressionModel
    threshold: float
    backup: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedFilter:
        """Load a filter saved by ``fit_learned_filter``."""
        threshold = json.loads(StoragePath(spark, f"{path}/threshold.json").read_text())
        if threshold is None:
            raise InvalidInput(f"the learned filter in {path} was left half-written")
        model = LogisticRegressionModel.load(f"{path}/model")
        return cls(model, threshold, load_filters(spark, f"{path}/backup"))

    def answer(self, titles_df: DataFrame) -> DataFrame:
        """Add ``score``, ``by_model`` and the final ``accepted`` flag to catalog rows."""
        return self.decide(with_scores(titles_df, self.model))

    def decide(self, scored_df: DataFrame) -> DataFrame:
        """Add ``by_model`` and ``accepted`` to rows that already have a ``score``."""
        return (
            might_contain(scored_df, self.backup)
            .withColumn("by_model", col("score") > self.threshold)
            .withColumn("accepted", expr("by_model OR might_contain"))
            .drop("might_contain")
        )


def fit_learned_filter(
    titles_df: DataFrame,
    path: str,
    model_fp_rate: float = 0.2,
    backup_fp_rate: float = 0.25,
) -> DataFrame:
    """Fit a ``LearnedFilter`` to labelled titles, save it, and return its prediction per title.

    ``model_fp_rate`` is the model's own false-positive rate on the training set. Its false
    negatives go into the backup filter, which accepts ``backup_fp_rate`` of the other non-members.
    """
    # The threshold is written last, as a commit marker for the model and the backup filter.
    threshold_file = StoragePath(titles_df.sparkSession, f"{path}/threshold.json")
    threshold_file.write_text(json.dumps(None))
    model = train_scorer(titles_df.where("NOT held_out"), f"{path}/model")
    scored_df = checkpoint(with_scores(titles_df, model).drop(*FEATURES))
    threshold = find_min_threshold(
        scored_df.where("NOT held_out AND NOT is_member"), model_fp_rate
    )
    false_negatives_df = scored_df.where("is_member").where(col("score") <= threshold)
    backup_df = save_filters(
        filters_for(false_negatives_df, backup_fp_rate, groups=[]), f"{path}/backup"
    )
    threshold_file.write_text(json.dumps(threshold))
    return LearnedFilter(model, threshold, backup_df).decide(scored_df)


def with_score_bands(
    titles_df: DataFrame, model: LogisticRegressionModel, num_bands: int
) -> DataFrame:
    """Add ``score`` and its ``band``, which determines the filter used for each title."""
    band = expr(f"least(int(score * {num_bands}), {num_bands - 1})")
    return with_scores(titles_df, model).withColumn("band", band)


def build_score_band_filters(
    catalog_df: DataFrame,
    ratings_df: DataFrame,
    lookups_df: DataFrame,
    path: str,
    budget: int = 400,
    num_bands: int = 10,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Build one filter of highly rated titles per score band, within a shared memory budget.

    ``budget`` is in bits per 100 members. Bands with many ``misses`` (non-member lookups) per
    member get low false-positive rates, and bands that are mostly members get almost no bits. A
    band without members rejects everything, as does band -1, used for ids missing from the catalog.

    The model and the bit allocation are fitted on 80% of the ids. ``negatives`` and
    ``false_positives`` count lookups for the 20% holdout, and ``plain_false_positives`` is the
    expected count for a single standard Bloom filter of the same total size. The model and the
    filters, in slices of up to ``slice_bits``, are saved under ``path``.
    """
    titles_df = checkpoint(label_titles(catalog_df, ratings_df, "left"))
    model = train_scorer(titles_df.where("NOT held_out"), f"{path}/model")
    banded_df = with_score_bands(titles_df, model, num_bands).select(
        KEY_COL, "is_member", "band"
    )
    ids_df = checkpoint(
        banded_df.join(aggregate_lookups_by_id(lookups_df), KEY_COL, "full")
        .fillna({"is_member": False, "band": -1, "lookups": 0})
        .withColumn("held_out", _is_held_out())
    )

    demand_exprs = (
        "bigint(is_member) AS n",
        "if(is_member OR held_out, 0, lookups) AS misses",
    )
    demand_df = localize_or_checkpoint(
        sum_by(["band"], ids_df.selectExpr("band", *demand_exprs))
    )
    shapes_df = localize_or_checkpoint(
        share_bits(demand_df.where("n > 0"), [budget], least_per_entry=0.0)
        .withColumn("m", expr("greatest(floor(bits), 1)"))
        .withColumns({"k": optimal_num_hashes("m", "n"), "scheme": lit(MURMUR3)})
    )
    slice_shapes_df = localize_or_checkpoint(slice_shapes(shapes_df, slice_bits))
    sliced_df = with_slice_columns(ids_df, slice_shapes_df, {"band": "band"})
    filters_df = build_filters(
        sliced_df.where("is_member"), slice_shapes_df, groups=["band", *SLICE_COLUMNS]
    )
    eval_df = sliced_df.where("is_member OR held_out")
    outcomes_df = might_contain(
        eval_df, save_filters(filters_df, f"{path}/filters")
    ).selectExpr(
        "band",
        "bigint(is_member AND NOT might_contain) AS false_negatives",
        "if(is_member, 0, lookups) AS negatives",
        "if(is_member OR NOT might_contain, 0, lookups) AS false_positives",
    )
    report_df = sum_by(
        ["band"],
        demand_df,
        shapes_df.select("band", "m", "k", "target_rate"),
        outcomes_df,
    )
    baseline_fp_rate = math.exp(-LN2_SQUARED * budget / 100)
    return with_fp_rate(report_df).withColumn(
        "plain_false_positives", col("negatives") * baseline_fp_rate
    )

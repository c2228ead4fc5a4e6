"""Filter designs that improve accuracy for the same memory: tuned, budgeted, cascaded, learned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitsieve.analyses import budget, cascade, learned, tuning
from bitsieve.plans.materialize import checkpoint, scratch_path
from bitsieve.queries.inputs import read_valid_ratings
from bitsieve.sources.tables import read_table


def tune_filter_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the filter size at which each bucket's measured false-positive rate meets 1%."""
    return tuning.tune_filter_size(read_valid_ratings(spark, data_dir))


def tune_hash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each bucket's false positives with one to ten hash functions."""
    return tuning.tune_hash_count(read_valid_ratings(spark, data_dir))


def hash_spread_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how uniformly each step of both hash chains distributes the catalog ids."""
    return tuning.check_hash_uniformity(read_table(spark, data_dir, "title_catalog"))


def allocate_bit_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimally allocate budgets of 1.25, 2 and 10 bits per rating row for the logged traffic."""
    lookups = read_table(spark, data_dir, "title_lookups")
    demand = budget.compute_bucket_demand(read_valid_ratings(spark, data_dir), lookups)
    return budget.share_bits(demand, budgets=(125, 200, 1000))


def filter_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cascade levels that make each bucket's membership test exact for all rated ids."""
    return cascade.build_cascade(
        read_valid_ratings(spark, data_dir), scratch_path(spark, "cascade")
    )


def learned_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each rated title is highly rated, using a model and its backup filter."""
    catalog = read_table(spark, data_dir, "title_catalog")
    titles = checkpoint(
        learned.label_titles(catalog, read_valid_ratings(spark, data_dir))
    )
    return learned.fit_learned_filter(titles, scratch_path(spark, "learned"))


def learned_score_band_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one filter per model score band at four bits per member; test on held-out lookups."""
    return learned.build_score_band_filters(
        read_table(spark, data_dir, "title_catalog"),
        read_valid_ratings(spark, data_dir),
        read_table(spark, data_dir, "title_lookups"),
        scratch_path(spark, "score-bands"),
    )

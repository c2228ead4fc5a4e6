"""Read a data directory's Parquet tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

_SPLIT_BYTES = 128 * 2**20

SCHEMAS = {
    "rating_lines": "file_name string, line_no bigint, line_text string",
    "title_ratings": "title_id string, rating decimal(38,18), votes bigint, loaded_on date",
    "rating_updates": (
        "update_id bigint, title_id string, op string, rating decimal(38,18), "
        "changed_at timestamp, arrived_at timestamp"
    ),
    "title_lookups": (
        "lookup_id bigint, title_id string, asked_bucket int, site_id bigint, "
        "asked_at timestamp, arrived_at timestamp"
    ),
    "title_catalog": (
        "title_id string, title_name string, kind string, release_year int, run_minutes int, "
        "genres array<string>"
    ),
    "count_lines": "site_id bigint, file_name string, line_no bigint, line_text string",
    "filter_files": "site_id bigint, file_name string, file_bytes binary",
    "stored_filters": (
        "filter_id bigint, site_id bigint, bucket_no int, shard_no int, copy_no int, "
        "scheme string, m bigint, k int, words array<bigint>"
    ),
    "filter_settings": "setting_id bigint, scheme string, p double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema in ``SCHEMAS``, or infer the schema if it is not listed."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    # Spark can stream a single file only through a glob pattern, hence the braces.
    return (
        rate_limited_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader limited to about one input split per core in each micro-batch."""
    return spark.readStream.option(
        "maxBytesPerTrigger", _SPLIT_BYTES * spark.sparkContext.defaultParallelism
    )

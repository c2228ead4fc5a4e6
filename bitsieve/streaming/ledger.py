"""An append-only table of lookups that is also used to deduplicate redeliveries.

A redelivered lookup is an exact copy, including ``arrived_at``, so only data with the same arrival
time needs to be checked. Each batch is written to ``batch=<label>/route=<route>``, sorted by
arrival, with an index entry ``_arrivals/<day>/<first>_<last>_<label>`` for each arrival range it
contains. A new batch lists only its own days and reads only the partitions and pages that overlap
its ranges. Duplicates are dropped however late they arrive, without unbounded streaming state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from bitsieve.analyses.lookups import LOOKUP_ID_COL
from bitsieve.functions.utc import DAY_MICROS, HOUR_MICROS, utc_hour
from bitsieve.sources.files import StoragePath
from bitsieve.sources.versioned import BatchId


class _ArrivalRange(NamedTuple):
    """A range of arrival times, in epoch microseconds, within one UTC day and without long gaps."""

    first: int
    last: int

    @property
    def day(self) -> str:
        return str(self.first // DAY_MICROS)


class LookupLedger:
    """A Parquet table at ``path`` with the columns of ``lookups`` plus ``route``.

    Every lookup must have a ``lookup_id`` and an ``arrived_at``.
    """

    def __init__(self, lookups: DataFrame, path: str) -> None:
        self._spark = lookups.sparkSession
        self._schema = lookups.schema.toNullable().add("route", "string")
        self._root = StoragePath(self._spark, path)
        self._arrivals = self._root / "_arrivals"
        self._root.make_folder()

    def read(self) -> DataFrame:
        """Return all deduplicated lookups. Filtering on ``route`` prunes partitions."""
        return self._scan(str(self._root)).drop("arrival")

    def record(
        self,
        lookups: DataFrame,
        batch: BatchId,
        add_route: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Route and append the lookups not seen in earlier batches, and return the stored rows.

        A retried batch overwrites its own partition.
        """
        if not (ranges := _get_arrival_ranges(lookups)):
            return self._spark.createDataFrame([], self._schema).limit(0)

        batch_path = f"{self._root}/batch={batch.label}"
        new_lookups = lookups.distinct()
        if overlapping_paths := sorted(
            set(self._batches_overlapping(ranges)) - {batch_path}
        ):
            arrival_predicate = " OR ".join(
                f"arrival BETWEEN {first} AND {last}" for first, last in ranges
            )
            new_lookups = new_lookups.join(
                self._scan(*overlapping_paths).where(arrival_predicate),
                LOOKUP_ID_COL,
                "left_anti",
            )
        # Store arrival as a long: Parquet has no min/max statistics for Spark's default timestamps.
        routed = add_route(new_lookups).withColumn("arrival", unix_micros("arrived_at"))
        routed.sortWithinPartitions("route", "arrival").write.parquet(
            batch_path, "overwrite", "route"
        )

        stored = self._scan(batch_path).drop("arrival")
        for time_range in _get_arrival_ranges(stored) if overlapping_paths else ranges:
            (
                self._arrivals
                / f"{time_range.day}/{time_range.first}_{time_range.last}_{batch.label}"
            ).make_folder()
        return stored

    def _batches_overlapping(self, ranges: list[_ArrivalRange]) -> Iterator[str]:
        for day in {time_range.day for time_range in ranges}:
            for entry in (self._arrivals / day).names():
                first, last, label = entry.split("_", 2)
                if any(
                    int(first) <= time_range.last and time_range.first <= int(last)
                    for time_range in ranges
                ):
                    yield f"{self._root}/batch={label}"

    def _scan(self, *paths: str) -> DataFrame:
        schema = self._schema.toNullable().add("arrival", "long")
        reader = self._spark.read.schema(schema).option("basePath", str(self._root))
        return reader.parquet(*paths).select(*schema.names)


def _get_arrival_ranges(lookups: DataFrame) -> list[_ArrivalRange]:
    """Return the arrival range of each hour, merging same-day ranges less than an hour apart."""
    arrival_micros = unix_micros("arrived_at")
    ranges = []
    hourly_bounds = lookups.groupBy(utc_hour("arrived_at")).agg(
        F.min(arrival_micros), F.max(arrival_micros)
    )
    for time_range in sorted(
        _ArrivalRange(first, last) for _, first, last in hourly_bounds.collect()
    ):
        if (
            ranges
            and ranges[-1].day == time_range.day
            and time_range.first - ranges[-1].last < HOUR_MICROS
        ):
            time_range = _ArrivalRange(ranges.pop().first, time_range.last)
        ranges.append(time_range)
    return ranges

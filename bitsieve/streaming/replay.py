"""Backtest a streaming job by replaying event logs through it in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from bitsieve.operators.counting import union_by_name
from bitsieve.plans.materialize import scratch_path
from bitsieve.sources.files import StoragePath
from bitsieve.streaming.schedule import StreamSchedule


def replay(
    logs: Sequence[DataFrame], start_query: Callable[..., StreamingQuery], periods: int
) -> None:
    """Split the logs' ``arrived_at`` range into equal periods and replay them in order.

    ``start_query(*streams, schedule=...)`` is called once. The query keeps running and processes
    each period as one micro-batch.
    """
    spark = logs[0].sparkSession
    scratch_dir = StoragePath(spark, scratch_path(spark, "replay"))
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    events = union_by_name(
        *(log.withColumn("log_no", lit(log_no)) for log_no, log in enumerate(logs))
    )
    arrival_micros = unix_micros("arrived_at")
    min_arrival, max_arrival = (
        bound or 0
        for bound in events.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    period = floor(
        (arrival_micros - min_arrival) / ((max_arrival - min_arrival) // periods + 1)
    )
    events.withColumn("period", period).write.partitionBy("period").parquet(
        str(staging_dir)
    )

    input_dir.make_folder()
    event_stream = spark.readStream.schema(events.schema).parquet(f"{input_dir}/*")
    streams = (
        event_stream.where(f"log_no = {log_no}").select(log.columns)
        for log_no, log in enumerate(logs)
    )
    query = start_query(
        *streams,
        schedule=StreamSchedule(f"{scratch_dir}/progress", every="10 milliseconds"),
    )
    try:
        for period_no in range(periods):
            if (partition_dir := staging_dir / f"period={period_no}").exists():
                partition_dir.move_to(input_dir / str(period_no))
                # The first call may return based on a file listing started just before the move.
                query.processAllAvailable()
                query.processAllAvailable()
    finally:
        query.stop()

"""Reading a long time range from the vendor in parallel, one slice per task.

The range is cut into slices of at most one day, counted back from its end (see
``range_slices``). Each slice is fetched inside a task by a caller-supplied function
that returns the raw JSON bodies for that slice; the bodies are then parsed on the
executors like landed payloads. A failed slice fails its task, and Spark retries it;
once retries are exhausted, the whole read fails rather than returning a partial range.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris.functions.times import DASHED, ntz, parse_strict
from lampyris.plans.runs import range_slices
from lampyris.sources import payloads

Fetch = Callable[[_dt.datetime, _dt.datetime], Iterable[str]]

BODIES = T.StructType(
    [
        T.StructField("slice_no", T.IntegerType()),
        T.StructField("slice_start", T.TimestampNTZType()),
        T.StructField("slice_end", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def fetch_bodies(spark: SparkSession, start, end, fetch: Fetch, parallelism: int | None = None) -> DataFrame:
    """Raw response bodies of every slice of ``[start, end)``, fetched in parallel tasks."""
    window = spark.range(1).select(ntz(start).alias("window_start"), ntz(end).alias("window_end"), F.lit(0).alias("k"))
    slices = range_slices(window, keys=("k",)).drop("k")
    slices = slices.repartition(parallelism, "slice_no") if parallelism else slices.repartition("slice_no")

    def run(batches):
        for batch in batches:
            out = [
                (row.slice_no, row.slice_start, row.slice_end, body)
                for row in batch.itertuples(index=False)
                for body in fetch(row.slice_start.to_pydatetime(), row.slice_end.to_pydatetime())
            ]
            yield pd.DataFrame(out, columns=["slice_no", "slice_start", "slice_end", "body"])

    return slices.mapInPandas(run, BODIES)


def read_sliced(spark: SparkSession, start, end, fetch: Fetch, parallelism: int | None = None) -> DataFrame:
    """Long log values of ``[start, end)`` fetched slice by slice and parsed with the declared schema.

    Each slice is fetched once. A body that is not a usable JSON array fails the read,
    like a failed fetch. Rows outside their slice are dropped, so slices sharing an end
    point never repeat a row.
    """
    bodies = fetch_bodies(spark, start, end, fetch, parallelism)
    responses = bodies.select(
        F.col("slice_no").cast("long").alias("response_id"),
        F.lit("log_values").alias("endpoint"),
        "slice_start",
        "slice_end",
        F.lit(200).alias("status_code"),
        "body",
    )
    checked = payloads.classified(responses, "log_values")
    failure = F.concat(F.lit("slice "), F.col("slice_no_text"), F.lit(" failed: "), F.col("reason"))
    usable = checked.withColumn("slice_no_text", F.col("response_id").cast("string")).where(
        F.when(F.col("reason").isNotNull(), F.raise_error(failure)).otherwise(F.lit(True))
    )
    items = usable.select("slice_start", "slice_end", F.explode("items").alias("v")).where(F.col("v").isNotNull())
    rows = items.select(
        "slice_start",
        "slice_end",
        F.col("v.deviceId").alias("device_id"),
        parse_strict(F.col("v.eventTime"), DASHED).alias("event_time"),
        parse_strict(F.col("v.updateTime"), DASHED).alias("update_time"),
        F.col("v.name").alias("field"),
        F.col("v.value").alias("value"),
        F.col("v.status").alias("status"),
    )
    inside = (F.col("event_time") >= F.col("slice_start")) & (F.col("event_time") < F.col("slice_end"))
    return rows.where(inside).drop("slice_start", "slice_end")

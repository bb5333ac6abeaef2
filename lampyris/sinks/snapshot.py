"""Full columnar snapshots of a table, replaced as a whole.

Each snapshot is written to its own new folder, sorted so that file statistics serve
range reads. It becomes current only once it is complete: a one-row entry naming it
is appended to the snapshot log, and readers take the latest entry. A failed write
therefore never replaces the previous snapshot.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_snapshots"


def write_snapshot(df: DataFrame, root: str, order=("zone_path", "lamp", "event_time")) -> str:
    """Write ``df`` as the new current snapshot under ``root``; returns its folder."""
    spark = df.sparkSession
    root = root.rstrip("/")
    taken = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    folder = f"{root}/snapshot-{taken}-{uuid.uuid4().hex[:8]}"
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(folder)
    entry = spark.createDataFrame([(taken, folder)], "taken string, folder string")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")
    return folder


def current_snapshot(spark: SparkSession, root: str) -> str:
    """Folder of the latest complete snapshot under ``root``."""
    entries = spark.read.schema("taken string, folder string").parquet(f"{root.rstrip('/')}/{LOG}")
    latest = entries.orderBy(F.col("taken").desc(), F.col("folder").desc()).first()
    if latest is None:
        raise FileNotFoundError(f"no snapshot under {root}")
    return latest["folder"]


def read_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current_snapshot(spark, root))

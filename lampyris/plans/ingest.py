"""The ingest jobs: raw log values to wide readings, merged into the readings store.

One run covers an event-time window ``[start, end)`` of log values. Its steps form one
lazy plan: select streetlights (optionally under a root zone), keep the seven metric
fields, join devices, drop incomplete rows, read values as numbers (only after the
metric filter), pivot to one wide row per (zone, lamp, event time, update time), read
the stored rows of ``[start, end]``, merge with stored rows winning, and replace that
range of the store. Rerunning a run with the same inputs leaves the store as it is.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris import schema
from lampyris.functions.times import as_datetime
from lampyris.functions.values import parse_number
from lampyris.operators import filters
from lampyris.operators.merge import merge_stored_wins, union_all
from lampyris.operators.pivot import to_wide
from lampyris.sinks.store import ParquetStore
from lampyris.sources import tables

# With only an end given, a backfill starts here.
BACKFILL_START = _dt.datetime(2015, 1, 1)
# Rows that one task groups into readings.
PARTITION_ROWS = 250_000


def streetlights(devices: DataFrame, root: str | None = None) -> DataFrame:
    """Streetlight devices, optionally at or below a root zone: (device_id, zone_path, lamp)."""
    selected = filters.under_zone(filters.of_category(devices), root)
    return selected.select("device_id", "zone_path", "lamp")


def fetched_rows(log: DataFrame, devices: DataFrame, root: str | None = None) -> DataFrame:
    """Log rows of the seven metric fields from selected streetlights, with zone and lamp.

    Unknown device ids drop. The device table is joined as Spark chooses: broadcast while
    its measured size stays under the broadcast threshold, a shuffle join beyond it.
    """
    metric_rows = filters.only_metrics(log, schema.METRIC_FIELDS)
    return metric_rows.join(streetlights(devices, root), "device_id")


def enrich(log: DataFrame, devices: DataFrame, how: str = "inner") -> DataFrame:
    """Log values joined to the device catalogue on device id.

    ``how="full"`` also keeps devices without log rows and log rows of unknown devices,
    which shows silent lamps; it shuffles both sides. The default inner join lets Spark
    broadcast the catalogue while it stays under the broadcast size threshold.
    """
    return log.join(devices.select("device_id", "zone_path", "category", "lamp"), "device_id", how)


def for_devices(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Log values of the selected devices only (a semi-join on device id)."""
    return log.join(devices.select("device_id"), "device_id", "left_semi")


def parsed_rows(fetched: DataFrame) -> DataFrame:
    """Complete fetched rows with ``number``: the value read as a number, null when it is not one."""
    complete = filters.drop_incomplete(
        fetched, ["zone_path", "lamp", "event_time", "update_time", "field", "value"]
    )
    return complete.withColumn("number", parse_number("value"))


def kept_rows(fetched: DataFrame) -> DataFrame:
    """Fetched rows that can be pivoted: complete, and a number once white space is trimmed."""
    return parsed_rows(fetched).where(F.col("number").isNotNull())


def by_reading(rows: DataFrame, count: int) -> DataFrame:
    """``count`` rows shared out by reading key over as many partitions as they need.

    A task that groups them then takes the same memory however many there are.
    """
    return rows.repartition(2 + count // PARTITION_ROWS, *schema.READING_KEY)


def pivot_log_values(log: DataFrame, devices: DataFrame, root: str | None = None) -> DataFrame:
    """Sparse wide readings from raw log values: one row per zone, lamp, event and upload time.

    Values are parsed once per row; keys without any numeric value drop after the pivot.
    """
    rows = parsed_rows(fetched_rows(log, devices, root))
    return to_wide(rows if log.isStreaming else by_reading(rows, log.count()))


def new_readings(log: DataFrame, devices: DataFrame, start, end, root: str | None = None) -> DataFrame:
    """Wide readings built only from log rows with ``start <= event_time < end``."""
    window = filters.in_range(log, start, end, closed=False)
    return pivot_log_values(window, devices, root)


@dataclass
class IngestReport:
    """Row counts of one ingest run; ``applied`` is False when the window had no log rows."""

    start: _dt.datetime
    end: _dt.datetime
    applied: bool
    fetched_rows: int = 0
    new_rows: int = 0
    stored_rows: int = 0
    merged_rows: int = 0
    kept_rows: int = 0


def ingest_window(
    spark: SparkSession,
    log: DataFrame,
    devices: DataFrame,
    store: ParquetStore,
    start,
    end,
    root: str | None = None,
) -> IngestReport:
    """Merge one window's log values into the store, stored rows winning.

    New rows come from log rows with ``start <= event_time < end``; stored rows are those
    with ``start <= event_time <= end``. Per (zone, lamp, event time) one row is kept:
    stored before new, then earliest update time, nulls last. When no log row of a
    selected device and metric falls in the window, the store is left as it was. Only
    dates that change are written: those with a new key, or with a stored key that repeats.
    """
    s, e = as_datetime(start), as_datetime(end)
    if e < s:
        raise ValueError(f"window end {e} is before its start {s}")
    # Counting first costs a second read of the window's log rows; caching them instead
    # would hold a whole backfill range on executor disks.
    fetched = fetched_rows(filters.in_range(log, s, e, closed=False), devices, root)
    per_key = key_counts(fetched, store.read(s, e), s, e)
    # One row for each date of the window, and one for the fetched rows.
    changes = F.bool_or((F.col("_s") != 1) & (F.col("_f") == 0)).alias("changed")
    by_day = per_key.groupBy(F.to_date("event_time").alias("day")).agg(*total_counts(), changes).collect()
    counts = {name: sum(r[name] for r in by_day) for name in by_day[0].asDict() if name.endswith("_rows")} if by_day else {}
    if not counts.get("fetched_rows"):
        return IngestReport(s, e, applied=False)
    changed = {r["day"] for r in by_day if r["changed"]}
    if changed:
        first = max(s, _dt.datetime.combine(min(changed), _dt.time()))
        last = min(e, _dt.datetime.combine(max(changed) + _dt.timedelta(days=1), _dt.time()))
        new = new_readings(log, devices, first, last, root)
        store.replace_range(merge_stored_wins(store.read(first, last), new), s, e, changed)
    return IngestReport(s, e, True, **counts)


def backfill_range(start=None, end=None, now=None) -> tuple[_dt.datetime, _dt.datetime]:
    """A backfill's range: only an end starts at 2015-01-01; only a start ends at the current hour."""
    if end is None:
        now = as_datetime(now) if now is not None else _dt.datetime.now()
        end = now.replace(minute=0, second=0, microsecond=0)
    s = as_datetime(start) if start is not None else BACKFILL_START
    e = as_datetime(end)
    if e < s:
        raise ValueError(f"backfill end {e} is before its start {s}")
    return s, e


def backfill(
    spark: SparkSession,
    log: DataFrame,
    devices: DataFrame,
    store: ParquetStore,
    start=None,
    end=None,
    now=None,
    root: str | None = None,
) -> IngestReport:
    """The ingest over a long range as one parallel job; a reversed range is rejected first."""
    s, e = backfill_range(start, end, now)
    return ingest_window(spark, log, devices, store, s, e, root)


def replace_range(
    spark: SparkSession, log: DataFrame, devices: DataFrame, store: ParquetStore, start, end, root: str | None = None
) -> None:
    """Replace ``[start, end]`` of the store with freshly pivoted rows, no merge."""
    store.replace_range(new_readings(log, devices, start, end, root), start, end)


def append_window(
    spark: SparkSession, log: DataFrame, devices: DataFrame, store: ParquetStore, start, end, root: str | None = None
) -> None:
    """Append one window's pivoted rows to the store without deduplication."""
    store.append(new_readings(log, devices, start, end, root))


def key_counts(fetched: DataFrame, stored: DataFrame, start, end) -> DataFrame:
    """For each reading key of a window its fetched log rows, new and stored readings: _f, _n, _s.

    The three row sets are tagged and counted per reading key; fetched rows carry no key
    and collapse into a single group during map-side aggregation.
    """
    new = to_wide(parsed_rows(fetched))
    in_store = filters.in_range(stored, start, end, closed=True)
    key = list(schema.READING_KEY)
    null_key = [F.lit(None).cast(t).alias(k) for k, t in zip(key, ("string", "string", "timestamp_ntz"))]

    def tagged(df, f, n, s, cols):
        return df.select(*cols, F.lit(f).alias("_f"), F.lit(n).alias("_n"), F.lit(s).alias("_s"))

    rows = union_all([tagged(fetched, 1, 0, 0, null_key), tagged(new, 0, 1, 0, key), tagged(in_store, 0, 0, 1, key)])
    return rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("_f", "_n", "_s")])


def total_counts() -> list[Column]:
    """Counts of a window from those of its keys, named as in :class:`IngestReport`."""
    new_or_stored = F.col("_n") + F.col("_s")
    totals = {"fetched_rows": F.col("_f"), "new_rows": F.col("_n"), "stored_rows": F.col("_s"), "merged_rows": new_or_stored}
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in totals.items()]
    return [*sums, F.count(F.when(new_or_stored > 0, 1)).alias("kept_rows")]


def merge_counts(log: DataFrame, devices: DataFrame, stored: DataFrame, start, end, root: str | None = None) -> DataFrame:
    """One row of counts for a window: fetched, new, stored, merged and kept rows."""
    fetched = fetched_rows(filters.in_range(log, start, end, closed=False), devices, root)
    return key_counts(fetched, stored, start, end).agg(*total_counts())


# -- jobs over the landed tables -------------------------------------------------------


def pivot_log_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """All landed log values of streetlights as sparse wide readings."""
    return pivot_log_values(tables.log_values(spark, folder), tables.devices(spark, folder))


# Log rows the pivot keeps, with their numeric value (SQL over devices and log_values).
KEPT_LOG_SQL = f"""
SELECT l.device_id, d.zone_path, d.lamp, l.event_time, l.update_time, l.field,
       TRY_CAST(NULLIF(regexp_extract(l.value, '{r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"}', 1), '') AS DOUBLE) AS number
FROM log_values l JOIN devices d ON l.device_id = d.device_id
WHERE d.category = 'streetlight' AND l.field IN ({", ".join(f"'{f}'" for f in schema.METRIC_FIELDS)})
  AND d.lamp IS NOT NULL AND l.update_time IS NOT NULL AND l.value IS NOT NULL
"""


def conform_sql(expr: str, dtype) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"TRY_CAST(round(TRY_CAST({expr} AS DECIMAL(38,12)), {dtype.scale}) AS DECIMAL({dtype.precision},{dtype.scale}))"
    return f"TRY_CAST(round(TRY_CAST({expr} AS DECIMAL(38,12)), 0) AS INTEGER)"


def pivot_sql(kept_sql: str) -> str:
    """The pivot as per-metric maxima chained by full outer joins on the pivot key."""
    key = ("zone_path", "lamp", "event_time", "update_time")
    parts = [
        f"(SELECT {', '.join(key)}, max(number) AS {column} FROM k WHERE field = '{field}' GROUP BY ALL) AS {column}_t"
        for field, column, _ in schema.METRICS
    ]
    sql = parts[0]
    seen = [schema.METRICS[0][1] + "_t"]
    for (field, column, _), part in zip(schema.METRICS[1:], parts[1:]):
        cond = " AND ".join(
            f"{column}_t.{c} = COALESCE({', '.join(f'{t}.{c}' for t in seen)})" for c in key
        )
        sql = f"{sql} FULL OUTER JOIN {part} ON {cond}"
        seen.append(column + "_t")
    key_cols = ", ".join(f"COALESCE({', '.join(f'{t}.{c}' for t in seen)}) AS {c}" for c in key)
    metric_cols = ", ".join(conform_sql(f"{column}_t.{column}", dtype) + f" AS {column}" for _, column, dtype in schema.METRICS)
    return f"WITH k AS (SELECT * FROM ({kept_sql}) WHERE number IS NOT NULL) SELECT {key_cols}, {metric_cols} FROM {sql}"


PIVOT_LOG_VALUES_SQL = pivot_sql(KEPT_LOG_SQL)


MERGE_WINDOW = ("2015-06-01 00:00:00", "2015-06-02 00:00:00")


def merge_counts_job(spark: SparkSession, folder: str, start=MERGE_WINDOW[0], end=MERGE_WINDOW[1]) -> DataFrame:
    """Row counts of one ingest window, without running it."""
    return merge_counts(
        tables.log_values(spark, folder), tables.devices(spark, folder), tables.readings(spark, folder), start, end
    )


MERGE_COUNTS_SQL = f"""
WITH f AS (SELECT l.* , d.zone_path, d.lamp FROM log_values l JOIN devices d ON l.device_id = d.device_id
           WHERE d.category = 'streetlight' AND l.field IN ({", ".join(f"'{f}'" for f in schema.METRIC_FIELDS)})
             AND l.event_time >= TIMESTAMP '{MERGE_WINDOW[0]}' AND l.event_time < TIMESTAMP '{MERGE_WINDOW[1]}'),
n AS (SELECT DISTINCT zone_path, lamp, event_time, update_time FROM ({KEPT_LOG_SQL}) WHERE number IS NOT NULL
      AND event_time >= TIMESTAMP '{MERGE_WINDOW[0]}' AND event_time < TIMESTAMP '{MERGE_WINDOW[1]}'),
s AS (SELECT zone_path, lamp, event_time FROM readings
      WHERE event_time BETWEEN TIMESTAMP '{MERGE_WINDOW[0]}' AND TIMESTAMP '{MERGE_WINDOW[1]}')
SELECT (SELECT count(*) FROM f) AS fetched_rows, (SELECT count(*) FROM n) AS new_rows, (SELECT count(*) FROM s) AS stored_rows,
       (SELECT count(*) FROM n) + (SELECT count(*) FROM s) AS merged_rows,
       (SELECT count(*) FROM (SELECT zone_path, lamp, event_time FROM n UNION SELECT * FROM s)) AS kept_rows
"""

STORE_RANGE = ("2015-06-01 00:00:00", "2015-06-08 00:00:00")


def read_store_range_job(spark: SparkSession, folder: str, start=STORE_RANGE[0], end=STORE_RANGE[1]) -> DataFrame:
    """Stored readings with ``start <= event_time <= end``; the range reaches the Parquet scan."""
    return filters.in_range(tables.readings(spark, folder), start, end, closed=True)


READ_STORE_RANGE_SQL = f"""
SELECT * FROM readings WHERE event_time BETWEEN TIMESTAMP '{STORE_RANGE[0]}' AND TIMESTAMP '{STORE_RANGE[1]}'
"""

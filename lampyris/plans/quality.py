"""Data-quality checks of the ingest: what it drops, merges or ignores, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris import schema
from lampyris.functions.times import plus_seconds, seconds_between
from lampyris.functions.values import parse_number
from lampyris.operators import filters
from lampyris.operators.merge import earliest_upload
from lampyris.plans.ingest import (
    KEPT_LOG_SQL,
    PIVOT_LOG_VALUES_SQL,
    fetched_rows,
    kept_rows,
    pivot_log_values,
    streetlights,
)
from lampyris.session import new_folder
from lampyris.sources import tables

# Reasons a landed log row does not reach the wide table, in the order they are tested.
REJECT_REASONS = ("unknown_device", "not_streetlight", "other_field", "incomplete", "not_numeric")


def reject_reason(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Every log row with the first reason it fails the ingest, or null when it is kept."""
    known = devices.select(
        "device_id", F.col("category").alias("_category"), F.col("lamp").alias("_lamp"), F.lit(True).alias("_known")
    )
    joined = log.join(known, "device_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_device")
        .when(F.coalesce(F.col("_category") != filters.STREETLIGHT, F.lit(True)), "not_streetlight")
        .when(~F.col("field").isin(list(schema.METRIC_FIELDS)), "other_field")
        .when(F.col("_lamp").isNull() | F.col("update_time").isNull() | F.col("value").isNull(), "incomplete")
        .when(parse_number("value").isNull(), "not_numeric")
    )
    return joined.withColumn("reason", reason).select(*schema.LOG_COLUMNS, "reason")


def ingest_rejects(log: DataFrame, devices: DataFrame) -> DataFrame:
    """The quarantine: each rejected log row, unchanged, with its reason."""
    return reject_reason(log, devices).where(F.col("reason").isNotNull())


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected rows beside the store, partitioned by reason."""
    rejects.write.mode("append").partitionBy("reason").parquet(path)


def silent_lamps(log: DataFrame, devices: DataFrame, start, end) -> DataFrame:
    """Streetlights with no usable metric value in ``[start, end)``.

    Usable: one of the seven metric fields, an update time, and a numeric value.
    """
    window = filters.only_metrics(filters.in_range(log, start, end, closed=False), schema.METRIC_FIELDS)
    usable = window.where(F.col("update_time").isNotNull() & parse_number("value").isNotNull())
    heard = usable.select("device_id").distinct()
    lights = filters.of_category(devices).select("device_id", "zone_path", "lamp")
    return lights.join(heard, "device_id", "left_anti")


def unknown_device_values(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Log values of device ids missing from the catalogue, summarised per id."""
    orphans = log.join(devices.select("device_id"), "device_id", "left_anti")
    return orphans.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct("field").alias("field_count"),
    )


def split_uploads(wide: DataFrame) -> DataFrame:
    """Events whose metrics arrived in several uploads; the merge keeps only one upload's values."""
    return (
        wide.groupBy(*schema.READING_KEY)
        .agg(
            F.count_distinct("update_time").alias("upload_count"),
            F.min("update_time").alias("first_update"),
            F.max("update_time").alias("last_update"),
        )
        .where(F.col("upload_count") > 1)
    )


def conflicting_values(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Metric values delivered more than once for one device, event and field with different numbers.

    A key holds several distinct numbers exactly when its least and greatest differ, so a
    plain min/max aggregation finds the conflicting keys; the distinct counts are then
    taken over those keys' rows only, instead of expanding every row for two distinct
    aggregates.
    """
    key = ["device_id", "event_time", "field"]
    kept = kept_rows(fetched_rows(log, devices)).select(*key, "number", "update_time")
    spread = (
        kept.groupBy(*key)
        .agg(F.min("number").alias("min_value"), F.max("number").alias("max_value"))
        .where(F.col("min_value") != F.col("max_value"))
    )
    counts = (
        kept.join(spread.select(*key), key, "left_semi")
        .groupBy(*key)
        .agg(F.count_distinct("number").alias("value_count"), F.count_distinct("update_time").alias("upload_count"))
    )
    return spread.join(counts, key).select(*key, "value_count", "upload_count", "min_value", "max_value")


def duplicate_lamp_names(devices: DataFrame) -> DataFrame:
    """Lamp names held by several streetlights in one zone, with their device ids ascending."""
    named = streetlights(devices).where(F.col("lamp").isNotNull())
    # Each list holds the devices sharing one name in one zone: a handful of catalogue rows.
    return (
        named.groupBy("zone_path", "lamp")
        .agg(F.count(F.lit(1)).alias("device_count"), F.sort_array(F.collect_list("device_id")).alias("device_ids"))
        .where(F.col("device_count") > 1)
    )


def upload_lag_daily(log: DataFrame, late_after_seconds: int = 24 * 3600) -> DataFrame:
    """Per event date: rows, rows without upload time, early rows, late rows and the longest lag."""
    event, update = F.col("event_time"), F.col("update_time")
    return log.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(update.isNull(), 1)).alias("null_update_rows"),
        F.count(F.when(update < event, 1)).alias("early_rows"),
        F.count(F.when(update > plus_seconds(event, late_after_seconds), 1)).alias("late_rows"),
        F.max(seconds_between(event, update)).alias("max_lag_seconds"),
    )


def ignored_corrections(stored: DataFrame, log: DataFrame, devices: DataFrame) -> DataFrame:
    """Stored readings whose metrics differ from what the logs carry now.

    Both sides are reduced to one row per key, earliest upload first. Null equals null
    and differs from any value.
    """
    old = earliest_upload(stored).select(*schema.READING_KEY, *[F.col(m).alias("_old_" + m) for m in schema.METRIC_COLUMNS])
    now = earliest_upload(pivot_log_values(log, devices))
    both = old.join(now, list(schema.READING_KEY))
    differs = {m: ~F.col("_old_" + m).eqNullSafe(F.col(m)) for m in schema.METRIC_COLUMNS}
    changed_count = sum((F.when(d, 1).otherwise(0) for d in differs.values()), F.lit(0))
    changed = F.concat_ws(",", *[F.when(d, F.lit(m)) for m, d in differs.items()])
    return (
        both.select(*schema.READING_KEY, changed_count.cast("int").alias("changed_count"), changed.alias("changed_metrics"))
        .where(F.col("changed_count") > 0)
    )


# -- jobs over the landed tables -------------------------------------------------------

SILENT_RANGE = ("2015-01-01 00:00:00", "2016-02-01 00:00:00")
SUBTREE_ROOT = "Kestrel Bay/Old Mill"
_METRIC_LIST = ", ".join(f"'{f}'" for f in schema.METRIC_FIELDS)
_NUMBER_SQL = r"TRY_CAST(NULLIF(regexp_extract(value, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)"


def ingest_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every rejected log row beside a store folder and read the quarantine back."""
    path = new_folder(spark, "quarantine")
    write_quarantine(ingest_rejects(tables.log_values(spark, folder), tables.devices(spark, folder)), path)
    # The schema is declared because a quarantine without rows has no file to take it from.
    columns = T.StructType([*schema.LOG_VALUES.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(columns).parquet(path).select(*schema.LOG_COLUMNS, "reason")


INGEST_REJECTS_SQL = f"""
SELECT l.*, CASE
  WHEN d.device_id IS NULL THEN 'unknown_device'
  WHEN d.category IS DISTINCT FROM 'streetlight' THEN 'not_streetlight'
  WHEN l.field NOT IN ({_METRIC_LIST}) THEN 'other_field'
  WHEN d.lamp IS NULL OR l.update_time IS NULL OR l.value IS NULL THEN 'incomplete'
  WHEN {_NUMBER_SQL.replace('value', 'l.value')} IS NULL THEN 'not_numeric' END AS reason
FROM log_values l LEFT JOIN devices d ON l.device_id = d.device_id
WHERE reason IS NOT NULL
"""


def silent_lamps_job(spark: SparkSession, folder: str) -> DataFrame:
    return silent_lamps(tables.log_values(spark, folder), tables.devices(spark, folder), *SILENT_RANGE)


SILENT_LAMPS_SQL = f"""
SELECT device_id, zone_path, lamp FROM devices WHERE category = 'streetlight' AND device_id NOT IN (
  SELECT device_id FROM log_values WHERE field IN ({_METRIC_LIST}) AND update_time IS NOT NULL
    AND {_NUMBER_SQL} IS NOT NULL
    AND event_time >= TIMESTAMP '{SILENT_RANGE[0]}' AND event_time < TIMESTAMP '{SILENT_RANGE[1]}')
"""


def unknown_device_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_device_values(tables.log_values(spark, folder), tables.devices(spark, folder))


UNKNOWN_DEVICE_VALUES_SQL = """
SELECT device_id, count(*) AS row_count, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT field) AS field_count
FROM log_values WHERE device_id NOT IN (SELECT device_id FROM devices) GROUP BY device_id
"""


def split_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    wide = pivot_log_values(tables.log_values(spark, folder), tables.devices(spark, folder))
    return split_uploads(wide)


SPLIT_UPLOADS_SQL = f"""
SELECT zone_path, lamp, event_time, count(DISTINCT update_time) AS upload_count,
       min(update_time) AS first_update, max(update_time) AS last_update
FROM ({KEPT_LOG_SQL}) WHERE number IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT update_time) > 1
"""


def conflicting_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return conflicting_values(tables.log_values(spark, folder), tables.devices(spark, folder))


CONFLICTING_VALUES_SQL = f"""
SELECT device_id, event_time, field, count(DISTINCT number) AS value_count, count(DISTINCT update_time) AS upload_count,
       min(number) AS min_value, max(number) AS max_value
FROM ({KEPT_LOG_SQL}) WHERE number IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT number) > 1
"""


def duplicate_lamp_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_lamp_names(tables.devices(spark, folder))


DUPLICATE_LAMP_NAMES_SQL = """
SELECT zone_path, lamp, count(*) AS device_count, list_sort(list(device_id)) AS device_ids
FROM devices WHERE category = 'streetlight' AND lamp IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""


def upload_lag_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return upload_lag_daily(tables.log_values(spark, folder))


UPLOAD_LAG_DAILY_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS row_count,
       count(*) FILTER (WHERE update_time IS NULL) AS null_update_rows,
       count(*) FILTER (WHERE update_time < event_time) AS early_rows,
       count(*) FILTER (WHERE update_time > event_time + INTERVAL 24 HOUR) AS late_rows,
       max(date_diff('second', event_time, update_time)) AS max_lag_seconds
FROM log_values GROUP BY 1
"""


def ignored_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    return ignored_corrections(
        tables.readings(spark, folder), tables.log_values(spark, folder), tables.devices(spark, folder)
    )


_DIFFS = [f"(o.{m} IS DISTINCT FROM n.{m})" for m in schema.METRIC_COLUMNS]
IGNORED_CORRECTIONS_SQL = f"""
WITH o AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY zone_path, lamp, event_time ORDER BY update_time NULLS LAST) = 1),
n AS (SELECT * FROM ({PIVOT_LOG_VALUES_SQL}) QUALIFY row_number() OVER (PARTITION BY zone_path, lamp, event_time ORDER BY update_time NULLS LAST) = 1),
c AS (SELECT o.zone_path, o.lamp, o.event_time, {" + ".join(f"CAST({d} AS INTEGER)" for d in _DIFFS)} AS changed_count,
        concat_ws(',', {", ".join(f"CASE WHEN {d} THEN '{m}' END" for d, m in zip(_DIFFS, schema.METRIC_COLUMNS))}) AS changed_metrics
      FROM o JOIN n ON o.zone_path = n.zone_path AND o.lamp = n.lamp AND o.event_time = n.event_time)
SELECT zone_path, lamp, event_time, CAST(changed_count AS INTEGER) AS changed_count, changed_metrics FROM c WHERE changed_count > 0
"""


def zone_subtree_devices_job(spark: SparkSession, folder: str, root: str = SUBTREE_ROOT) -> DataFrame:
    """Streetlights at or below a root zone: the device selection of a run."""
    return streetlights(tables.devices(spark, folder), root)


ZONE_SUBTREE_DEVICES_SQL = f"""
SELECT device_id, zone_path, lamp FROM devices
WHERE category = 'streetlight' AND (zone_path = '{SUBTREE_ROOT}' OR starts_with(zone_path, '{SUBTREE_ROOT}/'))
"""

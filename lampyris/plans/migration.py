"""Moving from the CSV store to the stored table, with an account of every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampyris import schema
from lampyris.session import ensure_checkpoint_dir
from lampyris.sinks.store import ParquetStore
from lampyris.sources import csv_store

REFUSED = "path string, line_no int, reason string, line string"
OUTCOMES = ("bad", "known", "added", "repeated")


def line_outcomes(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Each data line of the store files as a typed reading, with what becomes of it.

    ``outcome`` is ``bad`` (with a reason), ``known`` (its key is stored; ``differs`` tells whether
    no stored row equals it), ``added`` (the first of all lines with a new key) or ``repeated``.
    """
    key, others = schema.READING_KEY, ("update_time", *schema.METRIC_COLUMNS)
    checked = csv_store.checked_lines(lines)
    bad = checked.where(F.col("reason").isNotNull()).withColumn("outcome", F.lit("bad"))

    twins = stored.select(*schema.READING_COLUMNS).distinct().select(*[F.col(c).alias(f"_{c}") for c in schema.READING_COLUMNS])
    equal = [F.col(c) == F.col(f"_{c}") for c in key] + [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in others]
    good = checked.where(F.col("reason").isNull()).join(twins, equal, "left")
    good = good.withColumn("differs", F.col("_event_time").isNull()).drop(*twins.columns)
    good = good.join(stored.select(*key).distinct().withColumn("_known", F.lit(True)), list(key), "left")
    first = Window.partitionBy(*key).orderBy(F.col("update_time").asc_nulls_last(), "path", "line_no")
    outcome = F.when(F.col("_known"), "known").when(F.row_number().over(first) == 1, "added").otherwise("repeated")
    return good.withColumn("outcome", outcome).drop("_known").unionByName(bad, allowMissingColumns=True)


def migrate_csv_store(lines: DataFrame, store: ParquetStore, quarantine: str) -> DataFrame:
    """Add to the store every reading that only the CSV files hold; returns the account of each file.

    ``lines`` has the files' text lines (path, line_no, line). The new readings become part of the
    store in one step, and stored rows stay as they are. Refused lines are added to the
    ``quarantine`` folder, each once. A repeated run adds nothing to either.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    outcomes = line_outcomes(lines, store.read()).checkpoint()

    spark.createDataFrame([], REFUSED).write.mode("append").parquet(quarantine)
    known = spark.read.schema(REFUSED).parquet(quarantine).select("path", "line_no")
    refused = outcomes.where(F.col("outcome") == "bad").select("path", "line_no", "reason", "line")
    refused.join(known, ["path", "line_no"], "left_anti").write.mode("append").parquet(quarantine)

    added = outcomes.where(F.col("outcome") == "added")
    if not added.isEmpty():
        store.append(added)

    counts = outcomes.groupBy("path").agg(
        F.count("*").alias("line_count"),
        *[F.count_if(F.col("outcome") == o).alias(f"{o}_count") for o in OUTCOMES],
        F.count_if((F.col("outcome") == "known") & F.col("differs")).alias("differing_count"),
    )
    names = ["line_count", "bad_count", "known_count", "differing_count", "added_count", "repeated_count"]
    files = csv_store.store_lines(lines).select("path").distinct()
    return files.join(counts, "path", "left").select("path", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])

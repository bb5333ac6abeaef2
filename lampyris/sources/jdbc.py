"""The readings store as a table in a SQL database, reached over JDBC.

Connection details come from the caller. Reads are split into event-time slices that
run as parallel tasks, each with its range pushed into the database's WHERE clause.
Replacing a range writes the new rows to a staging table in parallel, then deletes
the range and inserts the staged rows in one database transaction, so readers see the
old range or the new one and never neither.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lampyris import schema
from lampyris.functions.times import as_datetime


def slice_predicates(start, end, step: _dt.timedelta = _dt.timedelta(days=1), column: str = "event_time") -> list[str]:
    """WHERE clauses covering ``start <= t <= end`` in half-open slices, the last one closed."""
    s, e = as_datetime(start), as_datetime(end)
    if e < s:
        raise ValueError(f"range end {e} is before its start {s}")
    out = []
    lo = s
    while True:
        hi = min(lo + step, e)
        last = hi >= e
        upper = "<=" if last else "<"
        out.append(f"{column} >= '{lo:%Y-%m-%d %H:%M:%S}' AND {column} {upper} '{hi:%Y-%m-%d %H:%M:%S}'")
        if last:
            return out
        lo = hi


@dataclass
class JdbcStore:
    """Readings in one SQL table with the readings columns."""

    spark: SparkSession
    url: str
    table: str
    properties: dict = field(default_factory=dict)

    def read(self, start, end, step: _dt.timedelta = _dt.timedelta(days=1)) -> DataFrame:
        """Rows with ``start <= event_time <= end``, one parallel task per slice."""
        predicates = slice_predicates(start, end, step)
        return self.spark.read.jdbc(self.url, self.table, predicates=predicates, properties=self.properties)

    def append(self, rows: DataFrame) -> None:
        rows.select(*schema.READING_COLUMNS).write.jdbc(self.url, self.table, mode="append", properties=self.properties)

    def replace_range(self, rows: DataFrame, start, end) -> None:
        """Delete ``[start, end]`` and insert ``rows`` of that range in one transaction."""
        s, e = as_datetime(start), as_datetime(end)
        staging = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        rows.select(*schema.READING_COLUMNS).write.jdbc(self.url, staging, mode="errorifexists", properties=self.properties)
        columns = ", ".join(schema.READING_COLUMNS)
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            delete = conn.prepareStatement(f"DELETE FROM {self.table} WHERE event_time >= ? AND event_time <= ?")
            delete.setTimestamp(1, jvm.java.sql.Timestamp.valueOf(f"{s:%Y-%m-%d %H:%M:%S}"))
            delete.setTimestamp(2, jvm.java.sql.Timestamp.valueOf(f"{e:%Y-%m-%d %H:%M:%S}"))
            delete.executeUpdate()
            insert = conn.prepareStatement(
                f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging} "
                "WHERE event_time >= ? AND event_time <= ?"
            )
            insert.setTimestamp(1, jvm.java.sql.Timestamp.valueOf(f"{s:%Y-%m-%d %H:%M:%S}"))
            insert.setTimestamp(2, jvm.java.sql.Timestamp.valueOf(f"{e:%Y-%m-%d %H:%M:%S}"))
            insert.executeUpdate()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            try:
                conn.setAutoCommit(True)
                conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
            finally:
                conn.close()

"""Shared fixtures: one local Spark session and helpers to build and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01 and sf0.1; there is deliberately no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lampyris-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # The cluster names the shared folder; set one only where the environment has none.
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    """The small table set with nulls, repeated rows and repeated keys."""
    return os.path.join(DATA_DIR, "odd")


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def dec(text: str | None):
    return None if text is None else decimal.Decimal(text)


def norm(v):
    """A comparable form of a cell: floats to 9 significant digits, NaN and NA to None."""
    try:
        import pandas as pd

        if v is pd.NA or v is pd.NaT:
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
    except ImportError:
        pass
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float("%.9g" % v)
    if isinstance(v, decimal.Decimal):
        return float("%.9g" % float(v))
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        return norm(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else v
        return tuple(norm(x) for x in items)
    return v


def rows_of(df, columns=None):
    """Sorted, normalised rows of a Spark DataFrame."""
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duck_rows(sql: str, folder: str, columns):
    """Sorted, normalised rows of DuckDB SQL over the Parquet tables of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for name in ("devices", "log_values", "readings", "api_responses", "export_lines", "run_requests", "daylight"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    out = con.execute(sql).df()[list(columns)]
    return sorted((tuple(norm(x) for x in r) for r in out.itertuples(index=False)), key=repr)

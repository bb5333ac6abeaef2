"""lampyris: Spark jobs for streetlight telemetry.

The package turns raw vendor payloads and landed log values into a wide, sparse
time-series table of lamp readings, keeps that table current with merge-on-ingest
jobs (batch and Structured Streaming), and computes the fleet analytics built on it:
hourly and hour-of-day means, per-lamp spread, box plots, least-squares trends with
confidence bands, column profiles and data-quality reports.

Every function takes and returns Spark DataFrames; nothing is collected to the driver
except small, bounded metadata (a range's dates, a batch's event-time span).
"""

__version__ = "0.1.0"

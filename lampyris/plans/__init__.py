"""Jobs over the telemetry tables: ingest, quality checks, analytics and zone reports.

Each ``*_job(spark, folder)`` reads the landed tables under ``folder`` and returns the
job's result as a lazy DataFrame. SQL constants named ``*_SQL`` state the same results
in plain SQL over the tables, as an independent check of the Spark plans.
"""

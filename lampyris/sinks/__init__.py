"""Writers: the Parquet readings store, the SQL store, CSV exports and snapshots."""

"""Column selection and renaming to the canonical telemetry names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vendor field names of the device catalogue and of log values, and our names for them.
DEVICE_FIELDS = {
    "id": "device_id",
    "geoZoneNamesPath": "zone_path",
    "categoryStrId": "category",
    "idOnController": "id_on_controller",
    "name": "lamp",
}
LOG_FIELDS = {
    "deviceId": "device_id",
    "eventTime": "event_time",
    "updateTime": "update_time",
    "name": "field",
    "value": "value",
    "status": "status",
}


def canonical(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapped columns, renamed, in the mapping's order; other columns drop."""
    return df.select(*[F.col(source).alias(target) for source, target in mapping.items()])


def display_mean(col) -> Column:
    """A mean as text with three decimals and thousands separators, as report labels show it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 3)

"""Readers: the landed Parquet tables, delivered CSV/text files and the
delivered feed lines."""

from isobar.sources.feed import (
    LINE_STATUSES,
    line_status,
    read_weather_files,
    read_weather_lines,
    typed_weather_fields,
)
from isobar.sources.files import (
    read_clean_parquet,
    read_district_lookup,
    read_locations_csv,
    read_monthly_text,
    read_weather_csv,
    read_weather_text_lines,
)
from isobar.sources.tables import (
    read_feed_lines,
    read_locations,
    read_observations,
    read_scenarios,
    read_table,
)

__all__ = [
    "LINE_STATUSES",
    "line_status",
    "read_clean_parquet",
    "read_district_lookup",
    "read_feed_lines",
    "read_locations",
    "read_locations_csv",
    "read_monthly_text",
    "read_observations",
    "read_scenarios",
    "read_table",
    "read_weather_csv",
    "read_weather_files",
    "read_weather_lines",
    "read_weather_text_lines",
    "typed_weather_fields",
]

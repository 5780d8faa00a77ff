"""Fixed output schemas shared by operators and sinks."""

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

_TYPES = {"double": DoubleType(), "string": StringType(), "int": IntegerType(), "bigint": LongType()}


def _schema(ddl: str) -> StructType:
    """A flat schema from ``name type, ...`` text, built without a running session."""
    fields = [part.strip().split() for part in ddl.split(",")]
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])

# The 14 columns of a displacement grid export, in file order.
GRID_ROW_COLUMNS = (
    "lat", "lon", "subsidence_value", "subsidence_unit", "location_name", "state", "county", "zip",
    "season", "source_date", "source", "ref_date", "sec_date", "baseline_days",
)
GRID_ROW_SCHEMA = _schema(
    "lat double, lon double, subsidence_value double, subsidence_unit string, location_name string, state string, "
    "county string, zip string, season string, source_date string, source string, ref_date string, sec_date string, "
    "baseline_days int"
)

# The 14 columns of the published hotspot table, in file order; every field is text.
HOTSPOT_COLUMNS = (
    "record_id", "location_name", "country", "admin_level_1", "area_type", "area_name", "postal_code",
    "latitude", "longitude", "subsidence_value", "subsidence_unit", "source_label", "source_url",
    "observation_notes",
)

# A normalised observation: identity, place, provenance, position and signed rate in cm/year.
OBSERVATION_SCHEMA = _schema(
    "line_no bigint, feed string, feed_priority int, id string, place string, region string, country string, "
    "area string, zip string, source string, source_url string, notes string, lat double, lon double, cm double"
)
OBSERVATION_COLUMNS = tuple(OBSERVATION_SCHEMA.fieldNames())

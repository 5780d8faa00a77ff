"""CSV sinks and readers.

Files are written with a header, fields holding commas or quotes are quoted, and embedded quotes are doubled,
so standard CSV readers round-trip them. Empty strings are written as ``""`` so they read back as empty text,
not NULL. Every run replaces the target folder's previous output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_csv(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# Text that never occurs as a field value, set as the reader's null marker. The parser returns it for an unquoted
# empty field, which is how a NULL is written, while a quoted empty field ("") stays the empty string.
_NULL_MARKER = "\\N"


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read CSV written by :func:`write_csv` with every field as text; NULL and empty text stay distinct."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", _NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schema)
        .csv(path)
    )


def read_back_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read written CSV as text and cast each column to ``schema``'s type."""
    text = read_csv_text(spark, path, schema.fieldNames())
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

"""Plain text sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# A text line with the name of the file it came from.
LINES_SCHEMA = StructType(
    [StructField("file", StringType(), True), StructField("line", StringType(), True)]
)

_VALUE_SCHEMA = StructType([StructField("value", StringType(), True)])


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of every file under ``path``, with the file's name.

    Lines are split on '\\n' only, so a carriage return or any other character
    stays inside its line; nothing is trimmed or decoded beyond UTF-8.
    """
    raw = spark.read.schema(_VALUE_SCHEMA).option("lineSep", "\n").text(path)
    out = raw.select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("line")
    )
    return out.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LINES_SCHEMA.fields]
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

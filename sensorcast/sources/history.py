"""Reading recorded history exported as text, and raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.sources.tables import SCHEMAS


def read_history_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A history export: CSV with a header row, columns bound by name.

    Columns are read as text and cast to ``schema`` (default: the history
    table's), so there is no inference pass over the data; extra columns in
    the file are ignored and a malformed number fails the job. Folders are read with
    all folders in them. In an export without a ``sensor`` column each file is a series
    of its own, named by its path.
    """
    schema = schema or SCHEMAS["sensor_history"]
    raw = spark.read.option("header", True).option("inferSchema", False).option("recursiveFileLookup", True).csv(path)
    if "sensor" in schema.fieldNames() and "sensor" not in raw.columns:
        raw = raw.select("*", F.col("_metadata.file_path").alias("sensor"))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headerless text as one ``line`` per row, with the file it came from."""
    return spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))

"""Sinks: header CSV folders, rebuilt tables and append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

# Written for NULL so that it stays apart from the empty string, which is
# written as "" and read back as ''.
CSV_NULL = "\\N"

_CSV_WRITE = {
    "header": "true", "escape": '"', "quote": '"', "emptyValue": '""', "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CSV_READ = {
    "header": "true", "escape": '"', "quote": '"', "multiLine": "true", "emptyValue": "",
    "nullValue": CSV_NULL, "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path`` with ``df``: a header, no index column,
    '' kept apart from NULL, quotes, commas, newlines and spaces preserved. A
    text that starts with a backslash gets one more, so none looks like NULL."""
    df = df.select(*[
        F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), F.col(f.name)))
        .otherwise(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else F.col(f.name)
        for f in df.schema])
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with an explicit schema."""
    df = spark.read.options(**_CSV_READ).schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name).startswith("\\"), F.substring(F.col(f.name), F.lit(2), F.length(f.name)))
        .otherwise(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else F.col(f.name)
        for f in schema])


def string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def materialize(df: DataFrame, name: str, location: str | None = None,
                kind: str = "table") -> DataFrame:
    """Publish ``df`` as a fully rebuilt table (or a temporary view) named ``name``.

    With ``location`` the table's files live there (a shared folder), so the
    data outlives the session's catalog; the table is read back from its files.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)


def append_rows(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it if absent.

    Rows are never overwritten; an empty input adds no rows. Reruns rely on
    the caller excluding rows already stored.
    """
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with ``schema``, or an empty frame when it is absent."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise

"""Reading the input tables: one Parquet file (or folder) per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; Parquet lets Spark prune columns and push filters."""
    return spark.read.parquet(table_path(base_dir, name))


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` over it; views can stack."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def table_from_rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Literal rows (arrays and maps included) as a table with a declared schema."""
    return spark.createDataFrame(rows, schema)

"""Readers for the landed tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed price feed: one row per bar per delivery."""
    return spark.read.schema(schemas.PRICE_FEED).parquet(table_path(data_dir, "price_feed"))


def read_index_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fetch of an index's constituent list, body as raw text."""
    return spark.read.schema(schemas.INDEX_PAYLOADS).parquet(table_path(data_dir, "index_payloads"))


def read_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange reference table (code, ticker suffix, name, zone, holidays)."""
    return spark.read.schema(schemas.EXCHANGES).parquet(table_path(data_dir, "exchanges"))


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """A stored universe table (CSV with a header); a missing or empty one reads as empty.

    A screen over a universe that was never written, or written empty,
    then screens nothing instead of failing.
    """
    try:
        rows = spark.read.schema(schemas.UNIVERSE).option("header", True).csv(path)
        rows.limit(1).collect()
        return rows
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schemas.UNIVERSE)
        raise


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table with an explicit schema; an empty frame when it was never written."""
    try:
        rows = spark.read.schema(schema).parquet(path)
        rows.limit(1).collect()
        return rows
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise

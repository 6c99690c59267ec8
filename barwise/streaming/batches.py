"""Tables that a stream only adds to: one folder for each micro-batch, cut into parts.

::

    <path>/batch=<n>/part=<name>/

A batch that is repeated after a restart writes its own folder again, with the
same rows. A table belongs to the stream checkpoint that numbers its batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Files that a part of one batch is written in.
FILES = 8

_PLACE = [T.StructField("batch", T.LongType()), T.StructField("part", T.StringType())]


def placed(rows: DataFrame, part: Column) -> DataFrame:
    """Deal rows out over the files that they are written to: add ``part`` and ``share``, a number by symbol.

    Steps that group rows by these columns and others need no further shuffle.
    """
    share = F.pmod(F.xxhash64("symbol"), F.lit(FILES))
    return rows.withColumns({"part": part, "share": share}).repartition("part", "share")


def write_placed(rows: DataFrame, path: str, batch: int) -> None:
    """Write ``placed`` rows as a batch's folder."""
    rows.drop("share").write.mode("overwrite").partitionBy("part").parquet(f"{path}/batch={batch}")


def write_batch(rows: DataFrame, path: str, batch: int, part: Column) -> None:
    """Write a batch's folder; ``part`` names the part of each row. Repeated rows are written once."""
    write_placed(placed(rows, part).distinct(), path, batch)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all batches, with ``batch`` and ``part``."""
    return spark.read.schema(T.StructType([*schema.fields, *_PLACE])).option("basePath", path).parquet(path)


def read_touched(spark: SparkSession, path: str, schema: T.StructType, batch: int) -> DataFrame:
    """Everything stored up to a batch in the parts that it adds to; other folders are not opened."""
    stored = read_batches(spark, path, schema).filter(F.col("batch") <= batch)
    # Parts are periods of time, so their names are few.
    touched = stored.filter(F.col("batch") == batch).select("part").distinct().collect()
    return stored.filter(F.col("part").isin([row["part"] for row in touched]))


def read_newest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Each part as its newest batch has it. Read it when no batch is being written."""
    rows = read_batches(spark, path, schema)
    newest = rows.groupBy("part").agg(F.max("batch").alias("batch"))
    return rows.join(F.broadcast(newest), ["part", "batch"], "left_semi").select(*schema.names)

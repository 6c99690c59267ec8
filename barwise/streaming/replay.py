"""A stored feed as the files that it arrived in, so that a stream can read it again.

Backfills run through the same streams as new deliveries. A file source takes
files by their modification time; each file gets the landing month of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_feed(feed: DataFrame, landing_dir: str, files_per_month: int = 1) -> None:
    """Write the feed as files that a stream reads in order of ``landed_at``, month by month.

    A month's rows are dealt over ``files_per_month`` tasks by their delivery.
    """
    month = F.date_format("landed_at", "yyyy-MM")
    share = F.pmod(F.xxhash64("fetch_id", "date"), F.lit(files_per_month))
    feed.withColumn("month", month).repartition("month", share).write.partitionBy("month").parquet(landing_dir)
    spark = feed.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(landing_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for part in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "month=*/*.parquet")):
        name = part.getPath().getParent().getName().removeprefix("month=")
        landed = dt.datetime.strptime(name, "%Y-%m").replace(tzinfo=dt.timezone.utc)
        files.setTimes(part.getPath(), int(landed.timestamp() * 1000), -1)

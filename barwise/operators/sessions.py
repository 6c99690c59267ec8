"""Exchange session coverage: which sessions a symbol has no bar for.

A session is a weekday that is not one of its exchange's holidays. A
symbol's exchange is the one whose ticker suffix ends the symbol. Between
its first and last bar, every session without a bar is a missing session;
runs of consecutive missing sessions show suspensions and pauses, while
bars on non-session days show calendar or feed errors. Each bar's date gets
the number of its exchange's sessions until then, and differences of these
numbers tell what is missing, so that missing sessions are never rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Where sessions are counted from.
MONDAY = dt.date(1900, 1, 1)


def with_exchange(bars: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Bars with the exchange whose suffix (the symbol's last ``.XX`` part) they carry.

    The exchange table has one row per exchange, so it is broadcast; ``days_off``
    are the exchange's holidays on weekdays, and ``known`` is false if any is null.
    """
    off = F.filter(F.array_distinct("holidays"), lambda h: h.isNull() | (F.weekday(h) < 5)).alias("days_off")
    known = F.coalesce(~F.exists("holidays", lambda h: h.isNull()), F.lit(False)).alias("known")
    suffixes = F.broadcast(exchanges.select("exchange_code", "suffix", off, known))
    keyed = bars.withColumn("suffix", F.regexp_extract("symbol", r"(\.[^.]*)$", 1))
    return keyed.join(suffixes, "suffix").drop("suffix")


def _is_session() -> Column:
    """Whether ``date`` is a session; never, if a holiday is unknown."""
    return F.coalesce((F.weekday("date") < 5) & ~F.array_contains("days_off", F.col("date")), F.lit(False))


def _sessions_until() -> Column:
    """``date``'s number among the sessions, which differs from the next session's by 1; 0 if a holiday is unknown."""
    weekdays = F.floor(F.datediff("date", F.lit(MONDAY)) / 7) * 5 + F.least(F.weekday("date") + 1, F.lit(5))
    passed = F.size(F.filter("days_off", lambda day: day <= F.col("date")))
    return F.when(F.col("known"), weekdays - passed).otherwise(0)


def session_coverage(bars: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per symbol: sessions in its range, bars, missing sessions and the longest gap.

    A gap reaches from one session with a bar to the next; bars on other days do
    not end it. It can also begin with the first bar's date and end with the last one's.
    """
    key = ["symbol", "exchange_code"]
    until, has_session = F.col("until"), F.col("is_session").cast("int")
    numbered = with_exchange(bars.select("symbol", "date"), exchanges).select(
        *key, "date", _is_session().alias("is_session"), _sessions_until().alias("until")
    ).withColumn("before", until - has_session)
    earlier = Window.partitionBy(*key).orderBy("date")
    last_present = F.max(F.when(F.col("is_session"), until)).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    start = F.first("before").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    gaps = numbered.withColumn("gap", F.col("before") - F.greatest(last_present, start))
    n_sessions, session_bars = F.max("until") - F.min("before"), F.count_if("is_session")
    figures = {
        "n_sessions": n_sessions,
        "n_bars": F.count(F.lit(1)),
        "missing_sessions": n_sessions - session_bars,
        "longest_gap": F.max("gap"),
        "off_session_bars": F.count(F.lit(1)) - session_bars,
    }
    return gaps.groupBy(*key).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[figure.cast("bigint").alias(name) for name, figure in figures.items()],
    )

"""From the landed feed to one bar per (symbol, date).

Every download delivers a trailing window of bars, so most (symbol, date)
pairs arrive several times; the provider's current view is the delivery
with the latest ``fetched_at`` (ties to the larger ``fetch_id``). The
choice is a single aggregation keyed by ``(symbol, date)``: groups are
bounded by the number of deliveries of one bar, so a symbol that holds a
large share of the feed spreads over many keys instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import fetch_day_from_path, nan_to_null, symbol_from_path
from barwise.schemas import PRICE_COLUMNS, VALUE_COLUMNS

BAR_COLUMNS = ["symbol", "date", *VALUE_COLUMNS, "fetch_id", "fetched_at"]


def delivery_rank() -> Column:
    """Order of deliveries of the same bar: later fetch first, then larger id."""
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with their symbol taken from the file name and NaN as NULL."""
    return feed.select(
        symbol_from_path(F.col("source_file")).alias("symbol"),
        "date",
        *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        "volume",
        "fetch_id",
        "fetched_at",
    )


def best_delivery(rows: DataFrame) -> DataFrame:
    """Keep, per (symbol, date), the row of the highest-ranked delivery.

    ``rows`` has the bar columns; identical copies of a row collapse, since
    they share their rank. Ties in rank cannot disagree: a delivery holds
    one row per date.
    """
    winner = F.max_by(F.struct(*VALUE_COLUMNS, "fetch_id", "fetched_at"), delivery_rank())
    return rows.groupBy("symbol", "date").agg(winner.alias("w")).select("symbol", "date", "w.*")


def latest_bars(feed: DataFrame) -> DataFrame:
    """The bars table: the provider's latest delivery of every (symbol, date)."""
    return best_delivery(normalize_feed(feed))


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery: its file, symbol, fetch day and ticker check.

    ``ticker_status`` is ``match`` when every non-null ticker equals the
    symbol exactly, ``missing`` when all are null, ``normalized`` when they
    match after trimming and upper-casing, and ``other`` otherwise.
    """
    per_fetch = feed.groupBy("fetch_id").agg(
        F.first("source_file").alias("source_file"),
        F.count("ticker").alias("n_ticker"),
        F.collect_set("ticker").alias("tickers"),
    )
    symbol = symbol_from_path(F.col("source_file"))
    tickers = F.col("tickers")
    all_exact = F.forall(tickers, lambda t: t == symbol)
    all_normalized = F.forall(
        tickers, lambda t: F.upper(F.regexp_replace(t, r"^\s+|\s+$", "")) == symbol
    )
    status = (
        F.when((F.col("n_ticker") > 0) & all_exact, "match")
        .when(F.col("n_ticker") == 0, "missing")
        .when(all_normalized, "normalized")
        .otherwise("other")
    )
    return per_fetch.select(
        "fetch_id",
        "source_file",
        symbol.alias("symbol"),
        fetch_day_from_path(F.col("source_file")).alias("fetch_day"),
        status.alias("ticker_status"),
    )


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per symbol: how repetitive and dirty its deliveries are.

    ``duplicate_rows`` counts rows equal to another in every column (NULL
    equal to NULL, NaN equal to NaN), ``revised_dates`` the dates delivered
    with two or more different value tuples, ``missing_close`` the dates
    whose current bar (latest delivery) has no close, and
    ``ticker_mismatch`` the deliveries whose ticker is not exactly the
    symbol (a NULL ticker counts).

    The feed is dealt out by (symbol, date) once, where it is reduced to its
    distinct rows with their copy counts and then to one row per date. Figures
    of deliveries do not depend on copies and come from the feed itself, whose
    rows are combined before they are shuffled.
    """
    symbol = symbol_from_path(F.col("source_file"))
    # Raw values, NaN kept: grouping treats NULL = NULL and NaN = NaN.
    raw = feed.withColumn("symbol", symbol)
    row_cols = [c for c in raw.columns if c != "symbol"]
    distinct_rows = raw.repartition("symbol", "date").groupBy("symbol", *row_cols).agg(F.count(F.lit(1)).alias("copies"))

    current_close = F.max_by(nan_to_null(F.col("close")), delivery_rank())
    per_date = distinct_rows.groupBy("symbol", "date").agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in VALUE_COLUMNS])).alias("n_tuples"),
        current_close.alias("close"),
    )
    per_symbol = per_date.groupBy("symbol").agg(
        F.sum("raw_rows").alias("raw_rows"),
        (F.sum("raw_rows") - F.sum("distinct_rows")).alias("duplicate_rows"),
        F.count(F.lit(1)).alias("bar_dates"),
        F.count(F.when(F.col("n_tuples") >= 2, 1)).alias("revised_dates"),
        F.count(F.when(F.col("close").isNull(), 1)).alias("missing_close"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    fetches = raw.groupBy("symbol", "fetch_id").agg(
        F.bool_and(F.coalesce(F.col("ticker") == F.col("symbol"), F.lit(False))).alias("ticker_ok")
    )
    per_symbol_fetch = fetches.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(~F.col("ticker_ok"), 1)).alias("ticker_mismatch"),
    )
    return per_symbol.join(per_symbol_fetch, "symbol").select(
        "symbol",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in ("raw_rows", "duplicate_rows", "deliveries", "bar_dates", "revised_dates", "missing_close")
        ],
        "first_date",
        "last_date",
        F.col("ticker_mismatch").cast("bigint").alias("ticker_mismatch"),
    )

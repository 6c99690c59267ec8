"""Index constituents: from raw payloads to ordered, suffixed symbol lists.

Payload bodies are parsed with an explicit schema; a 503 page, an HTML
error or a body cut off mid-text parses to no ``data`` array and is
skipped rather than failing the job. The list order inside a payload is
the provider's weight order and is kept as ``position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.grouping import spread_by
from barwise.schemas import CONSTITUENT_BODY

HEAD_SIZE = 500


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed ``data`` array (NULL when unparseable).

    The parser stops after the first object, so the body is put inside an
    outer one, where text after it is an error or gives a second key.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    outer = T.StructType([T.StructField("body", CONSTITUENT_BODY)])
    text = F.concat(F.lit('{"body":'), F.col("body"), F.lit("}"))
    alone = F.size(F.json_object_keys(text)) == 1
    return payloads.withColumn("data", F.when(alone, F.from_json(text, outer, strict)["body"]["data"]))


def constituents(payloads: DataFrame) -> DataFrame:
    """One row per record of every parseable payload, the index record included."""
    usable = parsed_payloads(payloads).filter(F.col("data").isNotNull())
    rec = usable.select(
        "payload_id", "index_name", "fetched_at", F.posexplode("data").alias("pos", "rec")
    )
    symbol = F.col("rec.symbol")
    return rec.select(
        "payload_id",
        "index_name",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        symbol.alias("symbol"),
        F.col("rec.meta.companyName").alias("company_name"),
        F.coalesce(symbol == F.col("index_name"), F.lit(False)).alias("is_index"),
    )


def good_lists(payloads: DataFrame) -> DataFrame:
    """Payloads with status 200 and a data array, parsed, without their raw text."""
    return parsed_payloads(payloads).filter((F.col("status") == 200) & F.col("data").isNotNull()).drop("body")


def current_lists(payloads: DataFrame) -> DataFrame:
    """Per index, the latest good payload.

    Ties in ``fetched_at`` go to the larger ``payload_id``. Bodies are long and
    lie in few files, each read by one task, so they are dealt out before they
    are parsed. A filter on the parsed lists would move back to the task that
    reads them; unusable payloads are sorted last instead. The raw text is
    dropped before the rows are grouped by index, and the pick is a top-1 per
    index (planned as a group limit).
    """
    fetched = spread_by(payloads.filter(F.col("status") == 200), "payload_id")
    newest = Window.partitionBy("index_name").orderBy(
        F.col("data").isNull(), F.col("fetched_at").desc(), F.col("payload_id").desc()
    )
    ranked = parsed_payloads(fetched).drop("body").withColumn("_rn", F.row_number().over(newest))
    return ranked.filter((F.col("_rn") == 1) & F.col("data").isNotNull()).drop("_rn")


def listed_in(lists: DataFrame, exchanges: DataFrame) -> DataFrame:
    """The symbols of each payload in list order: (payload_id, index_name, position, symbol).

    The index's own record, NULL or empty symbols and later repeats are
    dropped; ``array_distinct`` keeps first occurrences in list order.
    The symbol gets its exchange's suffix. The exchange table has one row
    per exchange, so it is broadcast.
    """
    kept = F.array_distinct(
        F.filter(
            F.transform("data", lambda r: r.getField("symbol")),
            lambda s: s.isNotNull() & (s != "") & (s != F.col("index_name")),
        )
    )
    rows = lists.select(
        "payload_id", "index_name", "exchange_code", F.posexplode(kept).alias("pos", "code")
    )
    suffixes = F.broadcast(exchanges.select("exchange_code", "suffix"))
    return rows.join(suffixes, "exchange_code").select(
        "payload_id",
        "index_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.concat(F.col("code"), F.col("suffix")).alias("symbol"),
    )


def universe(payloads: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Each index's current symbol list: (index_name, position, symbol)."""
    return listed_in(current_lists(payloads), exchanges).drop("payload_id")


def membership_history(payloads: DataFrame, exchanges: DataFrame) -> DataFrame:
    """When each symbol joined and left each index, one row per unbroken spell.

    An index's good payloads are numbered in time order. Successive payloads
    that list a symbol differ from its own running count by the same number,
    which names the spell. ``left_at`` is the time of the first payload
    without the symbol, NULL while it is still listed. The payloads are
    numbered without their lists, so that step stays light for every index.
    """
    good = good_lists(payloads)
    in_order = Window.partitionBy("index_name").orderBy("fetched_at", "payload_id")
    numbered = good.select(
        "payload_id",
        "fetched_at",
        F.row_number().over(in_order).alias("n"),
        F.lead("fetched_at").over(in_order).alias("next_at"),
    )
    listed = listed_in(good, exchanges).join(numbered, "payload_id")
    own = Window.partitionBy("index_name", "symbol").orderBy("n")
    spells = listed.withColumn("run", F.col("n") - F.row_number().over(own)).groupBy("index_name", "symbol", "run").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max_by("next_at", "n").alias("left_at"),
        F.count(F.lit(1)).alias("n_payloads"),
    )
    by_time = Window.partitionBy("index_name", "symbol").orderBy("run")
    return spells.select(
        "index_name", "symbol", F.row_number().over(by_time).alias("spell"),
        "first_seen", "last_seen", "left_at", "n_payloads",
    )


def universe_head(universe_rows: DataFrame, n: int = HEAD_SIZE) -> DataFrame:
    """The first ``n`` symbols of each index's list."""
    return universe_rows.filter(F.col("position") <= n)


def listed_symbols(universe_rows: DataFrame) -> DataFrame:
    """Distinct symbols listed by any index."""
    return universe_rows.select("symbol").distinct()


def listed_bars(bars: DataFrame, universe_rows: DataFrame) -> DataFrame:
    """Bars of symbols some index lists (exact match), each bar once.

    A left semi join: a bar is kept once however many indexes list its
    symbol. The symbol list is small next to the bars, and adaptive
    execution broadcasts it when its measured size is under the threshold.
    """
    return bars.join(listed_symbols(universe_rows), "symbol", "left_semi")


def skipped_symbols(bars: DataFrame, universe_rows: DataFrame) -> DataFrame:
    """Symbols in exactly one of bars and the universe, with the reason."""
    in_bars = bars.select("symbol").distinct().withColumn("has_bars", F.lit(True))
    listed = listed_symbols(universe_rows).withColumn("listed", F.lit(True))
    both = in_bars.join(listed, "symbol", "full_outer")
    return both.filter(F.col("has_bars").isNull() | F.col("listed").isNull()).select(
        "symbol",
        F.when(F.col("has_bars").isNull(), "no_bars").otherwise("not_listed").alias("reason"),
    )


def target_order(universe_rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Symbols ranked by their smallest position in any index, ties by symbol."""
    best = universe_rows.join(symbols, "symbol", "left_semi").groupBy("symbol").agg(
        F.min("position").alias("best_position")
    )
    return best.orderBy("best_position", "symbol")

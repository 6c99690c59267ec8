"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

PRICE_FEED = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adjclose", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

INDEX_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("exchange_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

EXCHANGES = T.StructType(
    [
        T.StructField("exchange_code", T.StringType()),
        T.StructField("suffix", T.StringType()),
        T.StructField("exchange_name", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("holidays", T.ArrayType(T.DateType())),
    ]
)

# Only the fields of a constituent payload that the jobs use; the rest of
# the provider's response is ignored by the JSON reader.
CONSTITUENT_BODY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("symbol", T.StringType()),
                        T.StructField("identifier", T.StringType()),
                        T.StructField(
                            "meta",
                            T.StructType(
                                [
                                    T.StructField("companyName", T.StringType()),
                                    T.StructField("industry", T.StringType()),
                                    T.StructField("isin", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

VALUE_COLUMNS = ["open", "high", "low", "close", "adjclose", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adjclose"]

BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adjclose", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

BAR_VALUES = ["symbol", "date", *VALUE_COLUMNS]

UNIVERSE = T.StructType(
    [
        T.StructField("index_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
    ]
)

SIGNAL_REPORT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("Accuracy", T.DoubleType()),
        T.StructField("Prediction", T.StringType()),
        T.StructField("Confidence", T.DoubleType()),
        T.StructField("Current_Price", T.DoubleType()),
        T.StructField("SMA20", T.DoubleType()),
        T.StructField("Is_Above_SMA20", T.BooleanType()),
        T.StructField("Distance_to_SMA20", T.DoubleType()),
        T.StructField("Closing_Date", T.StringType()),
    ]
)

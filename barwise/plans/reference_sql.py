"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``.sql`` file in ``sql/`` computes one result from the landed tables,
registered as views under their table names (``price_feed``,
``index_payloads``, ``exchanges``). The tests run a job and its SQL over the
same small tables and compare the rows.

A line ``-- include: NAME`` becomes the CTE ``NAME AS (<NAME.sql>)``; the
form ``-- include: NAME = FILE key=value ...`` names the CTE ``NAME`` and
fills ``{{key}}`` tokens of ``FILE.sql``. Files share the definition of the
bars table and of the indicators this way.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^-- include: (\w+)(?: = (\w+)((?: \w+=\w+)*))?\s*$", re.MULTILINE)
_TOKEN = re.compile(r"\{\{(\w+)\}\}")

# Query name -> SQL file stating its result.
QUERY_FILES: dict[str, str] = {
    "bars_ingest": "bars",
    "bars_merge_batch": "bars",
    "bars_stream_upsert": "bars",
    "feed_quality": "feed_quality",
    "symbol_from_path": "deliveries",
    "bars_csv_layout_a": "bar_values",
    "bars_csv_layout_b": "bar_values",
    "date_range": "date_range",
    "sma": "sma",
    "price_delta": "price_delta",
    "avg_gain_loss": "avg_gain_loss",
    "rsi": "rsi",
    "sma_uptrend": "sma_uptrend",
    "returns": "returns",
    "features": "features",
    "features_reverse_time": "features_reverse_time",
    "forward_return": "forward_return",
    "binary_label": "binary_label",
    "horizon_returns": "horizon_returns",
    "buy_sell_hold": "buy_sell_hold",
    "buy_sell_hold_first_horizon": "buy_sell_hold_first_horizon",
    "label_spread": "label_spread",
    "resample_ohlc": "resample_ohlc",
    "first_buckets": "first_buckets",
    "drop_incomplete": "drop_incomplete",
    "scoring_row": "scoring_row",
    "scoring_row_last_labelled": "scoring_row_last_labelled",
    "sma_screen": "sma_screen",
    "time_split": "time_split",
    "symbol_status": "symbol_status",
    "featuresets": "featuresets",
    "mean_impute": "mean_impute",
    "knn": "knn",
    "session_gaps": "session_gaps",
    "featuresets_zero_filled": "featuresets_zero_filled",
    "bars_as_of": "bars_as_of",
    "bars_history": "bars_history",
    "screen_alerts": "screen_alerts",
    "risk_report": "risk_report",
    "screen_tuning": "screen_tuning",
    "sector_performance": "sector_performance",
    "adjusted_history": "adjusted_history",
    "candlestick_chart": "candlestick_chart",
}


def _read(file: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{file}.sql").read_text()


def load(file: str, **params: str) -> str:
    """The SQL text of ``file.sql`` with tokens filled and includes expanded."""
    text = _TOKEN.sub(lambda m: params[m.group(1)], _read(file))

    def expand(m: re.Match) -> str:
        name, source, args = m.group(1), m.group(2) or m.group(1), m.group(3) or ""
        values = dict(a.split("=", 1) for a in args.split())
        return f"{name} AS ({load(source, **values).strip().rstrip(';')})"

    return _INCLUDE.sub(expand, text)


def reference_queries() -> dict[str, str]:
    """Query name -> its reference SQL."""
    return {query: load(file) for query, file in QUERY_FILES.items()}

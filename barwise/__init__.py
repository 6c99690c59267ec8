"""Spark-native analytics for daily market bars.

The package turns a landed price feed and index constituent payloads into a
clean long bars table keyed by ``(symbol, date)``, and then computes
technical indicators, labels, resampled bars, cross-asset panels,
correlations, per-symbol models and a buy-signal screen on top of it.

Every operator is a ``DataFrame -> DataFrame`` function; the ``plans``
package wires them into jobs that read tables from a folder and write
their outputs to the shared folder the session names in
``spark.checkpoint.dir``.
"""

__all__ = ["functions", "models", "operators", "plans", "sources", "streaming"]

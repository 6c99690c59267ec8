"""Cross-asset training sets and a three-model voting ensemble per target.

A target's training set has one row per date on which the target has a
trainable three-class label; its features are the one-bar returns of every
panel symbol on that date, in ascending symbol order. No task gets all of a
target's features: the linear model and the neighbours need only products and
distances between dates, summed over blocks of symbols, and the forest is grown
on distributed rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.models.linear import linear_svc_predict
from barwise.models.neighbors import knn_predict
from barwise.operators import labels
from barwise.operators.grouping import spread_by
from barwise.operators.splits import SEED

N_TARGETS = 4
TEST_FRACTION = 0.25
MODELS = ("svc", "knn", "forest")
CLASSES = ("buy", "hold", "sell")
N_TREES = 100

#: Levels that a tree may have: the most that the library allows. Trees end before.
TREE_DEPTH = 30

#: Partitions that a target's training rows are dealt out over.
FOREST_PARTITIONS = 8

#: Features that are multiplied in one task.
FEATURE_BLOCK = 1024


def feature_vectors(returns_panel: DataFrame) -> DataFrame:
    """(date, features): every panel symbol's return on the date, by symbol.

    Each date row gathers one value per panel symbol; the panel holds every
    symbol on every date, so all vectors have the same length and order.
    """
    ordered = F.array_sort(F.collect_list(F.struct("symbol", "ret")))
    return returns_panel.groupBy("date").agg(
        F.transform(ordered, lambda s: s.getField("ret")).alias("features")
    )


def featuresets(vectors: DataFrame, labelled: DataFrame, targets: DataFrame) -> DataFrame:
    """(target, date, features, label) for each target's trainable dates.

    ``labelled`` holds (symbol, date, label, trainable) per bar; ``targets``
    is a one-column frame of target symbols.
    """
    rows = labelled.join(targets.select("symbol"), "symbol", "left_semi").filter("trainable")
    return rows.join(vectors, "date").select(
        F.col("symbol").alias("target"), "date", "features", "label"
    )


def mean_impute(sets: DataFrame, fit_on: str | None = None) -> DataFrame:
    """Fill NULL elements with the element's mean over the target's rows.

    With ``fit_on`` (a boolean column), only rows where it is true give the
    means, e.g. training rows, so test rows never shape the fill values.
    Elements with no value in any of those rows are removed, so the arrays
    shrink but keep their order. Means come from one aggregate per
    (target, element); they are gathered into one array per target in
    element order, joined back by target and combined element by element, so
    the rows themselves are never exploded and regrouped.
    """
    fitting = sets if fit_on is None else sets.filter(F.col(fit_on))
    cells = fitting.select("target", F.posexplode("features").alias("i", "x"))
    means = cells.groupBy("target", "i").agg(F.avg("x").alias("m"))
    per_target = means.groupBy("target").agg(
        F.sort_array(F.collect_list(F.struct("i", "m")))["m"].alias("means")
    )
    # One array per target: broadcast, so that no task gets all rows of a target.
    joined = sets.join(F.broadcast(per_target), "target", "left")
    pairs = F.zip_with(
        "features", "means", lambda x, m: F.struct(F.coalesce(x, m).alias("v"), m.isNotNull().alias("keep"))
    )
    kept = F.transform(F.filter(pairs, lambda p: p.getField("keep")), lambda p: p.getField("v"))
    others = [c for c in sets.columns if c not in ("target", "date", "features", "label")]
    return joined.select(
        "target", "date", F.coalesce(kept, F.array().cast("array<double>")).alias("features"), "label", *others
    )


def with_split(sets: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED, by_time: bool = False) -> DataFrame:
    """Add ``is_test``: ``ceil(fraction * n)`` rows per target, seeded or latest.

    Only the targets' dates are ranked; the rows, which hold a value for each
    panel symbol, stay where they are. ``sets`` has one row per target and date
    and is read twice.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("target"))
    if by_time:
        order = [F.col("date").desc()]
    else:
        order = [F.xxhash64(F.lit(seed), F.col("target"), F.col("date")), F.col("date")]
    rank = F.row_number().over(Window.partitionBy("target").orderBy(*order))
    flags = sets.select("target", "date").withColumn("is_test", rank <= F.ceil(n * F.lit(fraction))).checkpoint()
    return sets.join(F.broadcast(flags), ["target", "date"]).select(*sets.columns, "is_test")


def vote(a, b, c):
    """Hard majority of three labels; three different labels give ``buy``."""
    return (
        F.when(a == b, a).when(a == c, a).when(b == c, b).otherwise(F.lit("buy"))
    )


def _reporting(fit: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType) -> Callable:
    """A grouped task in which an error becomes a row with the target and the message."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        try:
            if rows["error"].notna().any():
                return _error_row(rows["target"].iloc[0], rows["error"].dropna().iloc[0], schema)
            return fit(rows)
        except Exception as error:  # one target's failure must not end the others
            return _error_row(rows["target"].iloc[0], f"{type(error).__name__}: {error}", schema)

    return run


def _error_row(target: str, message: str, schema: T.StructType) -> pd.DataFrame:
    row = dict.fromkeys(schema.names) | {"target": target, "error": message}
    return pd.DataFrame([row], columns=schema.names, dtype=object)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in vectors])


_PRODUCTS = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("block", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("products", T.ArrayType(T.DoubleType())),
    T.StructField("squares", T.ArrayType(T.DoubleType())),
    T.StructField("error", T.StringType()),
])


def _block_products(rows: pd.DataFrame) -> pd.DataFrame:
    """Products and squared differences of every row with the training rows, over one block of features."""
    rows = rows.sort_values("date", kind="stable")
    values, test = _matrix(rows["part"]), rows["is_test"].to_numpy(bool)
    train = values[~test]
    squares = [np.sum((train - row) ** 2, axis=1) if held else [] for row, held in zip(values, test)]
    return rows[["target", "block", "date", "error"]].assign(products=list(values @ train.T), squares=squares)[
        _PRODUCTS.names
    ]


def row_products(split_sets: DataFrame, block_size: int = FEATURE_BLOCK) -> DataFrame:
    """Add ``products`` and ``squares``: inner products and squared distances to the target's training rows.

    Training rows stand in order of their dates; only test rows have
    distances. Both are sums over features, so blocks of features are
    multiplied in tasks of their own. What a target's rows need together is
    dates x dates large, however many features there are.
    """
    last = F.greatest(F.ceil(F.size("features") / block_size), F.lit(1)).cast("int") - 1
    parts = split_sets.select("target", "date", "is_test", "features", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    parts = parts.select(
        "target", "date", "is_test", "block", F.lit(None).cast("string").alias("error"),
        F.slice("features", F.col("block") * block_size + 1, F.lit(block_size)).alias("part"),
    )
    blocks = spread_by(parts, "target", "block").groupBy("target", "block")
    blocks = blocks.applyInPandas(_reporting(_block_products, _PRODUCTS), _PRODUCTS)
    sums = blocks.groupBy("target", "date").agg(
        F.array_sort(F.collect_list(F.struct("block", "products", "squares"))).alias("parts"),
        F.max("error").alias("error"),
    )

    def total(name: str) -> Column:
        rest = F.slice(f"parts.{name}", F.lit(2), F.size("parts"))
        return F.reduce(rest, F.col("parts")[0][name], lambda a, b: F.zip_with(a, b, lambda x, y: x + y))

    found = sums.select("target", "date", total("products").alias("products"), total("squares").alias("squares"), "error")
    labelled = split_sets.select("target", "date", "label", "is_test")
    return found.join(labelled, ["target", "date"], "left")


LINEAR_KNN_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("label", T.StringType()),
        T.StructField("svc", T.StringType()),
        T.StructField("knn", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _linear_knn_task(models: tuple[str, ...]):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", kind="stable")
        test = rows["is_test"].to_numpy(bool)
        train, out = rows[~test], rows.loc[test, ["target", "date", "label", "error"]].assign(svc=None, knn=None)
        classes = train["label"].nunique()
        if not test.any() or classes < (2 if "svc" in models else 1):
            return out.iloc[:0][LINEAR_KNN_SCHEMA.names]
        labels = train["label"].to_numpy(dtype=object).astype(str)
        products = _matrix(rows["products"])
        if "svc" in models:
            out["svc"] = linear_svc_predict(products[~test], labels, products[test])
        if "knn" in models:
            distances = np.sqrt(_matrix(rows.loc[test, "squares"]))
            out["knn"] = knn_predict(distances, labels, train["date"].to_numpy())
        return out[LINEAR_KNN_SCHEMA.names]

    return run


def fit_forest(train: DataFrame, seed: int = SEED, n_trees: int = N_TREES) -> RandomForestClassificationModel:
    """A forest grown on the distributed ``train`` rows of one target, with trees as deep as they get.

    The rows are dealt out by their date over a fixed number of partitions and
    sorted, because samples are drawn by partition and position.
    """
    placed = train.repartition(FOREST_PARTITIONS, "date").sortWithinPartitions("date")
    return RandomForestClassifier(
        labelCol="class", numTrees=n_trees, maxDepth=TREE_DEPTH, featureSubsetStrategy="sqrt", seed=seed
    ).fit(placed)


def forest_votes(split_sets: DataFrame, seed: int = SEED, n_trees: int = N_TREES) -> DataFrame:
    """Per target: a ``n_trees`` forest's class for each test row, or a row with its ``error``.

    Targets are few and are fitted side by side, each on rows that stay
    distributed. The class of highest mean probability wins, ties to the
    alphabetically first. Targets with one class or no training rows give no rows.
    """
    spark = split_sets.sparkSession
    number = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("label")) - 1
    rows = split_sets.withColumn("class", number.cast("double"))
    train = rows.filter("not is_test").groupBy("target").agg(F.count_distinct("label").alias("classes"))
    targets = sorted(r["target"] for r in train.filter("classes > 1").collect())
    schema = "target string, date date, label string, forest string, error string"

    def votes(target: str) -> DataFrame:
        own = rows.filter(F.col("target") == target).withColumn("features", array_to_vector("features"))
        try:
            forest = fit_forest(own.filter("not is_test").select("date", "class", "features"), seed, n_trees)
        except Exception as error:  # one target's failure must not end the others
            return spark.createDataFrame([(target, None, None, None, str(error)[:500])], schema)
        choice = F.array(*map(F.lit, CLASSES))[F.col("prediction").cast("int")]
        scored = forest.transform(own.filter("is_test"))
        return scored.select("target", "date", "label", choice.alias("forest"), F.lit(None).cast("string").alias("error"))

    with ThreadPoolExecutor(max(1, len(targets))) as pool:
        found = list(pool.map(votes, targets))
    return reduce(DataFrame.union, found, spark.createDataFrame([], schema))


def model_predictions(split_sets: DataFrame, models: tuple[str, ...] = MODELS, seed: int = SEED) -> DataFrame:
    """Per target: fit ``models`` on training rows, predict the test rows.

    Returns (target, date, label, svc, knn, forest, error); models not asked
    for are NULL. A target that a model fails on has one row without a date and
    with the error. One that cannot be trained (no training rows, or one class
    for a model that needs two) has no rows. Neither changes the others.
    """
    parts = []
    if "svc" in models or "knn" in models:
        rows = spread_by(row_products(split_sets), "target").groupBy("target")
        parts.append(rows.applyInPandas(_reporting(_linear_knn_task(models), LINEAR_KNN_SCHEMA), LINEAR_KNN_SCHEMA))
    if "forest" in models:
        parts.append(forest_votes(split_sets, seed))
    parts = [part.checkpoint() for part in parts]
    failed = reduce(DataFrame.union, [p.filter("error is not null").select("target", "error") for p in parts])
    failed = failed.groupBy("target").agg(F.min("error").alias("error"))
    out = reduce(
        lambda a, b: a.join(b, ["target", "date", "label"]), [p.filter("error is null").drop("error") for p in parts]
    )
    out = out.join(failed, "target", "left_anti").unionByName(failed, allowMissingColumns=True)
    missing = {name: F.lit(None).cast("string") for name in MODELS if name not in out.columns}
    return out.withColumns(missing).select("target", "date", "label", *MODELS, "error")


def ensemble_predictions(split_sets: DataFrame, models: tuple[str, ...] = MODELS, seed: int = SEED) -> DataFrame:
    """The rows of ``model_predictions`` for the targets on which all models completed."""
    return model_predictions(split_sets, models, seed).filter("error is null").drop("error")


def with_vote(predictions: DataFrame) -> DataFrame:
    """Add the ensemble's ``vote`` column."""
    return predictions.withColumn("vote", vote(F.col("svc"), F.col("knn"), F.col("forest")))


def target_accuracy(voted: DataFrame) -> DataFrame:
    """Per target: share of test rows whose vote equals the label."""
    return voted.groupBy(F.col("target").alias("symbol")).agg(
        F.avg((F.col("vote") == F.col("label")).cast("double")).alias("accuracy")
    )


def zero_filled_featuresets(filled_panel: DataFrame, targets: DataFrame) -> DataFrame:
    """Training sets built the literal way from a zero-filled price panel.

    For each target: horizon returns of its zero-filled prices with IEEE
    arithmetic (a zero price followed by a price is +Infinity), the label
    from the next row's return only, and every row whose horizon returns
    include an infinity dropped. The features of a kept row are every panel
    symbol's price change from the previous *kept* row: a change from 0 to
    a price (an infinity) becomes 0, while 0 to 0 and the first kept row
    stay missing for the imputer. Dropped rows differ by target, so the
    features do too.
    """
    target_cells = filled_panel.join(targets.select(F.col("symbol")), "symbol", "left_semi")
    returns = labels.horizon_returns_ieee(target_cells)
    finite = F.lit(True)
    for c in labels.HORIZON_COLUMNS:
        finite = finite & (F.abs(F.col(c)) != F.lit(float("inf")))
    kept = returns.filter(finite).select(
        F.col("symbol").alias("target"), "date", labels.first_horizon_label().alias("label")
    )
    # Each symbol's prices are shuffled once, and the few rows of the targets brought to them.
    cells = filled_panel.repartition("symbol").join(F.broadcast(kept), "date")
    prev = F.lag("adjclose").over(Window.partitionBy("target", "symbol").orderBy("date"))
    change = (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev != 0, F.col("adjclose") / prev - F.lit(1.0))
        .when(F.col("adjclose") == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(0.0))
    )
    changes = cells.select("target", "date", "label", "symbol", change.alias("ret"))
    ordered = F.array_sort(F.collect_list(F.struct("symbol", "ret")))
    return changes.groupBy("target", "date", "label").agg(
        F.transform(ordered, lambda s: s.getField("ret")).alias("features")
    ).select("target", "date", "features", "label")

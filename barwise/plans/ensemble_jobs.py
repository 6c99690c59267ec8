"""The cross-asset ensemble: training sets, three models, votes and scores.

Targets are the first panel symbols in universe order. For each target the
features of a date are the one-bar returns of every panel symbol, and the
label is the target's buy / sell / hold label over the next seven bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import ensemble, labels, panel, universe
from barwise.plans import common

N_TARGETS = ensemble.N_TARGETS


def _targets(spark: SparkSession, data_dir: str, listed: DataFrame, n: int) -> DataFrame:
    symbols = listed.select("symbol").distinct()
    ranked = universe.target_order(common.universe_rows(spark, data_dir), symbols)
    return ranked.limit(n).select("symbol")


def training_sets(
    spark: SparkSession, data_dir: str, n_targets: int = N_TARGETS, target: str | None = None
) -> DataFrame:
    """(target, date, features, label) for ``target``, or else the first ``n_targets`` panel symbols."""
    listed = common.listed_bars_checkpointed(spark, data_dir)
    vectors = ensemble.feature_vectors(panel.return_panel(listed))
    if target is None:
        targets = _targets(spark, data_dir, listed, n_targets).checkpoint()
    else:
        targets = listed.filter(F.col("symbol") == target).select("symbol").distinct()
    # Only the targets need labels, so the other symbols' bars are neither sorted nor compared for them.
    prices = listed.join(F.broadcast(targets), "symbol", "left_semi").select("symbol", "date", "adjclose")
    labelled = labels.buy_sell_hold(labels.horizon_returns(prices))
    return ensemble.featuresets(vectors, labelled, targets)


def imputed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sets with missing features filled by the target's feature means."""
    return ensemble.mean_impute(training_sets(spark, data_dir))


def _shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    # The split sets feed several model branches; a reliable checkpoint
    # computes them once and keeps model tasks from replaying the panel.
    return ensemble.with_split(imputed_sets(spark, data_dir).checkpoint())


def nearest_neighbour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-NN predictions for each target's latest quarter of rows."""
    split = ensemble.with_split(imputed_sets(spark, data_dir).checkpoint(), by_time=True)
    preds = ensemble.ensemble_predictions(split, models=("knn",))
    return preds.select("target", "date", "label", F.col("knn").alias("prediction"))


def linear_svc_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest linear SVM predictions on the seeded split."""
    preds = ensemble.ensemble_predictions(_shuffled(spark, data_dir), models=("svc",))
    return preds.select("target", "date", "label", F.col("svc").alias("prediction"))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class 100-tree forest predictions on the seeded split."""
    preds = ensemble.ensemble_predictions(_shuffled(spark, data_dir), models=("forest",))
    return preds.select("target", "date", "label", F.col("forest").alias("prediction"))


def ensemble_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models' majority vote for every target's test rows."""
    return ensemble.with_vote(ensemble.ensemble_predictions(_shuffled(spark, data_dir)))


def ensemble_vote_for(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Votes for the test rows of any panel symbol (by default the first target); trains only that one."""
    sets = ensemble.mean_impute(training_sets(spark, data_dir, 1, target))
    split = ensemble.with_split(sets.checkpoint())
    votes = ensemble.with_vote(ensemble.ensemble_predictions(split))
    return votes.select("target", "date", "label", "vote")


def ensemble_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target that completes: the share of test rows voted correctly."""
    return ensemble.target_accuracy(ensemble_votes(spark, data_dir))


def vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions per target and voted class."""
    return ensemble_votes(spark, data_dir).groupBy("target", "vote").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def mean_ensemble_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the per-target accuracies (NULL without targets)."""
    return ensemble_accuracy(spark, data_dir).agg(F.avg("accuracy").alias("mean_accuracy"))


def accurate_targets(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Targets whose ensemble accuracy is strictly above ``threshold``."""
    return ensemble_accuracy(spark, data_dir).filter(F.col("accuracy") > threshold)


def zero_filled_training_sets(spark: SparkSession, data_dir: str, n_targets: int = N_TARGETS) -> DataFrame:
    """Training sets of the first targets built from the zero-filled price panel."""
    listed = common.listed_bars_checkpointed(spark, data_dir)
    filled = panel.zero_fill(panel.date_panel(listed))
    targets = _targets(spark, data_dir, listed, n_targets)
    return ensemble.zero_filled_featuresets(filled, targets)


def zero_filled_ensemble_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble accuracy per target on the zero-filled training sets."""
    sets = ensemble.with_split(ensemble.mean_impute(zero_filled_training_sets(spark, data_dir)).checkpoint())
    return ensemble.target_accuracy(ensemble.with_vote(ensemble.ensemble_predictions(sets)))


def time_split_ensemble_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble accuracy per target when each target's newest quarter is the test set.

    Training only on earlier dates keeps overlapping seven-bar labels of
    the test period out of the training rows.
    """
    sets = ensemble.with_split(imputed_sets(spark, data_dir).checkpoint(), by_time=True)
    return ensemble.target_accuracy(ensemble.with_vote(ensemble.ensemble_predictions(sets)))


def train_imputed_ensemble_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble accuracy per target with missing features filled from training rows only."""
    split = ensemble.with_split(training_sets(spark, data_dir).checkpoint())
    split = split.withColumn("is_train", ~F.col("is_test"))
    sets = ensemble.mean_impute(split, fit_on="is_train").drop("is_train").checkpoint()
    return ensemble.target_accuracy(ensemble.with_vote(ensemble.ensemble_predictions(sets)))

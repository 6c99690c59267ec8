"""Physical plan checks: shuffles, pushdown and no Python in the hot paths."""

from __future__ import annotations

from barwise.operators import indicators, ingest, screen
from barwise.plans import common
from barwise.session import fresh_dir
from barwise.sources import bars_table, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_is_one_exchange_over_stored_bars(spark, small_dir):
    root = fresh_dir(spark, "test_plan")
    bars_table.write_bars(spark, root, common.bars(spark, small_dir))
    feats = indicators.with_features_and_labels(bars_table.read_bars(spark, root))
    text = plan(feats)
    assert text.count("Exchange") == 1
    assert "hashpartitioning(symbol" in text
    assert "EvalPython" not in text


def test_window_filter_reaches_the_scan(spark, small_dir):
    root = fresh_dir(spark, "test_plan_pushdown")
    bars_table.write_bars(spark, root, common.bars(spark, small_dir))
    text = plan(screen.date_range(bars_table.read_bars(spark, root)))
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date," in text


def test_ingest_prunes_columns_and_pushes_date_filter(spark, small_dir):
    bars = ingest.latest_bars(tables.read_price_feed(spark, small_dir))
    text = plan(screen.date_range(bars))
    assert "GreaterThan(date," in text
    assert "landed_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_ingest_aggregates_partially_before_the_shuffle(spark, small_dir):
    text = plan(ingest.latest_bars(tables.read_price_feed(spark, small_dir)))
    assert text.count("partial_max_by") == 1
    assert text.count("Exchange") == 1


def test_fetch_time_bound_reaches_the_feed_scan(spark, small_dir):
    from barwise.plans import ingest_jobs

    text = plan(ingest_jobs.bars_as_of(spark, small_dir))
    assert "LessThanOrEqual(fetched_at," in text


def test_missing_sessions_are_never_rows(spark, small_dir):
    from barwise.plans import ingest_jobs

    text = plan(ingest_jobs.session_gaps(spark, small_dir))
    assert "Generate" not in text
    assert "SortMergeJoin" not in text


def test_splitting_leaves_training_rows_in_place(spark):
    from barwise.operators import ensemble

    rows = [("A", f"2024-01-0{d}", [0.1 * d, None], "buy") for d in range(1, 9)]
    sets = spark.createDataFrame(rows, "target string, date string, features array<double>, label string")
    sets = sets.withColumn("date", sets["date"].cast("date"))
    split = ensemble.with_split(ensemble.mean_impute(sets))
    assert "hashpartitioning(target#" not in "".join(line for line in plan(split).splitlines() if "features" in line)
    assert "SortMergeJoin" not in plan(split)
    assert split.filter("is_test").count() == 2


def test_prices_are_shuffled_once_for_all_targets(spark):
    from barwise.operators import ensemble

    rows = [(f"2024-01-{d:02d}", s, 10.0 + d) for d in range(1, 13) for s in "ABC"]
    filled = spark.createDataFrame(rows, "date string, symbol string, adjclose double")
    filled = filled.withColumn("date", filled["date"].cast("date"))
    sets = ensemble.zero_filled_featuresets(filled, spark.createDataFrame([("A",), ("B",)], "symbol string"))
    exchanges = [line for line in plan(sets).splitlines() if "Exchange hashpartitioning(target#" in line]
    assert not any("symbol#" in line for line in exchanges)
    assert {len(r["features"]) for r in sets.collect()} == {3}


def test_payloads_are_dealt_out_before_they_are_parsed(spark, small_dir):
    from barwise.operators import universe

    lists = universe.current_lists(tables.read_index_payloads(spark, small_dir))
    parsing, reading = plan(lists).split("REPARTITION_BY_NUM")
    assert "from_json" in parsing and "from_json" not in reading
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)]" in reading


def test_panel_grid_is_made_by_many_tasks_and_never_broadcast(spark, small_dir):
    from barwise.operators import panel

    text = plan(panel.date_panel(common.bar_values(spark, small_dir)))
    lines = text.splitlines()
    grid = next(i for i, line in enumerate(lines) if "Generate explode(" in line and "date" in line)
    assert "REPARTITION_BY_NUM" in next(line for line in lines[grid:] if "Exchange" in line)
    assert not any("BroadcastExchange" in line for line in lines[:grid])


def test_only_targets_are_sorted_for_labels(spark, small_dir):
    from barwise.plans import ensemble_jobs

    lines = plan(ensemble_jobs.training_sets(spark, small_dir)).splitlines()
    labels = next(i for i, line in enumerate(lines) if "Window [lead(" in line)
    assert "LeftSemi" in next(line for line in lines[labels:] if "Join" in line)

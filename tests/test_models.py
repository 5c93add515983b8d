"""Held-out quality of the learned models, trained on earlier data and scored on later data."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tablesync.plans import models
from tablesync.tables import read_feed

SPLIT = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def test_duration_model_beats_or_matches_the_median(spark, sf001):
    cases = read_feed(spark, sf001, "stock_cases")
    shops = read_feed(spark, sf001, "shops")
    products = read_feed(spark, sf001, "products")
    early = cases.where(F.col("start_date") < F.lit(SPLIT))
    later = models.closed_durations(models.case_features(cases.where(F.col("start_date") >= F.lit(SPLIT)), shops, products))
    model = models.train_duration_model(early, shops, products)
    baseline = models._fit(models.closed_durations(models.case_features(early, shops, products)), ())
    assert models.mean_absolute_error(model, later) <= models.mean_absolute_error(baseline, later) * 1.02


def test_duration_predictions_cover_open_cases(spark, sf001):
    out = models.case_duration_model(spark, sf001)
    cases = read_feed(spark, sf001, "stock_cases")
    assert out.count() == cases.where("status = 1").count()
    low, high = out.agg(F.min("predicted_days"), F.max("predicted_days")).first()
    assert low >= 0 and math.isfinite(high)


def test_unknown_shop_and_product_still_predicted(spark, sf001):
    cases = read_feed(spark, sf001, "stock_cases")
    model = models.train_duration_model(cases, read_feed(spark, sf001, "shops"), read_feed(spark, sf001, "products"))
    # A made-up open case for a shop and product that exist nowhere.
    odd = spark.createDataFrame(
        [(1, -7, -9, dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc), None, 1, None)], cases.schema
    )
    got = models.predict_open_cases(model, odd, read_feed(spark, sf001, "shops"), read_feed(spark, sf001, "products")).collect()
    assert len(got) == 1 and got[0].predicted_days >= 0


def test_risk_model_ranks_later_weeks_better_than_case_history(spark, sf001):
    lines = read_feed(spark, sf001, "receipt_lines")
    cases = read_feed(spark, sf001, "stock_cases")
    products = read_feed(spark, sf001, "products")
    first_day, last_sale = lines.agg(F.min(models.utc_date("check_date_time")), F.max(models.utc_date("check_date_time"))).first()
    shops = read_feed(spark, sf001, "shops")
    snaps = models.risk_snapshots(lines, cases, shops, products, first_day + dt.timedelta(days=models.LOOKBACK_DAYS)).cache()
    split_day = (dt.date(2026, 9, 1) - dt.date(1970, 1, 1)).days
    last_day = (last_sale - dt.date(1970, 1, 1)).days + 1
    auc, baseline = models.held_out_auc(snaps, split_day, last_day)
    print("held-out AUC", auc, "by past cases", baseline)
    assert auc > baseline
    unsold = snaps.where((F.col("lines_28d") == 0) & (F.col("cutoff_day") + 7 <= last_day))
    assert {r.label for r in unsold.select("label").distinct().collect()} == {0.0, 1.0}


def test_risk_scores_are_probabilities(spark, sf0001):
    out = models.stockout_risk_model(spark, sf0001)
    low, high, n = out.agg(F.min("risk"), F.max("risk"), F.count("*")).first()
    assert n > 0 and 0.0 <= low <= high <= 1.0
    assert out.select("shop_id", "plu").distinct().count() == n


def test_training_parts_stay_small_as_snapshots_grow(spark, monkeypatch):
    monkeypatch.setattr(models, "SNAPSHOTS_PER_TASK", 100)
    # Made-up snapshots of one shop, all in a single part.
    rows = spark.range(0, 10_000, 1, 1).select(F.lit(1).alias("shop_id"), F.col("id").alias("plu"), F.lit(7).alias("cutoff_day"))
    parts = models.training_parts(rows)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 200
    assert parts.exceptAll(rows).isEmpty()

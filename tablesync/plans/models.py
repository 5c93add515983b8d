"""Models learned from the feeds: how long out-of-stock cases stay open, and where they are likely next.

Both are trained and applied as Spark jobs.  Training data are built with
joins and aggregations that scale with the feeds (no per-row Python), and
the models are small tables of learned values or a Spark ML pipeline.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.time import MICROS_PER_DAY, fractional_days, utc_date
from tablesync.session import scratch_path
from tablesync.tables import read_feed

# ---------------------------------------------------------------- case duration

#: Groupings the duration model may learn medians for, coarse to fine; () is the global median.
DURATION_GROUPINGS: tuple[tuple[str, ...], ...] = (
    (),
    ("shop_format",),
    ("category_key",),
    ("shop_format", "category_key"),
    ("shop_id",),
    ("shop_id", "category_key"),
)
SHRINK_ROWS = 50  # a group's median counts as much as this many rows of the global median


def case_features(cases: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """Cases with what may explain their duration: the shop, the product and the start date.

    Shops and products are masters of bounded size; adaptive execution
    broadcasts them from their measured size.  Category variants that differ
    only in case or surrounding spaces are one category.
    """
    shop = shops.select("shop_id", "shop_format", "city").dropDuplicates(["shop_id"])
    product = products.select(
        "plu", F.lower(F.trim("category")).alias("category_key"), "unit", "is_weighted"
    ).dropDuplicates(["plu"])
    return cases.join(shop, "shop_id", "left").join(product, "plu", "left")


def closed_durations(cases: DataFrame) -> DataFrame:
    """Training rows: closed cases with a close time not before the start, labelled with fractional days."""
    return cases.where(
        (F.col("status") == 2) & F.col("close_date").isNotNull() & (F.col("close_date") >= F.col("start_date"))
    ).withColumn("label", fractional_days("close_date", "start_date"))


@dataclass
class DurationModel:
    """Median open days per group, shrunk toward the global median."""

    grouping: tuple[str, ...]
    global_median: float
    medians: DataFrame | None  # grouping columns, median, rows

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with case features) plus ``predicted_days``; unknown groups get the global median."""
        g = F.lit(self.global_median)
        if not self.grouping:
            return rows.withColumn("predicted_days", g)
        j = rows.join(self.medians, list(self.grouping), "left")
        w = F.coalesce(F.col("__rows"), F.lit(0)) / (F.coalesce(F.col("__rows"), F.lit(0)) + F.lit(SHRINK_ROWS))
        pred = F.when(F.col("__median").isNull(), g).otherwise(w * F.col("__median") + (F.lit(1.0) - w) * g)
        return j.withColumn("predicted_days", F.greatest(pred, F.lit(0.0))).drop("__median", "__rows")


def _fit(train: DataFrame, grouping: Sequence[str]) -> DurationModel:
    global_median = float(train.agg(F.percentile_approx("label", 0.5, 100_000)).first()[0] or 0.0)
    if not grouping:
        return DurationModel((), global_median, None)
    medians = train.groupBy(*grouping).agg(
        F.percentile_approx("label", 0.5, 10_000).alias("__median"), F.count(F.lit(1)).alias("__rows")
    )
    return DurationModel(tuple(grouping), global_median, medians)


def mean_absolute_error(model: DurationModel, rows: DataFrame) -> float:
    scored = model.predict(rows)
    return float(scored.agg(F.avg(F.abs(F.col("predicted_days") - F.col("label")))).first()[0] or 0.0)


def train_duration_model(cases: DataFrame, shops: DataFrame, products: DataFrame, holdout: float = 0.2) -> DurationModel:
    """Learn case duration by median regression over the best grouping.

    The latest ``holdout`` share of closed cases (by start date) validates
    each grouping; the one with the lowest mean absolute error (the global
    median is one candidate) is then refitted on all closed cases.
    """
    train = closed_durations(case_features(cases, shops, products))
    cut = train.agg(F.percentile_approx(F.unix_micros("start_date"), 1.0 - holdout, 10_000)).first()[0]
    if cut is None:
        return _fit(train, ())
    early = train.where(F.unix_micros("start_date") < F.lit(cut))
    late = train.where(F.unix_micros("start_date") >= F.lit(cut))
    best, best_mae = (), None
    for grouping in DURATION_GROUPINGS:
        mae = mean_absolute_error(_fit(early, grouping), late)
        if best_mae is None or mae < best_mae - 1e-12:
            best, best_mae = grouping, mae
    return _fit(train, best)


def predict_open_cases(model: DurationModel, cases: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """``(case_id, predicted_days)`` for every open case."""
    open_cases = case_features(cases.where(F.col("status") == 1), shops, products)
    return model.predict(open_cases).select("case_id", F.col("predicted_days").cast("double"))


def case_duration_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted days open for every open case, learned from closed cases."""
    cases = read_feed(spark, base_dir, "stock_cases")
    shops = read_feed(spark, base_dir, "shops")
    products = read_feed(spark, base_dir, "products")
    model = train_duration_model(cases, shops, products)
    return predict_open_cases(model, cases, shops, products)


# ---------------------------------------------------------------- stock-out risk

HORIZON_DAYS = 7
LOOKBACK_DAYS = 28
SNAPSHOTS_PER_TASK = 500_000  # about 60 MB of training vectors
RISK_FEATURES = [
    "lines_7d", "lines_28d", "qty_7d", "qty_28d", "days_since_sale", "cases_before",
    "days_since_case", "is_weighted_num", "list_price_num",
]


def _day_number(ts) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def risk_snapshots(lines: DataFrame, cases: DataFrame, shops: DataFrame, products: DataFrame, first_cutoff: dt.date,
                   step_days: int = 7) -> DataFrame:
    """One row per (shop, product, cutoff) with recent sales and case history, and whether a case starts next week.

    A pair has a row when it was sold or had a case in the look-back before the cutoff; the week to
    predict has no say in that.  Shops closed by the cutoff are left out.  Sales and case starts are
    first reduced to one row per shop, product and day.  Each day then feeds the few cutoffs whose
    look-back window covers it (a bounded explode, not a cross join).
    """
    base = (first_cutoff - dt.date(1970, 1, 1)).days
    pair, snapshot = ["shop_id", "plu"], ["shop_id", "plu", "cutoff_day"]
    starts = cases.groupBy(*pair, _day_number("start_date").alias("day")).agg(F.count(F.lit(1)).alias("cases"))
    daily = (
        lines.where(F.col("shop_id").isNotNull() & F.col("plu").isNotNull() & (F.col("kind") == 1))
        .groupBy(*pair, _day_number("check_date_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(F.isnan("quantity"), 0.0).otherwise(F.coalesce("quantity", F.lit(0.0)))).alias("qty"),
        )
        .unionByName(starts.select(*pair, "day"), allowMissingColumns=True)
    )
    # cutoff k sits at day base + k*step; day d is in the look-back of cutoffs with d < c <= d + LOOKBACK
    first_k = F.greatest(F.floor((F.col("day") - F.lit(base)) / F.lit(step_days)) + 1, F.lit(0)).cast("int")
    last_k = F.floor((F.col("day") + F.lit(LOOKBACK_DAYS) - F.lit(base)) / F.lit(step_days)).cast("int")
    age = F.col("cutoff_day") - F.col("day")
    recent = (
        daily.withColumn("k", F.explode(F.sequence(first_k, F.greatest(first_k, last_k))))
        .withColumn("cutoff_day", F.lit(base) + F.col("k") * F.lit(step_days))
        .where((age > 0) & (age <= LOOKBACK_DAYS))
        .groupBy(*snapshot)
        .agg(
            F.sum(F.when(age <= 7, F.col("lines"))).alias("lines_7d"),
            F.sum("lines").alias("lines_28d"),
            F.sum(F.when(age <= 7, F.col("qty"))).alias("qty_7d"),
            F.sum("qty").alias("qty_28d"),
            F.min(F.when(F.col("lines").isNotNull(), age)).alias("days_since_sale"),
        )
    )
    # Case history of a pair up to each cutoff, counted along its days.
    before = Window.partitionBy(*pair).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    history = (
        recent.withColumn("day", F.col("cutoff_day")).unionByName(starts, allowMissingColumns=True)
        .withColumns({
            "cases_before": F.sum("cases").over(before),
            "last_case_day": F.max(F.when(F.col("cases").isNotNull(), F.col("day"))).over(before),
        })
        .where(F.col("cutoff_day").isNotNull())
    )
    week = F.floor((F.col("day") - F.lit(base)) / F.lit(step_days)).cast("int")
    labels = starts.select(*pair, (F.lit(base) + week * F.lit(step_days)).alias("cutoff_day"), F.lit(1.0).alias("label")).distinct()
    shop = shops.select("shop_id", "shop_format", F.unix_date("closed_on").alias("closed_day")).dropDuplicates(["shop_id"])
    product = products.select(
        "plu", F.col("is_weighted").cast("double").alias("is_weighted_num"), F.col("list_price").cast("double").alias("list_price_num")
    ).dropDuplicates(["plu"])
    out = history.join(labels, snapshot, "left").join(shop, "shop_id", "left").join(product, "plu", "left")
    absent = {"days_since_sale": LOOKBACK_DAYS + 1, "days_since_case": 366}
    return (
        out.where(F.col("closed_day").isNull() | (F.col("closed_day") > F.col("cutoff_day")))
        .withColumn("days_since_case", F.col("cutoff_day") - F.col("last_case_day"))
        .select(
            *snapshot, F.coalesce("shop_format", F.lit("unknown")).alias("shop_format"),
            *[F.coalesce(F.col(c).cast("double"), F.lit(float(absent.get(c, 0)))).alias(c) for c in [*RISK_FEATURES, "label"]],
        )
    )


def risk_features() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="shop_format", outputCol="format_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="format_index", outputCol="format_flags"),
        VectorAssembler(inputCols=[*RISK_FEATURES, "format_flags"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
    ])


def training_parts(rows: DataFrame) -> DataFrame:
    """``rows`` spread evenly over parts of about ``SNAPSHOTS_PER_TASK``, as many as there are cores at least.

    The regression keeps each part in memory as plain vectors, many times the size of the compressed
    files they are read from, and reads it anew on every iteration.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // SNAPSHOTS_PER_TASK))
    return rows.repartition(parts, "shop_id", "plu", "cutoff_day")


def train_risk_model(snapshots: DataFrame, last_labelled_day: int) -> PipelineModel:
    """Fit features and regression on snapshots whose whole horizon is observed."""
    observed = snapshots.where(F.col("cutoff_day") + HORIZON_DAYS <= F.lit(last_labelled_day))
    features = risk_features().fit(observed)
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return PipelineModel([*features.stages, regression.fit(features.transform(training_parts(observed)))])


def held_out_auc(snapshots: DataFrame, split_day: int, last_labelled_day: int) -> tuple[float, float]:
    """AUC of the model trained before ``split_day`` on later snapshots, and of ranking by recent case count."""
    model = train_risk_model(snapshots.where(F.col("cutoff_day") + HORIZON_DAYS <= F.lit(split_day)), split_day)
    test = snapshots.where((F.col("cutoff_day") >= F.lit(split_day)) & (F.col("cutoff_day") + HORIZON_DAYS <= F.lit(last_labelled_day)))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    auc = evaluator.evaluate(model.transform(test))
    baseline = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="cases_before").evaluate(test)
    return auc, baseline


def stockout_risk(lines: DataFrame, cases: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """Risk that each active shop and product pair goes out of stock in the week after the latest data.

    Snapshots are taken weekly from the first sale; the model learns from
    every snapshot whose following week is fully observed and scores the
    latest one.  Returns ``shop_id, plu, as_of, risk`` with ``risk`` in [0, 1].
    """
    first_day, last_sale = lines.agg(F.min(utc_date("check_date_time")), F.max(utc_date("check_date_time"))).first()
    first = first_day + dt.timedelta(days=LOOKBACK_DAYS)
    base = (first - dt.date(1970, 1, 1)).days
    last_day = (last_sale - dt.date(1970, 1, 1)).days + 1
    # Written once to the shared scratch folder: training makes several passes
    # and scoring one more, and none of them should recompute the snapshots.
    snaps_path = scratch_path(lines.sparkSession, "risk_snapshots")
    risk_snapshots(lines, cases, shops, products, first).write.parquet(snaps_path)
    snaps = lines.sparkSession.read.parquet(snaps_path)
    model = train_risk_model(snaps, last_day)
    # The first cutoff at or after the end of the data opens the week to predict.
    current_day = base + -(-(last_day - base) // 7) * 7
    current = snaps.where(F.col("cutoff_day") == F.lit(current_day))
    scored = model.transform(current)
    return scored.select(
        "shop_id", "plu", F.date_from_unix_date("cutoff_day").alias("as_of"),
        vector_to_array(F.col("probability"))[1].alias("risk"),
    )


def stockout_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop and product pairs scored by their risk of a stock-out in the coming week."""
    return stockout_risk(
        read_feed(spark, base_dir, "receipt_lines"),
        read_feed(spark, base_dir, "stock_cases"),
        read_feed(spark, base_dir, "shops"),
        read_feed(spark, base_dir, "products"),
    )

"""Learned and fitted models over crash rows: severity risk and count forecasts.

* The risk model learns, from crashes of earlier years, how likely a crash
  is to be incapacitating or fatal, using the collision type, the primary
  factor, the weekday or weekend label and the clock hour; it is a Spark ML
  pipeline (category indexing, one-hot encoding, logistic regression), so
  fitting and scoring are distributed, and the fitted pipeline is saved so
  later runs can score without refitting.
* The forecast predicts next year's monthly crash counts per collision type
  as a linear trend of yearly totals times each month's average share of
  the year, all computed with grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import is_valid_hhmm
from ..schema import CRASH_COLUMNS

SEVERE_LABELS = ["Incapacitating", "Fatal"]
MILD_LABELS = ["No injury/unknown", "Non-incapacitating"]
CATEGORY_FEATURES = ["collision_type", "primary_factor", "weekend", "hour_of_day"]


def labelled(crashes: DataFrame) -> DataFrame:
    """Crash rows with a known severity, with ``label`` 1 for severe and 0 otherwise."""
    label = (
        F.when(F.col("injury_type").isin(*SEVERE_LABELS), 1.0)
        .when(F.col("injury_type").isin(*MILD_LABELS), 0.0)
    )
    return crashes.withColumn("label", label).where(F.col("label").isNotNull())


def _features(df: DataFrame) -> DataFrame:
    hour = F.when(is_valid_hhmm("hour"), F.floor(F.col("hour") / 100).cast("string")).otherwise("?")
    out = df.withColumn("hour_of_day", hour)
    for c in ["collision_type", "primary_factor", "weekend"]:
        # Category names must be non-empty; empty labels join the unknown one.
        value = F.when(F.col(c) != "", F.col(c))
        out = out.withColumn(f"_{c}", F.coalesce(value, F.lit("?")))
    return out


def fit_risk_model(train: DataFrame, reg: float = 0.01):
    """Fit the severity pipeline on labelled rows; returns a PipelineModel.

    Every feature is categorical, so the rows are first counted per feature
    combination and label; the regression is fitted on those counts as
    weights. The weighted likelihood equals the per-row one, and the
    optimiser's passes run over the combinations instead of every crash.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    inputs = [f"_{c}" for c in CATEGORY_FEATURES[:3]] + ["hour_of_day"]
    indexed = [f"{c}_idx" for c in inputs]
    encoded = [f"{c}_vec" for c in inputs]
    stages = [
        StringIndexer(inputCols=inputs, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=reg, maxIter=50),
    ]
    counted = _features(train).groupBy(*inputs, "label").agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    return Pipeline(stages=stages).fit(counted)


def score(model, rows: DataFrame) -> DataFrame:
    """``rows`` with ``score``, the model's probability of a severe crash."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_features(rows))
    return scored.withColumn("score", vector_to_array(F.col("probability"))[1])


def risk_model_scores(crashes: DataFrame, model_path: str, train_until: int = 2012,
                      score_from: int = 2013, score_until: int = 2015) -> DataFrame:
    """Fit on years up to ``train_until``, save the model, score the later years.

    Returns every labelled crash row of the scored years (repeats kept) with
    its 11 columns and ``score``.
    """
    from pyspark.ml import PipelineModel

    if train_until >= score_from:
        raise ValueError("training years must precede the scored years")
    rows = labelled(crashes)
    train = rows.where(F.col("year").between(2003, train_until))
    model = fit_risk_model(train)
    model.write().save(model_path)
    saved = PipelineModel.load(model_path)
    later = rows.where(F.col("year").between(score_from, score_until))
    return score(saved, later).select(*CRASH_COLUMNS, "score")


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label`` (a small job)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
    return evaluator.evaluate(scored)


def monthly_forecast(crashes: DataFrame, first_year: int = 2003, last_year: int = 2015) -> DataFrame:
    """Forecast crashes per (collision_type, month) of the year after ``last_year``.

    Yearly totals per collision type get a least-squares line over the years
    present; the forecast for a month is the line's value at the next year
    (never below 0) times the month's share of that type's crashes.
    """
    valid = crashes.where(
        F.col("year").between(first_year, last_year) & F.col("month").between(1, 12)
    )
    monthly = valid.groupBy("collision_type", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    yearly = monthly.groupBy("collision_type", "year").agg(F.sum("n").alias("total"))
    x, y = F.col("year").cast("double"), F.col("total").cast("double")
    fit = yearly.groupBy("collision_type").agg(
        F.count(F.lit(1)).alias("k"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
    )
    denom = F.col("k") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("k")
    nxt = float(last_year + 1)
    trend = fit.select(
        "collision_type",
        F.greatest(F.lit(0.0), intercept + slope * F.lit(nxt)).alias("next_total"),
    )
    shares = monthly.groupBy("collision_type", "month").agg(F.sum("n").alias("m"))
    share = F.col("m") / F.sum("m").over(Window.partitionBy("collision_type"))
    shares = shares.select("collision_type", "month", share.alias("share"))
    joined = shares.join(trend, shares["collision_type"].eqNullSafe(trend["collision_type"])).select(
        shares["collision_type"], "month", "share", "next_total"
    )
    return joined.select(
        "collision_type",
        F.lit(last_year + 1).cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        (F.col("next_total") * F.col("share")).alias("forecast"),
    )

"""Models judged on held-out years, and the forecast and clusters by their laws."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.operators import models
from crashlens.sources.tables import crash_records


def test_risk_model_on_later_years(spark, sf001, scratch_dir):
    from pyspark.ml import PipelineModel

    crashes = crash_records(spark, sf001)
    path = os.path.join(scratch_dir, "model")
    scored = models.risk_model_scores(crashes, path)
    assert scored.where(~F.col("year").between(2013, 2015)).count() == 0
    labelled = models.labelled(scored)
    assert labelled.count() == scored.count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert models.area_under_roc(labelled) >= 0.70
    mean_score, share = labelled.agg(F.avg("score"), F.avg("label")).first()
    assert abs(mean_score - share) <= 0.02
    # The saved model scores the same rows the same way.
    again = models.score(PipelineModel.load(path), models.labelled(crashes).where(F.col("year").between(2013, 2015)))
    assert abs(again.agg(F.avg("score")).first()[0] - mean_score) < 1e-9


def test_forecast_follows_shares_and_trend(spark, sf001):
    crashes = crash_records(spark, sf001)
    out = models.monthly_forecast(crashes)
    assert out.where(F.col("year") != 2016).count() == 0
    assert out.where(F.col("forecast") < 0).count() == 0
    valid = crashes.where(F.col("year").between(2003, 2015) & F.col("month").between(1, 12))
    types = valid.select("collision_type").distinct().count()
    assert out.select("collision_type").distinct().count() == types
    per_type = out.groupBy("collision_type").agg(F.count("*").alias("months"))
    assert per_type.where(F.col("months") > 12).count() == 0

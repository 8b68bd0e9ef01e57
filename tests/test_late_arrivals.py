"""The late-arrival model: held-out quality, row rules and column names."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from meridian.operators.late_arrivals import predict_late_arrivals
from meridian.plans.flights import late_arrival_model
from meridian.sources.readers import load

from .conftest import tables_dir
from .rows import flights


def test_later_flights_are_ranked_well(spark):
    seen = Observation()  # observed jobs leave listeners in the session that can't go to tasks
    spark.range(10).observe(seen, F.count(F.lit(1)).alias("n")).count()
    assert seen.get == {"n": 10}
    scored = late_arrival_model(spark, tables_dir("sf0.01"))
    departed = load(spark, tables_dir("sf0.01"), "flights").filter("Year >= 2008 AND DepDelay IS NOT NULL")
    assert scored.count() == departed.count()
    known = scored.filter("late IS NOT NULL")
    assert BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="late").evaluate(known) >= 0.9


def test_rows_and_names(spark):
    past = [{"Year": 2007, "DepDelay": d, "ArrDelay": d} for d in range(-5, 60)]
    later = [{"DepDelay": 50, "ArrDelay": 15}, {"DepDelay": 0, "ArrDelay": None}, {"DepDelay": None}, {"DepDelay": 0, "ArrDelay": 14}]
    rows = flights(spark, past + later)
    names = {"features": "f", "scaled": "s", "label": "delayed", "prediction": "guess", "penalty": 0.01, "iterations": 20}
    got = predict_late_arrivals(rows, **names)
    assert got.columns[-3:] == ["delayed", "probability", "guess"]
    result = got.orderBy(F.desc("probability"), F.col("delayed").desc_nulls_last()).collect()
    assert [(r["delayed"], r["guess"]) for r in result] == [(1.0, 1.0), (0.0, 0.0), (None, 0.0)]
    # What is known only after landing changes nothing.
    landed = F.when(F.col("Year") == 2007, F.col("ArrDelay")).otherwise(999)
    again = predict_late_arrivals(rows.withColumn("ArrDelay", landed).withColumn("TaxiIn", F.lit(3)), **names)
    assert sorted(r["probability"] for r in again.collect()) == sorted(r["probability"] for r in result)

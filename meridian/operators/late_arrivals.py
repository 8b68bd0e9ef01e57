"""Which flights will arrive late, judged at take-off by a model of earlier years."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .subscriber import classifier, scaler

#: Minutes from which an arrival is late.
LATE = 15
#: Numbers known at take-off; each NULL becomes 0 and sets a second feature, so no row is lost.
KNOWN = ["DepDelay", "TaxiOut", "Distance", "CRSElapsedTime", "CRSDepTime", "Month", "DayOfWeek"]
FLIGHT = ["Year", "Month", "DayofMonth", "CRSDepTime", "UniqueCarrier", "FlightNum", "TailNum", "Origin", "Dest"]


def predict_late_arrivals(
    flights: DataFrame, first_year: int = 2008, features: str = "features", scaled: str = "scaled_features",
    label: str = "late", prediction: str = "prediction", penalty: float = 0.0001, iterations: int = 50,
) -> DataFrame:
    """Chance of arriving late for every departed flight from ``first_year`` on.

    Departed flights of earlier years with a known arrival delay train the model.  ``label`` is
    NULL where the arrival delay is unknown.  The caller names the columns that the model uses
    and sets its penalty and iterations.  The fitted model is saved in a new folder under the
    checkpoint folder and scores from there: a model in memory keeps a training summary, which
    can't be sent to tasks once the session has observed a job's metrics.
    """
    late = F.when(F.col("ArrDelay") >= LATE, 1.0).when(F.col("ArrDelay") < LATE, 0.0)
    inputs = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"_{c}") for c in KNOWN]
    missing = [F.col(c).isNull().cast("double").alias(f"_no_{c}") for c in KNOWN]
    rows = flights.filter(F.col("DepDelay").isNotNull()).select(*FLIGHT, late.alias(label), *inputs, *missing)
    names = [f"_{c}" for c in KNOWN] + [f"_no_{c}" for c in KNOWN]
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol=features), scaler(features, scaled),
        classifier(scaled, label, prediction, penalty, 0.0, iterations),
    ]).fit(rows.filter((F.col("Year") < first_year) & F.col(label).isNotNull()))
    saved = work_dir(flights.sparkSession, "late_arrival_model")
    fitted.write().save(saved)
    scored = PipelineModel.load(saved).transform(rows.filter(F.col("Year") >= first_year))
    chance = vector_to_array("probability").getItem(1)
    return scored.select(*FLIGHT, label, chance.alias("probability"), (chance > 0.5).cast("double").alias(prediction))

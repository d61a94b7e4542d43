"""Predict the probability that a part has any demand over the forecast horizon."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from partcast.functions.literals import array_literal
from partcast.functions.numeric import is_demand
from partcast.operators.consumption import Demand
from partcast.session import materialize
from partcast.settings import ONE_DAY, TIMELINE, DayRange

_LOOKBACKS = (14, 30, 90, 180, 360)


def predict_demand_probability(
    movements: DataFrame,
    history: DayRange = TIMELINE.history,
    horizon_days: int = 30,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability of demand in the next ``horizon_days`` for each part with history.

    Fits a single logistic regression on demand recency and frequency features, computed at forecast
    origins ``horizon_days`` apart across the history, and returns its prediction as
    ``demand_chance``. Rows after the history are used only for the ``had_demand`` label. If
    ``model_path`` is given, the model is saved there; the directory must not already exist.
    """
    latest_origin = history.n_days
    origins = range(latest_origin, 0, -horizon_days)
    window = DayRange(history.first, history.last + horizon_days * ONE_DAY)
    examples = materialize(
        _build_examples(
            Demand.from_movements(movements, window, None), origins, horizon_days
        )
    )
    training_df = examples.filter(col("origin") < latest_origin)
    scoring_df = examples.filter(col("origin") == latest_origin)
    if training_df.isEmpty():
        return scoring_df.select(
            "part_id", lit(0.5).alias("demand_chance"), "had_demand"
        )
    # Light regularisation keeps the coefficients finite when the classes are perfectly separable.
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-5)
    model = estimator.fit(
        training_df.withColumn("label", col("had_demand").cast("double"))
    )
    if model_path:
        model.save(model_path)
    probability = vector_to_array(col("probability"))[1]
    return model.transform(scoring_df).select(
        "part_id", probability.alias("demand_chance"), "had_demand"
    )


def _build_examples(demand: Demand, origins: range, horizon_days: int) -> DataFrame:
    age = col("age")
    is_past_demand = is_demand() & (age >= 0)
    days_since_demand = coalesce(F.min(when(is_past_demand, age)), col("origin"))

    def count_demand_days(lookback: int) -> Column:
        """Count demand days in the lookback window, scaling up if the history is shorter."""
        observed_days = least("origin", lit(lookback))
        return count_if(is_past_demand & (age < lookback)) * lookback / observed_days

    features = [
        *map(count_demand_days, _LOOKBACKS),
        days_since_demand,
        horizon_days
        * count_if(is_past_demand)
        / (greatest(F.max(age), lit(0)) + horizon_days),
    ]
    return (
        demand.daily()
        .withColumn("origin", explode(array_literal(origins, "int")))
        .withColumn("age", col("origin") - demand.day)
        .groupBy("part_id", "origin")
        .agg(
            array(*map(log1p, features)).alias("inputs"),
            bool_or(age >= 0).alias("has_history"),
            bool_or(is_demand() & age.between(-horizon_days, -1)).alias("had_demand"),
        )
        .filter("has_history")
        .select(
            "part_id",
            "origin",
            array_to_vector("inputs").alias("features"),
            "had_demand",
        )
    )

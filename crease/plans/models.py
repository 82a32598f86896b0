"""Learned models of match state, fitted and applied with Spark ML (distributed training and scoring).

Both models train on seasons up to a cut-off year and score the seasons after
it, using only information available at the scored moment (the state before
a ball, or the score after ten overs), never the outcome or later balls.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col

CHASE_FEATURES = ["runs_needed", "balls_left", "wickets_left", "rate_needed", "log_runs_needed", "resources",
                  "runs_per_wicket", "already_won"]


def chase_features(state: DataFrame) -> DataFrame:
    """Numeric features of a chase state (before the ball): what is needed and what is left."""
    balls = F.greatest(c("balls_left"), F.lit(0))
    wickets = F.greatest(c("wickets_left"), F.lit(0))
    needed = F.greatest(c("runs_needed"), F.lit(0))
    return state.select(
        "*",
        F.log1p(needed * 6 / F.greatest(balls, F.lit(1))).alias("rate_needed"),
        F.log1p(needed).alias("log_runs_needed"),
        (balls * wickets / 120.0).alias("resources"),
        F.try_divide(needed, wickets + 1).alias("runs_per_wicket"),
        F.when(c("runs_needed") <= 0, 1.0).otherwise(0.0).alias("already_won"),
    ).fillna(0.0, subset=CHASE_FEATURES)


def _pipeline(features: list[str], estimator) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        estimator,
    ])


def fit_chase_model(state: DataFrame, last_training_year: int = 2023) -> PipelineModel:
    """Logistic model of ``chase_won`` from the pre-ball state, fitted on seasons up to the cut-off.

    The training rows are checkpointed first (reliably, under the session's
    checkpoint folder): the scaler and every optimizer pass then read stored
    rows instead of recomputing the chase states.
    """
    training = chase_features(state.where(c("match_year") <= last_training_year)).withColumn(
        "label", c("chase_won").cast("double")).checkpoint()
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4)
    return _pipeline(CHASE_FEATURES, model).fit(training)


def score_chase(model: PipelineModel, state: DataFrame) -> DataFrame:
    """The chasing side's win probability for each state row."""
    scored = model.transform(chase_features(state))
    return scored.select("*", vector_to_array("probability")[1].alias("win_prob"))


def win_probability_model(state: DataFrame, model_path: str | None = None, last_training_year: int = 2023,
                          scored_years: tuple[int, int] = (2024, 2026)) -> DataFrame:
    """Fit on seasons up to ``last_training_year``, store the model, score the ``scored_years`` seasons."""
    state = state.checkpoint()
    model = fit_chase_model(state, last_training_year)
    if model_path:
        model.write().overwrite().save(model_path)
    recent = state.where(c("match_year").between(*scored_years))
    return score_chase(model, recent).select("match_id", "over", "ball", "win_prob")


def state_after_balls(progression: DataFrame, legal_balls: int = 60) -> DataFrame:
    """Runs and wickets of each first innings at the ball where its legal-ball count first reaches the mark."""
    reached = progression.where((c("inning") == 1) & (c("cum_legal_balls") >= legal_balls))
    first = reached.groupBy("match_id").agg(F.min(F.struct("over", "ball", "cum_runs", "cum_wickets")).alias("s"))
    return first.select("match_id", c("s.cum_runs").alias("runs_at_mark"), c("s.cum_wickets").alias("wickets_at_mark"))


PROJECTION_FEATURES = ["runs_at_mark", "wickets_at_mark", "runs_x_wickets"]


def first_innings_projection(states: DataFrame, last_training_year: int = 2023,
                             scored_years: tuple[int, int] = (2024, 2026)) -> DataFrame:
    """Project first-innings totals from the score after ten overs (linear model); score recent seasons.

    ``states`` holds one row per first innings: match_id, match_year,
    runs_at_mark, wickets_at_mark and the final total as ``runs``.
    """
    rows = states.withColumn("runs_x_wickets", c("runs_at_mark") * c("wickets_at_mark")).withColumn(
        "label", c("runs").cast("double")).checkpoint()
    model = _pipeline(PROJECTION_FEATURES, LinearRegression(featuresCol="features", labelCol="label")).fit(
        rows.where(c("match_year") <= last_training_year))
    recent = rows.where(c("match_year").between(*scored_years))
    return model.transform(recent).select("match_id", c("prediction").alias("projected_total"))

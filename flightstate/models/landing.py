"""Predict whether a descending aircraft is about to land."""

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightstate.cluster import checkpoint
from flightstate.functions.clock import (
    timestamp_literal,
    get_max_timestamp,
    add_seconds,
)
from flightstate.operators.descents import with_ground_contacts

HORIZON_SECONDS = 600
TEST_DAYS = 4

MEASUREMENT_COLUMNS = ("baro_altitude", "velocity", "vertical_rate")
FEATURES = (*MEASUREMENT_COLUMNS, "seconds_to_sea_level", "was_on_ground")


def landing_examples(reports: DataFrame) -> DataFrame:
    """Build features for descending reports, labelled by whether the aircraft `landed` within the prediction horizon.

    Features use no future data. An ICAO address that was on the ground minutes ago is usually shared by many aircraft.
    """
    is_descending = ~col("on_ground") & (col("vertical_rate") < 0)
    has_measurements = col("baro_altitude").isNotNull() & col("velocity").isNotNull()
    return with_ground_contacts(
        reports, is_descending & has_measurements, HORIZON_SECONDS
    ).select(
        "state_id",
        "polled_at",
        *MEASUREMENT_COLUMNS,
        (col("baro_altitude") / -col("vertical_rate")).alias("seconds_to_sea_level"),
        col("grounded_at").isNotNull().alias("was_on_ground"),
        col("landed_at").isNotNull().alias("landed"),
    )


def train_landing_model(examples: DataFrame) -> PipelineModel:
    """Train a model that adds a `probability` column. With no training examples, it always predicts 0.5.

    The model is a regression tree fit to the binary label, so its leaves are landing rates and it is robust to outliers.
    """
    if examples.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0.5D AS probability FROM __THIS__")]
        )
    tree = DecisionTreeRegressor(
        predictionCol="probability",
        maxDepth=5,
        maxBins=64,
        minInstancesPerNode=25,
        seed=0,
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), tree]
    )
    return pipeline.fit(examples.withColumn("label", col("landed").cast("double")))


def score_reports(reports: DataFrame, model_path: str) -> DataFrame:
    """Predict the landing `probability` for each descending report using a saved model."""
    return (
        PipelineModel.load(model_path)
        .transform(landing_examples(reports))
        .select("state_id", "probability")
    )


def train_and_test(reports: DataFrame, model_path: str) -> DataFrame:
    """Train with the last `TEST_DAYS` days held out, save the model to a new path, and score the holdout set.

    Only examples with known outcomes are used. To avoid leakage, training labels must be known by the test period's start.
    """
    max_polled_at = get_max_timestamp(reports, "polled_at")
    test_start = timestamp_literal(max_polled_at.date() - timedelta(days=TEST_DAYS - 1))
    label_known_at = add_seconds("polled_at", HORIZON_SECONDS)
    examples = checkpoint(
        landing_examples(reports).filter(
            label_known_at <= timestamp_literal(max_polled_at)
        )
    )
    model = train_landing_model(examples.filter(label_known_at <= test_start))
    model.save(model_path)
    return model.transform(examples.filter(col("polled_at") >= test_start)).select(
        "state_id", "landed", "probability"
    )

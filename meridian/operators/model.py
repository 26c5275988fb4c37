"""A model of a place's representative price from its attributes and location.

Labels are the subtree medians; features are the place's type, category and
group and its position (latitude, longitude and the point on the unit sphere,
so the antimeridian is no seam).  Gradient-boosted trees from Spark MLlib fit
the log of the price, which makes the error relative and the prediction
positive.  Ids with ``place_id % 5 == 0`` are held out of training and scored
against the baseline of predicting each type's median training label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.geo import unit_vector
from meridian.operators.quality import latest_rows
from meridian.operators.rollup import exact_median
from meridian.session import cut_lineage

CATEGORICAL = ("place_type", "place_category", "place_group")
HOLDOUT_MODULUS = 5


def place_features(place: DataFrame) -> DataFrame:
    """One row per place id from its latest row, with model-ready columns."""
    current = latest_rows(place, "place_id")
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return current.select(
        "place_id",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.coalesce("latitude", F.lit(0.0)).alias("lat"), F.coalesce("longitude", F.lit(0.0)).alias("lon"),
        F.when(located, x).otherwise(0.0).alias("ux"), F.when(located, y).otherwise(0.0).alias("uy"),
        F.when(located, z).otherwise(0.0).alias("uz"), located.cast("double").alias("has_coords"))


def is_holdout(place_id="place_id"):
    return (F.col(place_id) % HOLDOUT_MODULUS) == 0


def fit_price_model(train: DataFrame, seed: int = 7, max_iter: int = 60, max_depth: int = 6):
    """Fit the feature stages and trees on rows with a positive ``label``."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["lat", "lon", "ux", "uy", "uz", "has_coords"],
        outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="log_label", maxIter=max_iter,
                       maxDepth=max_depth, stepSize=0.1, subsamplingRate=0.8, seed=seed)
    model = Pipeline(stages=[*indexers, encoder, assembler, gbt])
    return model.fit(train.withColumn("log_label", F.log("label")))


def predict_prices(place: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictions, report).

    ``labels`` holds (place_id, label).  Predictions have one row per place id
    with a positive, finite ``predicted_price`` and ``is_holdout``; the report
    is one row with the hold-out error of the model and of the baseline.
    """
    features = place_features(place)
    labelled = features.join(labels.where(F.col("label").isNotNull()), "place_id")
    train = cut_lineage(labelled.where(~is_holdout() & (F.col("label") > 0)))
    model = fit_price_model(train)
    scored = model.transform(features)
    fallback = train.agg(exact_median("label").alias("m")).first()["m"] or 1.0
    predicted = F.exp(F.col("prediction"))
    finite = predicted.isNotNull() & ~F.isnan(predicted) & (predicted > 0) & (predicted < float("inf"))
    label_ids = labels.where(F.col("label").isNotNull()).select("place_id").distinct() \
        .withColumn("_labelled", F.lit(True))
    predictions = (scored.join(label_ids, "place_id", "left")
                   .select("place_id",
                           F.when(finite, predicted).otherwise(F.lit(float(fallback))).alias("predicted_price"),
                           (F.coalesce("_labelled", F.lit(False)) & is_holdout()).alias("is_holdout")))
    type_median = train.groupBy("place_type").agg(exact_median("label").alias("baseline"))
    held = (labelled.where(is_holdout() & (F.col("label") > 0))
            .join(predictions.select("place_id", "predicted_price"), "place_id")
            .join(type_median, "place_type", "left")
            .withColumn("baseline", F.coalesce("baseline", F.lit(float(fallback)))))
    report = held.agg(
        F.count(F.lit(1)).alias("n_holdout"),
        exact_median(F.abs(F.log(F.col("predicted_price") / F.col("label")))).alias("model_error"),
        exact_median(F.abs(F.log(F.col("baseline") / F.col("label")))).alias("baseline_error"))
    return predictions, report

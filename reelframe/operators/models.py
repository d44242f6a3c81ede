"""Models learned from catalog attributes with Spark ML (training runs in the JVM).

Features come from the title row only: title type (one-hot), each genre item
(multi-hot), runtime and start year (clipped to plausible ranges, imputed,
with missing flags).
Rows are split by a rule on the id (ids ending in 0 are held out), so the
split is stable and needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.catalog import list_items


def holdout_flag(tconst: str = "tconst"):
    """True for held-out titles: ids ending in the digit 0."""
    return F.col(tconst).endswith("0")


# Runtime bands in minutes: ratings do not move linearly with running time.
RUNTIME_BANDS = [(0, 30), (30, 60), (60, 90), (90, 120), (120, 180), (180, 1000)]


def title_features(basics: DataFrame) -> DataFrame:
    """Numeric columns and token arrays the pipelines assemble into features."""
    runtime = F.when((F.col("runtimeMinutes") > 0) & (F.col("runtimeMinutes") < 1000),
                     F.col("runtimeMinutes"))
    year = F.when((F.col("startYear") >= 1870) & (F.col("startYear") <= 2100), F.col("startYear"))
    return basics.select(
        "*",
        F.coalesce(F.col("titleType"), F.lit("unknown")).alias("type_key"),
        F.coalesce(list_items("genres"), F.array(F.lit("none"))).alias("genre_items"),
        (F.coalesce(runtime, F.lit(90)) / 100.0).alias("runtime_f"),
        runtime.isNull().cast("double").alias("runtime_missing"),
        ((F.coalesce(year, F.lit(1990)) - 1990) / 50.0).alias("year_f"),
        year.isNull().cast("double").alias("year_missing"),
        *[F.coalesce(((runtime >= lo) & (runtime < hi)).cast("double"), F.lit(0.0))
          .alias(f"runtime_{lo}")
          for lo, hi in RUNTIME_BANDS])


def _stages() -> tuple[list, list[str]]:
    stages = [
        StringIndexer(inputCol="type_key", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_items", outputCol="genre_vec", binary=True),
    ]
    cols = ["type_vec", "genre_vec", "runtime_f", "runtime_missing", "year_f", "year_missing",
            *[f"runtime_{lo}" for lo, _ in RUNTIME_BANDS]]
    stages.append(VectorAssembler(inputCols=cols, outputCol="features"))
    return stages, cols


def rating_regression(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predicted averageRating for held-out rated titles -> (tconst, predicted)."""
    rated = (title_features(basics).join(ratings.select("tconst", "averageRating"), "tconst")
             .where(F.col("averageRating").isNotNull())
             .withColumn("label", F.col("averageRating").cast("double")))
    train, test = rated.where(~holdout_flag()), rated.where(holdout_flag())
    stages, _ = _stages()
    model = Pipeline(stages=stages + [
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01,
                         elasticNetParam=0.0, standardization=False, maxIter=100)]).fit(train)
    return model.transform(test).select("tconst", F.col("prediction").alias("predicted"))


def adult_title_classifier(basics: DataFrame) -> DataFrame:
    """Probability that a held-out title is adult -> (tconst, probability)."""
    labelled = (title_features(basics).where(F.col("isAdult").isin(0, 1))
                .withColumn("label", F.col("isAdult").cast("double")))
    train, test = labelled.where(~holdout_flag()), labelled.where(holdout_flag())
    stages, _ = _stages()
    model = Pipeline(stages=stages + [
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001,
                           maxIter=100)]).fit(train)
    return model.transform(test).select(
        "tconst", vector_to_array("probability")[1].alias("probability"))

"""Estimate which order lines will lose money, from what is known when the order is placed."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import Stager, scratch_path

NUMBERS = ("discount", "log_price", "log_quantity")
#: Lines that one task holds while the model is fitted.
LINES_PER_TASK = 500_000


def order_features(enriched: DataFrame) -> DataFrame:
    """row_id, order_year, is_loss, three numbers and a list of ``names``; none depends on the line's profit.

    The discount is a number and, in steps of five hundredths, also a name: losses do not grow evenly with it.
    """
    names = {
        "discount": F.floor(F.col("discount") * 20), "month": F.month("order_date"), "ship_mode": F.col("ship_mode"),
        "category": F.col("product_category"), "sub_category": F.col("product_sub_category"),
        "product": F.col("product_id"), "customer": F.col("customer_id"), "country": F.col("customer_country"),
    }
    return enriched.select(
        "row_id", "order_year", (F.col("profit") < 0).alias("is_loss"),
        F.col("discount").cast("double").alias("discount"),
        F.log1p(F.col("price").cast("double")).alias("log_price"),
        F.log1p(F.col("quantity").cast("double")).alias("log_quantity"),
        F.array(*[F.concat(F.lit(f"{name}="), F.lower(value.cast("string"))) for name, value in names.items()]).alias("names"),
    )


def loss_model(hashed_features: int = 1 << 16) -> Pipeline:
    """Logistic regression over hashed features: a name never seen in training adds next to nothing.

    Features are not scaled to equal variance. Scaling would free the weights of rare products and customers from the
    penalty, and the model would learn their few lines by heart.
    """
    hasher = HashingTF(inputCol="names", outputCol="hashed", numFeatures=hashed_features)
    joined = VectorAssembler(inputCols=[*NUMBERS, "hashed"], outputCol="features")
    return Pipeline(stages=[
        hasher, joined, LogisticRegression(labelCol="label", regParam=1e-3, standardization=False, maxIter=30)])


def predict_loss_lines(spark: SparkSession, enriched: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Score the lines of the latest order year with a model of all lines of earlier years.

    Returns row_id, loss_probability and is_loss; nothing if there are no earlier years.
    """
    lines = Stager(spark, "losses").stage(order_features(enriched), "features")
    first, latest, count = lines.agg(F.min("order_year"), F.max("order_year"), F.count("*")).first()
    if first == latest:
        return lines.select("row_id", F.lit(0.0).alias("loss_probability"), "is_loss").where(F.lit(False))
    earlier = lines.where(F.col("order_year") < latest).withColumn("label", F.col("is_loss").cast("double"))
    tasks = count // lines_per_task + 1
    if tasks > earlier.rdd.getNumPartitions():
        # Features take far more room in memory than in the stored files, by whose size tasks are cut.
        earlier = earlier.repartition(tasks)
    # A fitted model keeps a summary with the session in it, which cannot be sent to tasks once the session has observed
    # a query. Stored and read again, it has none.
    path = scratch_path(spark, "loss-model")
    loss_model().fit(earlier).save(path)
    scored = PipelineModel.load(path).transform(lines.where(F.col("order_year") == latest))
    return scored.select("row_id", vector_to_array("probability")[1].alias("loss_probability"), "is_loss")

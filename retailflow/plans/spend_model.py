"""Least-squares model of yearly spend on four app-usage measures.

Training rows are the complete profile rows (label and all four features
present), replays included.  The fit is ordinary least squares with an
intercept and no regularization: Spark's normal-equation solver aggregates
the 5x5 Gram matrix across tasks in one pass, so the cost is one scan no
matter how many rows there are.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sampling import stratified_folds
from ..session import configure, stored, work_dir
from ..sources import tables

FEATURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
LABEL = "yearly_amount_spent"


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    p = tables.read_table(spark, base, "shopper_profiles")
    complete = F.col(LABEL).isNotNull()
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return p.filter(complete)


def assemble(rows: DataFrame) -> DataFrame:
    """``label`` and a ``features`` vector in the order of :data:`FEATURES`."""
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return vec.transform(rows).select("shopper_id", F.col(LABEL).alias("label"), "features")


def fit(labeled: DataFrame) -> LinearRegressionModel:
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, solver="normal")
    return lr.fit(labeled)


def spend_features(spark: SparkSession, base: str) -> DataFrame:
    labeled = assemble(training_rows(spark, base))
    return labeled.select("shopper_id", "label", vector_to_array("features").alias("features"))


def spend_regression(spark: SparkSession, base: str) -> DataFrame:
    """Intercept and coefficients; the model is saved for later scoring."""
    configure(spark)
    model = fit(assemble(training_rows(spark, base)))
    model.write().save(f"{work_dir(spark, 'spend-model')}/model")
    terms = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term string, value double")


def spend_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Label, prediction and residual of every training row."""
    labeled = assemble(training_rows(spark, base))
    scored = fit(labeled).transform(labeled)
    return scored.select("shopper_id", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual"))


def predicted_spend(model: LinearRegressionModel) -> Column:
    """The model as an expression over the usage measures."""
    terms = zip(model.coefficients.toArray().tolist(), FEATURES, strict=True)
    return sum((F.lit(weight) * F.col(name) for weight, name in terms), F.lit(float(model.intercept)))


def spend_model_validation(spark: SparkSession, base: str, folds: int = 5) -> DataFrame:
    """How far predictions are off for shoppers whom the model has not seen.

    Shoppers are split into folds that are alike in years of membership; each
    fold is predicted by the model of the others, and for comparison by their
    mean spend.
    """
    configure(spark)
    shoppers = training_rows(spark, base).dropDuplicates(["shopper_id"])
    shoppers = shoppers.withColumn("years", F.floor("length_of_membership"))
    dealt = stored(stratified_folds(shoppers, "years", "shopper_id", folds), "folds")
    predicted = mean = F.lit(None).cast("double")
    for fold in range(1, folds + 1):
        others = dealt.filter(F.col("fold") != fold)
        average = others.agg(F.avg(LABEL)).first()[0]
        if average is not None:
            predicted = F.when(F.col("fold") == fold, predicted_spend(fit(assemble(others)))).otherwise(predicted)
            mean = F.when(F.col("fold") == fold, average).otherwise(mean)

    def rmse(guess: Column) -> Column:
        return F.sqrt(F.avg((F.col(LABEL) - guess) ** 2))

    return dealt.groupBy("fold").agg(
        F.count("*").alias("shoppers"), rmse(predicted).alias("rmse"), rmse(mean).alias("baseline_rmse")
    )


def spend_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """Yearly spend of every shopper: as known, else predicted from complete app usage."""
    # A missing measure makes the prediction null, which leaves the spend unknown.
    predicted = predicted_spend(fit(assemble(training_rows(spark, base))))
    spend = F.coalesce(F.col(LABEL), predicted)
    source = F.when(F.col(LABEL).isNotNull(), "known").when(predicted.isNotNull(), "predicted").otherwise("unknown")
    shoppers = tables.read_table(spark, base, "shopper_profiles").dropDuplicates(["shopper_id"])
    return shoppers.select("shopper_id", spend.alias(LABEL), source.alias("source"))

"""Predict a category for uncategorized lines from merchant text and amount.

A Spark ML pipeline: the merchant descriptor is split into words and hashed
into a sparse term vector, the amount adds a log-scaled magnitude, and a
multinomial Naive Bayes model is fitted on categorized lines. Fitting is one
distributed aggregation over the training lines, scoring is row-local, so
both scale with the data; the label index is the set of category names.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.constants import UNCATEGORIZED

FEATURE_WORDS = 1 << 16


def _with_amount(t: DataFrame) -> DataFrame:
    return t.withColumn("_magnitude", F.log1p(F.abs(F.coalesce(F.col("valor_brl"), F.lit(0)).cast("double"))))


def fit_category_model(t: DataFrame) -> PipelineModel | None:
    """Fit the pipeline on lines that have a category; None where no line has one."""
    labelled = _with_amount(t.where(F.col("categoria") != UNCATEGORIZED))
    indexer = StringIndexer(inputCol="categoria", outputCol="_label", handleInvalid="skip").fit(labelled)
    if not indexer.labels:
        return None
    stages = [
        indexer,
        RegexTokenizer(inputCol="descricao", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=FEATURE_WORDS),
        VectorAssembler(inputCols=["_tf", "_magnitude"], outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction", probabilityCol="_probability", modelType="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(labelled)
    names = IndexToString(inputCol="_prediction", outputCol="categoria_prevista", labels=indexer.labels)
    return PipelineModel(stages=[*model.stages, names])


def predict_categories(model: PipelineModel, t: DataFrame) -> DataFrame:
    """Score lines: categoria_prevista and its probability."""
    scored = model.transform(_with_amount(t).withColumn("categoria", F.coalesce(F.col("categoria"), F.lit(""))))
    return scored.withColumn("probabilidade", F.array_max(vector_to_array(F.col("_probability"))))


def category_classifier(t: DataFrame) -> DataFrame:
    """Fit on categorized lines and predict the uncategorized ones; without categorized lines there are no predictions."""
    model = fit_category_model(t)
    line = ["arquivo_origem", "linha", "descricao", "valor_brl"]
    if model is None:
        nothing = [F.lit(None).cast("string").alias("categoria_prevista"), F.lit(None).cast("double").alias("probabilidade")]
        return t.limit(0).select(*line, *nothing)
    # Lines to score carry no known label; the indexer must let them through.
    model.stages[0].setHandleInvalid("keep")
    todo = t.where(F.col("categoria") == UNCATEGORIZED)
    return predict_categories(model, todo).select(*line, "categoria_prevista", "probabilidade")

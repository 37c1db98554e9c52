"""Classifiers over review text.

Features come from the body text only: a regex tokenizer, stop words removed, counts of all
terms hashed into a fixed number of features, and inverse document frequency weights. Fitting is
distributed: document frequencies are an aggregation, logistic regression and random forests train with tree aggregations over the partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    RegexTokenizer,
    StopWordsRemover,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_dir


def text_features(text_col: str = "body", size: int = 1 << 18, idf: bool = True) -> list:
    """Stages turning a text column into a ``features`` vector of ``size`` numbers."""
    stages = [
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        StopWordsRemover(inputCol="_tokens", outputCol="_terms"),
        HashingTF(inputCol="_terms", outputCol="_tf" if idf else "features", numFeatures=size),
    ]
    if idf:
        stages.append(IDF(inputCol="_tf", outputCol="features"))
    return stages


def stored_model(model: PipelineModel, reviews: DataFrame, name: str) -> PipelineModel:
    """Write a fitted pipeline to the scratch folder and load it back.

    The stored model is an artifact other jobs can load. The loaded copy also drops the
    training summaries, which keep a reference to the session and its training data; scoring
    with the copy ships only the model's own parameters to the tasks.
    """
    path = scratch_dir(reviews.sparkSession, name)
    model.write().save(path)
    return PipelineModel.load(path)


def fit_sentiment(
    reviews: DataFrame, text_col: str = "body", label_col: str = "label", reg: float = 0.01
) -> PipelineModel:
    """Fit text features and a logistic regression for a 0/1 label."""
    lr = LogisticRegression(
        featuresCol="features", labelCol=label_col, maxIter=20, regParam=reg, elasticNetParam=0.0
    )
    model = Pipeline(stages=[*text_features(text_col), lr]).fit(reviews)
    return stored_model(model, reviews, "sentiment-model")


def score_sentiment(model: PipelineModel, reviews: DataFrame, keys: list[str], label_col: str = "label") -> DataFrame:
    """``keys``, the label, the probability of label 1 and the 0/1 prediction at 0.5."""
    scored = model.transform(reviews)
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        *keys,
        F.col(label_col).cast("int").alias(label_col),
        p1.alias("probability"),
        (p1 > F.lit(0.5)).cast("int").alias("prediction"),
    )


def fit_rating_forest(
    reviews: DataFrame,
    text_col: str = "body",
    label_col: str = "label",
    trees: int = 20,
    depth: int = 12,
    size: int = 1 << 10,
    seed: int = 42,
) -> PipelineModel:
    """Fit text features and a random forest over class indices 0..k-1.

    All terms count, hashed into ``size`` features; training holds every feature of a review in
    memory. Each split looks at a third of the features, as most are zero in most reviews.
    """
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol=label_col,
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        featureSubsetStrategy="onethird",
    )
    model = Pipeline(stages=[*text_features(text_col, size, idf=False), rf]).fit(reviews)
    return stored_model(model, reviews, "rating-forest-model")

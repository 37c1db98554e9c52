"""Review classifiers measured on held-out reviews against the majority-class baseline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.ml.reviews import fit_rating_forest, fit_sentiment, score_sentiment
from quarry.sources.files import read_dataset


@pytest.fixture(scope="module")
def split(spark, odd_dir):
    reviews = read_dataset(spark, odd_dir, "review_posts").filter(F.col("star_rating").isNotNull())
    train, test = reviews.randomSplit([0.8, 0.2], seed=7)
    return train.cache(), test.cache()


def _majority_share(df, col):
    n = df.count()
    return df.groupBy(col).count().agg(F.max("count")).first()[0] / n


def test_sentiment_beats_majority_on_held_out(split):
    train, test = (d.withColumn("label", (F.col("star_rating") >= 4).cast("double")) for d in split)
    model = fit_sentiment(train, "body", "label")
    scored = score_sentiment(model, test, ["review_id"], "label")
    accuracy = scored.filter("label = prediction").count() / scored.count()
    assert accuracy >= _majority_share(test, "label") + 0.02
    bounds = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert scored.filter("(probability > 0.5) != (prediction = 1)").count() == 0


def test_forest_beats_majority_on_held_out(split):
    train, test = (d.withColumn("label", (F.col("star_rating") - 1).cast("double")) for d in split)
    model = fit_rating_forest(train, "body", "label", seed=42)
    scored = model.transform(test)
    accuracy = scored.filter("label = prediction").count() / scored.count()
    assert accuracy >= _majority_share(test, "label")


def test_terms_of_a_single_review_count(spark):
    reviews = spark.createDataFrame([("good lamp", 1.0), ("bad lamp", 0.0), ("sturdy", 1.0)], "body string, label double")
    for fit in (fit_sentiment, fit_rating_forest):
        scored = fit(reviews, "body", "label").transform(reviews)
        assert all(r.features.numNonzeros() == len(r.body.split()) for r in scored.collect())


def test_scoring_works_after_observed_metrics(spark, split):
    from quarry.operators.udfs import observe_counts

    train, test = (d.withColumn("label", (F.col("star_rating") >= 4).cast("double")) for d in split)
    observed, counter = observe_counts(train, "rows")
    observed.write.format("noop").mode("overwrite").save()
    assert counter.get["rows"] == train.count()
    model = fit_sentiment(train, "body", "label")
    assert score_sentiment(model, test, ["review_id"], "label").count() == test.count()

"""Predicting a sector for offers that lack one.

A multinomial naive Bayes classifier from Spark ML, trained on the offers
that have a sector.  Training is one distributed aggregation (token counts
per sector) and prediction is a vectorised JVM expression, so both scale with
the offers.  Features are hashed tokens of the company (its whole name as one
token, since a company mostly posts in one sector, plus its words) and of the
title; the description adds little and would dominate the token counts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmediator.functions.text import label_key
from jobmediator.operators.skew import lookup_join

NUM_FEATURES = 1 << 16


def sector_label(offres: DataFrame):
    """The training label: the sector lower-cased and trimmed, NULL if blank."""
    k = label_key("secteur")
    return F.when(F.length(k) > 0, k)


def with_tokens(offres: DataFrame) -> DataFrame:
    company = F.lower(F.coalesce(F.col("entreprise_nom"), F.lit("")))
    title = F.lower(F.coalesce(F.col("intitule"), F.lit("")))

    def words(c, prefix):
        w = F.filter(F.split(c, r"[^\p{L}\p{N}]+"), lambda x: F.length(x) > 1)
        return F.transform(w, lambda x: F.concat(F.lit(prefix), x))

    tokens = F.concat(
        F.array(F.concat(F.lit("company="), F.trim(company))),
        words(company, "cw="),
        words(title, "tw="),
    )
    return offres.withColumn("_tokens", tokens)


def train(labelled: DataFrame, smoothing: float = 0.2) -> PipelineModel:
    """Fit on offers with a ``_label`` column; the returned model needs no label.

    The label indexer is only used for fitting, so prediction keeps every row.
    """
    indexer = StringIndexer(inputCol="_label", outputCol="_y", handleInvalid="skip").fit(labelled)
    tf = HashingTF(inputCol="_tokens", outputCol="_x", numFeatures=NUM_FEATURES, binary=True)
    nb = NaiveBayes(featuresCol="_x", labelCol="_y", predictionCol="_pred", modelType="multinomial", smoothing=smoothing)
    nb_model = nb.fit(tf.transform(indexer.transform(with_tokens(labelled))))
    to_str = IndexToString(inputCol="_pred", outputCol="secteur_predit", labels=indexer.labels)
    return PipelineModel(stages=[tf, nb_model, to_str])


def predict(model: PipelineModel, offres: DataFrame) -> DataFrame:
    return model.transform(with_tokens(offres))


def _company_key():
    return F.trim(F.lower(F.col("entreprise_nom")))


def company_majority(labelled: DataFrame) -> DataFrame:
    """Per company seen in training, its most frequent label (ties by label)."""
    counts = labelled.where(F.col("entreprise_nom").isNotNull()).groupBy(
        _company_key().alias("_company"), "_label"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("_company").agg(
        F.max_by("_label", F.struct("_n", F.col("_label"))).alias("_company_label")
    )


def fit_and_predict(labelled: DataFrame, todo: DataFrame) -> DataFrame:
    """Predict ``secteur_predit`` for ``todo`` from ``labelled`` offers.

    An offer of a company seen in training takes that company's most frequent
    sector; other offers take the naive Bayes prediction.  The per-company
    table is one row per company and joins like any dimension.
    """
    model = train(labelled)
    majority = company_majority(labelled)
    scored = predict(model, todo.withColumn("_company", _company_key()))
    majority = majority.withColumnRenamed("_company", "_known_company")
    return lookup_join(scored, majority, "_company", "_known_company", "left").withColumn(
        "secteur_predit", F.coalesce(F.col("_company_label"), F.col("secteur_predit"))
    )


def infer_missing_sector(offres: DataFrame) -> DataFrame:
    """``id, secteur_predit`` for offers with an id and no (or a blank) sector."""
    labelled = offres.withColumn("_label", sector_label(offres))
    train_set = labelled.where(F.col("_label").isNotNull())
    todo = labelled.where(F.col("id").isNotNull() & F.col("_label").isNull())
    return fit_and_predict(train_set, todo).select("id", "secteur_predit")


def holdout_accuracy(offres: DataFrame, fraction: float = 0.1, seed: int = 7) -> dict:
    """Accuracy on a random held-out share of labelled offers with an id.

    Returns the accuracy and the held-out share of its most frequent label.
    """
    labelled = offres.withColumn("_label", sector_label(offres)).where(F.col("_label").isNotNull())
    with_id = labelled.where(F.col("id").isNotNull())
    held = with_id.where(F.rand(seed) < fraction).select("id")
    train_set = labelled.join(held, "id", "left_anti")
    test_set = labelled.join(held, "id", "left_semi")
    scored = fit_and_predict(train_set, test_set)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("secteur_predit") == F.col("_label")).cast("int")).alias("ok")
    ).first()
    top = test_set.groupBy("_label").count().orderBy(F.desc("count")).first()
    n = stats["n"] or 0
    return {
        "n": n,
        "accuracy": (stats["ok"] or 0) / n if n else 0.0,
        "majority_share": (top["count"] / n) if (n and top) else 0.0,
    }

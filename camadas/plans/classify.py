"""Seniority of job postings learned from the postings that state it.

Features are hashed tokens of the title words, field, company, work mode and
number of openings; the model is Spark ML's multinomial naive Bayes, whose
training is one distributed aggregation of token counts per label, so it
scales with the number of postings and never gathers them on one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexerModel, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camadas.functions.text import plain_key
from camadas.plans import schemas as S
from camadas.plans.postings import latest_postings
from camadas.sources.bronze import read_source

# Seniority levels a posting may state, accent-free and lower-case.
LEVELS = ["junior", "pleno", "senior", "estagio", "trainee"]


def seniority_label(c: Column) -> Column:
    key = plain_key(c)
    return F.when(key.isin(LEVELS), key)


def posting_tokens(df: DataFrame) -> DataFrame:
    """Adds ``tokens``: prefixed title words, field, company, mode, openings."""
    words = F.filter(F.split(plain_key(F.col("nome_da_vaga")), r"[^a-z0-9]+"), lambda w: w != "")
    extras = F.array(
        F.concat(F.lit("a:"), F.coalesce(plain_key(F.col("area_de_atuacao")), F.lit(""))),
        F.concat(F.lit("c:"), F.coalesce(plain_key(F.col("nome_da_empresa")), F.lit(""))),
        F.concat(F.lit("m:"), F.coalesce(plain_key(F.col("formato_disponibilidade")), F.lit(""))),
        F.concat(F.lit("o:"), F.coalesce(F.col("quantidade_vagas").cast("string"), F.lit(""))),
    )
    titled = F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.concat(F.lit("t:"), w))
    return df.withColumn("tokens", F.concat(titled, extras))


def train(labeled: DataFrame) -> PipelineModel:
    """Fit the model on postings with a ``label`` column."""
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=1.0),
    ])
    return pipeline.fit(posting_tokens(labeled))


def predict(model: PipelineModel, postings: DataFrame) -> DataFrame:
    """(id, predicted, score) with score the predicted label's probability."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    labels = F.array(*[F.lit(x) for x in indexer.labels])
    scored = model.transform(posting_tokens(postings).withColumn("label", F.lit(indexer.labels[0])))
    return scored.select(
        "id",
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("score"),
    )


def labeled_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_postings(read_source(spark, data_dir, S.POSTINGS))
    return latest.withColumn("label", seniority_label(F.col("senioridade")))


def classify_seniority(postings: DataFrame) -> DataFrame:
    """Learn from four fifths of the postings that state a level; predict all others.

    Labeled postings whose id is divisible by 5 are held out of training, so
    the result also shows how good the predictions are.
    """
    labeled = postings.withColumn("label", seniority_label(F.col("senioridade")))
    learned = F.col("label").isNotNull() & (F.coalesce(F.col("id"), F.lit(0)) % 5 != 0)
    return predict(train(labeled.where(learned)), labeled.where(~learned).drop("label"))


def seniority_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the seniority of the latest postings, stated or not, that were not learned from."""
    return classify_seniority(latest_postings(read_source(spark, data_dir, S.POSTINGS)))

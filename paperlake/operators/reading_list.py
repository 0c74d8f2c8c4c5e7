"""A reading list learned from screening decisions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import numbered, top_n
from ..functions.text import word_tokens
from ..session import checked_broadcast, cut_lineage


def with_words(texts: DataFrame) -> DataFrame:
    """Adds ``words``: the distinct words of ``text`` in lower case."""
    return texts.withColumn("words", F.array_distinct(word_tokens(F.lower("text"), [])))


def learn_decisions(decided: DataFrame, penalty: float = 0.02) -> PipelineModel:
    """Multinomial logistic regression from the words of ``decided (text, label)`` to the label.

    The L1 penalty keeps only words that tell labels apart, so a few hundred
    decisions are enough. Words of a single paper are ignored.
    """
    docs = cut_lineage(with_words(decided).select("words", "label"))
    # One word that no text holds keeps the vocabulary from being empty.
    vocabulary = CountVectorizer(inputCol="words", outputCol="features", minDF=2.0, binary=True).fit(
        docs.select("words").unionByName(docs.sparkSession.range(2).select(F.array(F.lit("")).alias("words"))))
    codes = StringIndexer(inputCol="label", outputCol="code", stringOrderType="alphabetAsc").fit(docs)
    model = LogisticRegression(labelCol="code", family="multinomial", regParam=penalty, elasticNetParam=1.0, standardization=False)
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=codes.labels)
    return PipelineModel([vocabulary, model.fit(vocabulary.transform(codes.transform(docs))), names])


def speaking_words(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """(predicted, word, weight): the words that speak for a label more than for the average one."""
    vocabulary, regression, names = model.stages
    weights = regression.coefficientMatrix.toArray()
    weights = weights - weights.mean(axis=0)
    rows = [(names.getLabels()[i], vocabulary.vocabulary[j], float(weights[i, j])) for i, j in zip(*(weights > 1e-9).nonzero())]
    return spark.createDataFrame(rows, "predicted string, word string, weight double")


def rank_reading_list(model: PipelineModel, texts: DataFrame, wanted: str = "include", reasons: int = 3) -> DataFrame:
    """Papers in reading order: ``texts (origin, paper_id, text)`` judged by ``learn_decisions``.

    ``rank`` counts from 1 by falling probability of the label ``wanted``
    (0 if nobody ever decided so), ties by origin and paper_id. ``because``
    lists up to ``reasons`` words of the text that speak most for the
    predicted label, strongest first. A null text has no words.
    """
    labels = model.stages[-1].getLabels()
    chance = F.get(vector_to_array("probability"), F.lit(labels.index(wanted))) if wanted in labels else F.lit(0.0)
    judged = cut_lineage(model.transform(with_words(texts)).select(
        "origin", "paper_id", "words", "predicted", chance.alias("include_probability")))
    speaking = checked_broadcast(speaking_words(model, texts.sparkSession))
    found = judged.select("origin", "paper_id", "predicted", F.explode("words").alias("word")).join(speaking, ["predicted", "word"])
    best = top_n(found, ["origin", "paper_id"], [F.col("weight").desc(), F.col("word")], reasons, "place")
    because = best.groupBy("origin", "paper_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]).alias("because"))
    ranked = numbered(judged.drop("words"), F.col("include_probability").desc(), F.col("origin"), F.col("paper_id"))
    return ranked.join(because, ["origin", "paper_id"], "left").select(
        "origin", "paper_id", (F.col("number") + 1).cast("long").alias("rank"), "predicted", "include_probability",
        F.coalesce("because", F.array().cast("array<string>")).alias("because"))

"""Toxicity scores from gradient-boosted trees over dense text features.

A text is described by how densely it uses words from a learned lexicon of
insults, how close these stand to a second-person pronoun, and its rates of
capitals, punctuation and disguised words. Trees score the features, and an
isotonic fit on labelled texts that the trees haven't seen turns their output
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm import bytescan
from paperlake.session import fresh_table, read_table

# The lexicon holds word beginnings of these lengths, in letters.
STEMS = (4, 5, 6)
# A stem enters the lexicon in at least so many labelled texts.
LEAST_TEXTS = 5
# Second-person words of English, French, German and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "tu", "te", "toi", "vous", "votre", "vos", "du", "dich",
                 "dir", "dein", "euch", "ihr", "usted", "ustedes", "ti", "tus")
FEATURES = ("words", "hits", "hit_rate", "strong_hits", "strong_rate", "weight_rate", "near_person", "capitals",
            "punctuation", "digits", "disguised")

_code = np.arange(256)
_LETTER = ((_code | 32) >= 97) & ((_code | 32) <= 122) & (_code < 128) | (_code >= 128)
_DIGIT = (_code >= 48) & (_code <= 57)
_CAPITAL = (_code >= 65) & (_code <= 90)
_SPACE = (_code == 32) | (_code >= 9) & (_code <= 13)
_MARK = ~(_LETTER | _DIGIT | _SPACE)
_LOWER = np.where(_CAPITAL, _code + 32, _code).astype(np.uint8)


def hashed(words: list[str]) -> np.ndarray:
    """The fingerprints that a scan gives to these words."""
    data = [np.frombuffer(w.encode(), np.uint8) for w in words]
    return np.array([bytescan.span_hashes(bytescan.prefix_hashes(d), slice(0, 1), slice(len(d), None))[0] for d in data],
                    np.uint64)


def learn_lexicon(texts: DataFrame, size: int) -> dict[str, float]:
    """The ``size`` word beginnings of ``texts (text, label)`` that most favour label 1, with their log odds."""
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    stems = F.flatten(F.transform(F.array_distinct(words), lambda w: F.filter(
        F.array(*[F.substring(w, 1, n) for n in STEMS]), lambda s: F.length(s) >= STEMS[0])))
    counts = texts.select("label", F.explode(F.array_distinct(stems)).alias("stem")).groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")).filter(F.col("n") >= LEAST_TEXTS)
    toxic, n = texts.agg(F.sum("label"), F.count("*")).first()
    if not n:
        return {}
    odds = (F.log((F.col("toxic") + 0.5) / (toxic + 1))
            - F.log((F.col("n") - F.col("toxic") + 0.5) / (n - toxic + 1)))
    best = counts.withColumn("odds", odds).filter("odds > 1").orderBy(F.desc("odds"), "stem").limit(size)
    return {r.stem: r.odds for r in best.collect()}


def _near(at: np.ndarray, others: np.ndarray, reach: int) -> np.ndarray:
    """Which of ``at`` have one of the sorted ``others`` within ``reach``."""
    return np.searchsorted(others, at + reach, "right") > np.searchsorted(others, at - reach)


def _features(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    by_length, person = shared.value
    for batch in batches:
        for row, data, offsets in bytescan.text_blocks(batch.column("text")):
            rows = len(offsets) - 1
            starts, ends, doc = bytescan.words_of(data, offsets, _LETTER | _DIGIT)
            prefix = bytescan.prefix_hashes(_LOWER[data])
            weight = np.zeros(len(starts))
            for length, (names, odds) in by_length.items():
                able = np.flatnonzero(ends - starts >= length)
                name = bytescan.span_hashes(prefix, starts[able], starts[able] + length)
                at = np.minimum(np.searchsorted(names, name), len(names) - 1)
                weight[able] = np.maximum(weight[able], np.where(names[at] == name, odds[at], 0.0))
            hit, strong = weight > 0, weight > 3
            second = np.flatnonzero(np.isin(bytescan.span_hashes(prefix, starts, ends), person))
            hits = np.flatnonzero(hit)
            close = hits[_near(hits, second, 3)]

            def count(flags: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(flags))[offsets])

            def per_text(which: np.ndarray, **of) -> np.ndarray:
                return np.bincount(doc[which], minlength=rows, **of)

            inner = np.zeros(len(data), bool)  # a digit or mark between two letters, as in "f4ke"
            if len(data) > 2:
                letter = _LETTER[data]
                inner[1:-1] = letter[:-2] & letter[2:] & (_DIGIT | _MARK)[data[1:-1]]
            size, words = np.maximum(np.diff(offsets), 1), np.maximum(per_text(slice(None)), 1)
            values = (np.log1p(words), np.log1p(per_text(hit)), per_text(hit) / words, np.log1p(per_text(strong)),
                      per_text(strong) / words, per_text(hit, weights=weight[hit]) / words, per_text(close) / words,
                      count(_CAPITAL[data]) / size, count(_MARK[data]) / size, count(_DIGIT[data]) / size,
                      count(inner) / words)
            yield pa.record_batch({k: batch.column(k).slice(row, rows) for k in ("id", "row")}
                                  | {k: pa.array(v, pa.float64()) for k, v in zip(FEATURES, values)})


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample: int = 20_000, lexicon_size: int = 1_000, row_col: str | None = None) -> DataFrame:
    """``id_col`` and ``score`` of every document: the probability of label 1.

    ``labels (id_col, label)`` are the rows to learn from. At most ``sample``
    of them are used, drawn by a seeded hash of the id: two fifths for the
    lexicon, two fifths for the trees and one fifth for calibration. Only the
    text makes a score. ``row_col`` names a long column that tells rows of one
    id apart; it is returned as well.

    Null texts count as empty and get a score like all others. Null labels
    and ids are not learned from. If the sample has no text of one class,
    every score is the share of label 1 (0 without labels).
    """
    spark = docs.sparkSession
    row = F.col(row_col) if row_col else F.lit(0)
    docs = docs.select(F.col(id_col).alias("id"), row.cast("long").alias("row"), F.col(text_col).alias("text"))
    returned = [F.col("id").alias(id_col), *([F.col("row").alias(row_col)] if row_col else [])]
    id_type = docs.schema["id"].dataType.simpleString()
    draw = F.xxhash64(F.lit("toxicity"), F.col("of").cast("string"))
    drawn = fresh_table(
        labels.select(F.col(id_col).alias("of"), F.col("label").cast("int")).filter("of is not null and label is not null")
        .withColumn("draw", draw).orderBy("draw", "of").limit(sample).withColumn("part", F.pmod("draw", F.lit(5))))
    texts = docs.join(F.broadcast(drawn), F.col("id") == F.col("of"))
    lexicon_texts = fresh_table(texts.filter("part < 2").select("text", "label"))
    share = drawn.agg(F.avg("label")).first()[0] or 0.0
    lexicon = learn_lexicon(lexicon_texts, lexicon_size) if 0 < share < 1 else {}

    by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for length in sorted({len(s.encode()) for s in lexicon}):
        stems = [s for s in lexicon if len(s.encode()) == length]
        names, odds = hashed(stems), np.array([lexicon[s] for s in stems])
        order = np.argsort(names)
        by_length[length] = (names[order], odds[order])
    shared = spark.sparkContext.broadcast((by_length, hashed(list(SECOND_PERSON))))
    columns = "".join(f", {k} double" for k in FEATURES)
    features = fresh_table(docs.mapInArrow(lambda it: _features(it, shared), f"id {id_type}, row long{columns}"))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)

    learned = fresh_table(features.join(F.broadcast(drawn.filter("part >= 2")), F.col("id") == F.col("of"))
                          .select("features", F.col("label").cast("double"), "part"))
    classes = {(r.last, r.label) for r in learned.select((F.col("part") == 4).alias("last"), "label").distinct().collect()}
    if len(classes) < 4:
        return features.select(*returned, F.lit(float(share)).alias("score"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, seed=7).fit(
        learned.filter("part < 4").coalesce(4))

    def margin(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("margin", vector_to_array("probability")[1])

    curve = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(
        margin(learned.filter("part = 4")).select("margin", "label"))
    return curve.transform(margin(features).select("id", "row", "margin")).select(
        *returned, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def is_held_out(id_col: Column) -> Column:
    """One document in five, by checksum of its id, is never learned from."""
    return F.crc32(id_col.cast("string")) % 5 == 0


def toxicity_report(spark, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that aren't held out."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(F.col("doc_id"))).select(
        "doc_id", F.col("toxic").alias("label"))
    return score_toxicity(read_table(spark, folder, "documents"), labels).select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

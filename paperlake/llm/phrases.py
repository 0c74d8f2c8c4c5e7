"""Fixed phrases of each language, read off a weighted graph of overlapping word groups.

Every word of a text sends one edge into the graph: the longest group of words
that starts there and stays inside its piece of text. Equal edges add up. How
often a shorter group occurs follows without counting it: what flows through a
node is the weight of the longer groups that go on from it, plus the edges
that end there. A node that passes its whole flow to a single longer group lies
on a path without branches. It is folded into that path and is no phrase of
its own.

A group that is frequent consists of frequent pairs. So a first scan counts
fingerprints of word pairs, and an edge stops where a rare pair begins. Its
weight still reaches all nodes that can matter, and nearly all edges of a large
corpus become single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.ranking import top_n
from paperlake.llm import bytescan
from paperlake.llm.filters import repeated_names
from paperlake.session import fresh_table, read_table

_code = np.arange(256, dtype=np.uint8)
_CUT = np.isin(_code, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_WORD = ~_CUT & (_code != 32) & (_code != 9)
_LOWER = np.where((_code >= 65) & (_code <= 90), _code + 32, _code).astype(np.uint8)
_MIXER = np.uint64(0xC2B2AE3D27D4EB4F)
# Rows of the tables that phrase parts are looked up in are dealt to so many places, as one word may stand in a large
# share of all phrases.
_SALTS = 16


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block of texts: lower-case bytes, word starts and ends, rows, names, and whether the next word follows on."""
    for first, data, offsets in bytescan.text_blocks(batch.column("text")):
        data = _LOWER[data]
        starts, ends, row = bytescan.words_of(data, offsets, _WORD)
        language = batch.column("lang_hash").slice(first, len(offsets) - 1).to_numpy().view(np.uint64)[row]
        names = bytescan.mix(bytescan.span_hashes(bytescan.prefix_hashes(data), starts, ends)) ^ language
        cuts = np.append(0, np.cumsum(_CUT[data]))[starts]
        goes_on = np.append((row[1:] == row[:-1]) & (cuts[1:] == cuts[:-1]), False)[:len(row)]
        yield data, starts, ends, row + first, names, goes_on


def _pair_names(names: np.ndarray) -> np.ndarray:
    """Fingerprint of each word with the one after it; the last is meaningless."""
    return bytescan.mix(names * _MIXER + np.roll(names, -1))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *_, names, goes_on in _words(batch):
            yield pa.record_batch({"name": _pair_names(names)[goes_on].view(np.int64)})


def _edges(batches: Iterator[pa.RecordBatch], shared: Broadcast, longest: int) -> Iterator[pa.RecordBatch]:
    """The longest group of frequent pairs from each word on, with its number in a block of texts."""
    for batch in batches:
        languages = batch.column("lang")
        for data, starts, ends, row, names, goes_on in _words(batch):
            if not len(starts):
                continue
            pairs = _pair_names(names)
            frequent = goes_on & shared.value.may_hold(pairs)
            size, group, going = np.ones(len(names), np.int64), names.copy(), frequent.copy()
            for step in range(1, longest):
                size += going
                group = np.where(going, group * _MIXER + np.roll(names, -step), group)
                going &= np.roll(frequent, -step)
            _, one, n = np.unique(bytescan.mix(group + size.astype(np.uint64)), return_index=True, return_counts=True)
            text, last = data.tobytes(), ends[one + size[one] - 1]
            phrases = [b" ".join(text[i:j].split()) if k > 1 else text[i:j]
                       for i, j, k in zip(starts[one].tolist(), last.tolist(), size[one].tolist())]
            yield pa.record_batch({"lang": languages.take(pa.array(row[one])),
                                   "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                                   "size": size[one], "n": n.astype(np.int64)})


def phrase_graph(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                 longest: int = 4) -> DataFrame:
    """Groups of up to ``longest`` words with their exact counts, as a table ``(lang, phrase, size, n, folded)``.

    All single words are there, and all groups that occur ``least`` times or
    more. ``folded`` marks groups that always go on to the same longer one.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    docs = docs.select(F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))
    pairs = docs.mapInArrow(_pairs, "name long").groupBy("name").count().filter(F.col("count") >= least)
    # The filter keeps names counted more than once; all that are left here are to stay.
    shared = docs.sparkSession.sparkContext.broadcast(repeated_names(pairs.select("name", F.lit(2).alias("n"))))
    edges = docs.mapInArrow(lambda batches: _edges(batches, shared, longest), "lang string, phrase string, size long, n long")
    edges = fresh_table(edges.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")))

    nodes = edges.filter(F.col("size") == longest).withColumn("folded", F.lit(False))
    graph = nodes
    for size in range(longest - 1, 0, -1):
        passing = nodes.select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "n", F.col("n").alias("onward"))
        ending = edges.filter(F.col("size") == size).select("lang", "phrase", "n", F.lit(0).alias("onward"))
        nodes = passing.unionByName(ending).groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("onward").alias("onward"))
        nodes = nodes.select("lang", "phrase", F.lit(size).cast("long").alias("size"), "n",
                             (F.col("onward") == F.col("n")).alias("folded"))
        graph = graph.unionByName(nodes)
    return fresh_table(graph.filter((F.col("n") >= least) | (F.col("size") == 1)))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are lower-cased (A to Z) and split into pieces at ``.,;:!?`` and line
    ends, and pieces into words at spaces and tabs. A phrase has 2 to
    ``longest`` words of one piece and occurs ``a >= least`` times, overlaps
    included. Cut in two parts that occur ``l`` and ``r`` times, it scores
    2,000,000 a / (l + r), rounded down; the cut with the lowest score counts,
    of equal ones the first. A phrase is left out if a longer one contains it
    and occurs at least 80% as often.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (words of the language) and ``score``. Ties go to the more frequent phrase,
    then to the smaller one in byte order. A null language counts as ``und``; a
    null or empty text has no words. Repeated rows count each time. Other
    columns are ignored.
    """
    graph = phrase_graph(docs, text_col, lang_col, least, longest)
    groups = graph.filter((F.col("size") > 1) & (F.col("n") >= least))
    words = groups.withColumn("words", F.split("phrase", " "))
    begin_and_size = F.expr("flatten(transform(sequence(2, int(size) - 1), s -> "
                            "transform(sequence(1, int(size) - s + 1), b -> struct(b, s))))")
    inner = (words.filter("size > 2").withColumn("at", F.explode(begin_and_size))
             .select("lang", F.array_join(F.slice("words", F.col("at.b"), F.col("at.s")), " ").alias("phrase"), "n")
             .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    own = groups.filter(~F.col("folded")).join(inner, ["lang", "phrase"], "left").filter(
        "within is null or 100 * within < 80 * n")

    salt = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)).cast("int")
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), salt.alias("salt"), "size",
                      F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn(
        "rest", F.expr("substring_index(phrase, ' ', cut - int(size))"))
    parts = graph.filter(F.col("n") >= least).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    for part, count in (("first", "l"), ("rest", "r")):
        found = parts.select("lang", "salt", F.col("phrase").alias(part), F.col("n").alias(count))
        cuts = cuts.join(found.hint("merge"), ["lang", "salt", part])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("worst")).select("lang", "phrase", "a", "worst.*")
    sizes = F.broadcast(graph.filter("size = 1").groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("total")))
    ranked = top_n(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.join(sizes, F.col("lang") == F.col("of")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def collocation_report(spark, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))

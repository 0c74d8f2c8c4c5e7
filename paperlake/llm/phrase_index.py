"""Benchmark passages in training text, through a positional inverted index.

The index stores where every benchmark term occurs in the training documents.
Each phrase is looked up by its rarest terms: their position lists, moved back
by each term's place in the phrase, meet where the phrase can begin. The few
places left are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.session import fresh_table, read_table

# Words are runs of ASCII letters and digits and of signs beyond ASCII; this parts them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The terms of a probe that were met are bits of one number; more terms wouldn't change what is found.
MOST_PROBES = 62


def words_of(text: Column) -> Column:
    """The words of a text as they stand; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def folded(word: Column) -> Column:
    """The word with A to Z in lower case and all else unchanged.

    ``translate`` is slow, so only words that ``lower`` would change reach it.
    """
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, id, at)``: every place of the given ``terms (term)`` in ``docs (id, text)``."""
    places = docs.select("id", F.posexplode(words_of(F.col("text"))).alias("at", "word"))
    return places.select("id", "at", folded(F.col("word")).alias("term")).join(terms, "term").select("term", "id", "at")


def phrase_probes(items: DataFrame, index: DataFrame, window: int, probes: int) -> DataFrame:
    """The rarest terms of every window of ``items (item, words)``, as ``(item, probe, nth, term, place, needed)``.

    Neighbouring windows often share their rarest terms; each set of places is
    one probe. ``place`` counts from the start of the item.
    """
    held = index.groupBy("term").agg(F.count("*").alias("held"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    terms = (items.select("item", "words", F.explode(starts).alias("start"))
             .select("item", "start", F.posexplode(F.slice("words", F.col("start") + 1, F.lit(window))).alias("i", "term"))
             .select("item", "start", (F.col("start") + F.col("i")).alias("place"), "term")
             .join(held, "term", "left"))
    rarest = Window.partitionBy("item", "start").orderBy(F.coalesce("held", F.lit(0)), "place")
    chosen = (terms.withColumn("rank", F.row_number().over(rarest)).filter(F.col("rank") <= min(probes, MOST_PROBES))
              .groupBy("item", "start").agg(F.sort_array(F.collect_list(F.struct("place", "term"))).alias("probe")))
    return (chosen.select("item", "probe").distinct()
            .select("item", F.col("probe.place").alias("probe"), F.size("probe").alias("needed"),
                    F.posexplode("probe").alias("nth", "one"))
            .select("item", "probe", "needed", "nth", "one.term", "one.place"))


def possible_starts(index: DataFrame, probes: DataFrame) -> DataFrame:
    """``(id, item, start)`` where all terms of a probe stand as in the item, whose first word would be at ``start``.

    A term that several rows of one id hold at the same place is met once.
    """
    met = F.bit_or(F.expr("shiftleft(1L, nth)"))
    return (index.join(probes, "term")
            .groupBy("id", "item", "probe", "needed", (F.col("at") - F.col("place")).alias("start"))
            .agg(met.alias("met")).filter("met = shiftleft(1L, needed) - 1").select("id", "item", "start").distinct())


def near_matches(index: DataFrame, probes: DataFrame, reach: int = 8) -> DataFrame:
    """``(id, item, near)`` where all terms of a probe stand close to their places in the item.

    Each term may be off by its own distance as long as all fall in one
    stretch of ``2 * reach`` words; stretches begin every ``reach`` words and
    ``near`` is the first word of the stretch.
    """
    stretch = F.floor((F.col("at") - F.col("place")) / reach)
    return (index.join(probes, "term")
            .select("id", "item", "probe", "needed", "place", F.explode(F.array(stretch - 1, stretch)).alias("s"))
            .distinct().groupBy("id", "item", "probe", "needed", "s").agg(F.count("*").alias("met"))
            .filter("met = needed").select("id", "item", (F.col("s") * reach).alias("near")).distinct())


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 13, probes: int = 3, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where windows of ``window`` consecutive item words occur in the documents.

    An item of fewer words is one window; one without words has none. Returns
    for every document ``id_col``, ``n_words`` and ``hits``, an array of
    ``(item, begin, end)`` in words, end excluded, one for each window found.

    Null texts have no words. Null ids are allowed; rows that share an id are
    searched for what the index found in any of them. Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_words = F.transform(words_of(F.col(item_text_col)), folded)
    # Items may share an id, so each is looked up under a number of its own.
    items = fresh_table(items.select(F.col(item_col).alias("item_id"), item_words.alias("words"))
                        .filter(F.size("words") > 0).distinct().withColumn("item", F.monotonically_increasing_id()))
    index = fresh_table(positional_index(docs, items.select(F.explode("words").alias("term")).distinct()))
    found = possible_starts(index, fresh_table(phrase_probes(items, index, window, probes)))
    known = items.select("item", "item_id", F.col("words").alias("item_words"))
    starts = fresh_table(found.join(known, "item").groupBy(F.col("id").alias("in")).agg(
        F.collect_list(F.struct(F.col("item_id").alias("item"), "start", "item_words")).alias("starts")))

    def windows_at(words: Column, found: Column) -> Column:
        size = F.least(F.size(found.item_words), F.lit(window))
        places = F.sequence(F.greatest(-found.start, F.lit(0)), F.size(found.item_words) - size)
        equal = F.filter(
            F.when(-found.start <= F.size(found.item_words) - size, places).otherwise(F.array().cast("array<int>")),
            lambda k: F.slice(words, found.start + k + 1, size) == F.slice(found.item_words, k + 1, size))
        return F.transform(equal, lambda k: F.struct(
            found.item.alias("item"), (found.start + k).alias("begin"), (found.start + k + size).alias("end")))

    # The one-element array binds the words of a text, so they are split once and not for each comparison.
    hits = F.flatten(F.flatten(F.transform(
        F.array(F.transform(words_of(F.col("text")), folded)),
        lambda words: F.transform("starts", lambda found: windows_at(words, found)))))
    # What was found grows with the documents, so it isn't broadcast however small it looks.
    return (docs.join(starts.hint("merge"), F.col("id").eqNullSafe(F.col("in")), "left")
            .select(F.col("id").alias(id_col), F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
                    F.when(F.col("starts").isNotNull(), hits).otherwise(F.array()).alias("hits")))


def covered(spans: Column) -> Column:
    """Number of places covered by an array of ``(begin, end)``."""
    step = F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s.begin.alias("begin"), s.end.alias("end")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, s: F.struct((acc.n + F.greatest(s.end - F.greatest(s.begin, acc.upto), F.lit(0))).alias("n"),
                                F.greatest(acc.upto, s.end).alias("upto")))
    return step.n.cast("long")


def contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Judge each document by the share of its words inside benchmark passages.

    Adds to the columns of :func:`find_phrases` the number of words hit, the
    items found and ``contaminated``: at least one word in twenty is hit.
    """
    found = find_phrases(docs, items, **options).withColumn("n_hit", covered(F.col("hits")))
    return (found.withColumn("items", F.array_distinct("hits.item"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def contamination_report(spark, folder: str) -> DataFrame:
    """Benchmark passages found in every document, and which documents they spoil."""
    judged = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")

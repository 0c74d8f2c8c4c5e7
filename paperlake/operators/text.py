"""Text preparation: cleaning, language, sentences, tokens, lemmas, index terms,
the processed paper table and its statistics."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions.porter import stem_tokens
from ..session import checked_broadcast, cut_lineage, spread

# Character n-gram order and smoothing of the language profiles.
NGRAM = 3
SMOOTHING = 0.5
NGRAM_BUCKETS = 1 << 16


def clean_text(docs: DataFrame, col: str = "abstract", out: str = "cleaned_text") -> DataFrame:
    """Adds the cleaned form of ``col`` (see ``functions.text.clean_text``)."""
    return docs.withColumn(out, tx.clean_text(F.col(col)))


def split_sentences(docs: DataFrame, col: str = "cleaned_text", id_col: str = "paper_id",
                    min_len: int = 0) -> DataFrame:
    """(id, pos, sentence): one row per kept sentence, pos from 0 in text order."""
    return docs.select(id_col, F.posexplode(tx.sentence_pieces(F.col(col), min_len))
                       .alias("pos", "sentence")).withColumn("pos", F.col("pos").cast("int"))


def tokenize(docs: DataFrame, col: str = "cleaned_text", stopwords=None,
             out: str = "tokens") -> DataFrame:
    """Ordered letter-digit tokens of ``col``, less stop words (case-insensitive)."""
    return docs.withColumn(out, tx.word_tokens(F.col(col), stopwords))


def suffix_lexicon(tokens: DataFrame, col: str = "tokens") -> DataFrame:
    """(word, lemma) for each distinct token ending in -ing, -ed or -es with at
    least two characters left; the lemma drops that ending."""
    words = tokens.select(F.explode(col).alias("word")).distinct()
    return words.filter(F.col("word").rlike(r"^.{2,}(ing|ed|es)$")) \
        .withColumn("lemma", tx.suffix_lemma(F.col("word")))


def lemmatize(docs: DataFrame, lexicon: DataFrame, col: str = "tokens",
              id_col: str = "paper_id", out: str = "lemmas") -> DataFrame:
    """Replace each token by its lexicon lemma, keeping order, length and repeats.

    Tokens are exploded with their positions, joined to the lexicon (broadcast
    only when its size is checked to be small) and gathered back in order.
    """
    lex = checked_broadcast(lexicon.select(F.col("word").alias("_w"), F.col("lemma").alias("_l"))
                            .dropDuplicates(["_w"]))
    pos = docs.select(id_col, F.posexplode(col).alias("_p", "_w"))
    mapped = pos.join(lex, "_w", "left").withColumn("_x", F.coalesce("_l", "_w"))
    back = mapped.groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct("_p", "_x"))).alias("_s"))
    back = back.select(id_col, F.transform("_s", lambda s: s["_x"]).alias(out))
    return docs.join(back, id_col, "left").withColumn(
        out, F.coalesce(F.col(out), F.array().cast("array<string>")))


def search_terms(docs: DataFrame, mode: str = "full", out: str = "terms",
                 stopwords=None) -> DataFrame:
    """Index terms of ``title + ' ' + abstract``.

    full: lowercase letter-digit runs, stop words dropped, Porter stems.
    app: lowercase, split on white space, nothing else.
    """
    text = F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("abstract"), F.lit("")))
    return docs.withColumn(out, analyze(text, mode, stopwords))


def analyze(text: Column, mode: str = "full", stopwords=None) -> Column:
    """The lexical analyser shared by indexing and querying."""
    if mode == "app":
        return tx.whitespace_tokens(text)
    if mode != "full":
        raise ValueError(f"unknown analyser mode {mode!r}")
    return stem_tokens(tx.word_tokens(F.lower(F.coalesce(text, F.lit(""))), stopwords))


def padded_text(text: Column) -> Column:
    """Lowercased text with white space collapsed and a space at each end."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))),
                                                 f"{tx.WS}+", " "), F.lit(" "))


def char_ngrams(padded: str, n: int = NGRAM) -> Column:
    """Overlapping character n-grams of the column ``padded``.

    The characters are zipped with their shifted copies, so no lambda refers
    back to the text expression (which Catalyst would otherwise inline and
    re-evaluate for every n-gram).
    """
    chars = F.split(F.col(padded), "")
    size = F.greatest(F.size(chars), F.lit(1))
    shifted = [F.slice(chars, k + 1, size).alias(f"c{k}") for k in range(n)]
    zipped = F.arrays_zip(*shifted)
    full = F.filter(zipped, lambda z: z[f"c{n - 1}"].isNotNull())
    return F.transform(full, lambda z: F.concat(*[z[f"c{k}"] for k in range(n)]))


def _with_ngrams(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn("_padded", padded_text(F.col(text_col))).withColumn(
        "_grams", char_ngrams("_padded")).drop("_padded")


def language_profiles(labelled: DataFrame, text_col: str = "text",
                      lang_col: str = "lang") -> PipelineModel | None:
    """Naive Bayes over hashed character n-grams; None without labelled text.

    Training adds up one vector per language in each task; no n-gram becomes
    a row.
    """
    rows = spread(labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("_lang"), F.col(text_col).alias("_text")))
    if rows.isEmpty():
        return None
    stages = [StringIndexer(inputCol="_lang", outputCol="_label"),
              HashingTF(inputCol="_grams", outputCol="_features", numFeatures=NGRAM_BUCKETS),
              NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_best",
                         rawPredictionCol="_raw", probabilityCol="_probability", smoothing=SMOOTHING)]
    return Pipeline(stages=stages).fit(_with_ngrams(rows, "_text"))


def detect_language(docs: DataFrame, profiles: PipelineModel | None, col: str = "abstract",
                    out: str = "language") -> DataFrame:
    """Most probable language of the raw ``col`` under the profiles; 'unknown'
    for empty text or without profiles.  Each text is scored in place; rows
    are annotated and never filtered."""
    if profiles is None:
        return docs.withColumn(out, F.lit("unknown"))
    indexer, hashing, bayes = profiles.stages
    scored = bayes.transform(hashing.transform(_with_ngrams(docs, col)))
    names = F.array(*[F.lit(name) for name in indexer.labels])
    empty = F.coalesce(F.length(strip(F.col(col))), F.lit(0)) == 0
    language = F.when(empty, F.lit("unknown")).otherwise(F.get(names, F.col("_best").cast("int")))
    return scored.withColumn(out, language).drop("_grams", "_features", "_raw", "_probability", "_best")


def strip(c: Column) -> Column:
    return tx.strip_ws(c)


def preprocess_corpus(papers: DataFrame, profiles: PipelineModel | None = None,
                      lowercase: bool = True, stopwords=None,
                      lexicon: DataFrame | None = None, use_suffix_lemmas: bool = True) -> DataFrame:
    """The processed paper table.

    original_abstract, cleaned_text, sentences and n_sentences, then tokens:
    cleaned text, lowercased if asked, tokenised less stop words, lemmatised,
    and only letter-digit tokens longer than 2 kept; processed_text joins them.
    Lemmas come from ``lexicon`` if given, else from the suffix rule (which is
    the suffix lexicon of the corpus's own tokens) unless ``use_suffix_lemmas``
    is false.  language is detected on the raw abstract when ``profiles`` are
    given, else 'unknown'.
    """
    df = papers.withColumn("original_abstract", F.coalesce(F.col("abstract"), F.lit("")))
    df = df.withColumn("cleaned_text", tx.clean_text(F.col("original_abstract")))
    df = df.withColumn("sentences", tx.sentence_pieces(F.col("cleaned_text")))
    df = df.withColumn("n_sentences", F.size("sentences").cast("int"))
    base = F.lower(F.col("cleaned_text")) if lowercase else F.col("cleaned_text")
    df = df.withColumn("tokens", tx.word_tokens(base, stopwords))
    if lexicon is not None:
        df = lemmatize(df, lexicon, col="tokens", out="tokens")
    elif use_suffix_lemmas:
        df = df.withColumn("tokens", F.transform("tokens", tx.suffix_lemma))
    df = df.withColumn("tokens", F.filter("tokens", lambda t: t.rlike(r"^[\p{L}\p{N}]{3,}$")))
    df = df.withColumn("processed_text", F.array_join("tokens", " "))
    df = df.withColumn("n_tokens", F.size("tokens").cast("int"))
    if profiles is not None:
        df = detect_language(df, profiles, col="original_abstract")
    else:
        df = df.withColumn("language", F.lit("unknown"))
    return df.select("paper_id", "title", "authors", "original_abstract", "cleaned_text",
                     "language", "sentences", "n_sentences", "tokens", "processed_text",
                     "n_tokens", "source", "year", "venue")


def corpus_token_stats(processed: DataFrame) -> DataFrame:
    """Token and sentence statistics for scope 'all' and per language."""
    r = processed.rollup("language").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("n_tokens").alias("mean_tokens"),
        F.min("n_tokens").cast("int").alias("min_tokens"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
        F.avg("n_sentences").alias("mean_sentences"), F.grouping_id().alias("_g"))
    return r.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("language"))
                    .alias("scope"), F.col("n_docs").cast("long"), "mean_tokens",
                    "min_tokens", "max_tokens", "mean_sentences")


def token_rows(docs: DataFrame, col: str, *keys: str) -> DataFrame:
    """(keys, term): a row for each entry of the list ``col``.

    A plain ``explode`` makes Spark add a filter on empty lists, which works
    out a derived list a second time.
    """
    return docs.select(*keys, F.posexplode_outer(col).alias("_at", "term")).filter("_at is not null").drop("_at")


def term_counts(processed: DataFrame, col: str = "tokens") -> DataFrame:
    """(term, count) over all papers, repeats counted."""
    return token_rows(processed, col).groupBy("term") \
        .agg(F.count(F.lit(1)).alias("count"))


def vocabulary(processed: DataFrame, top: int = 1000, col: str = "tokens") -> DataFrame:
    """The ``top`` terms by count (ties by term), with vocabulary size and total tokens."""
    counts = cut_lineage(term_counts(processed, col))
    s = counts.agg(F.count(F.lit(1)).alias("v"), F.sum("count").alias("t")).first()
    best = counts.orderBy(F.col("count").desc(), F.col("term").asc()).limit(int(top))
    from pyspark.sql import Window
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("count").desc(), F.col("term").asc())).cast("int"))
    return ranked.select("rank", "term", F.col("count").cast("long"),
                         F.lit(s["v"] or 0).cast("long").alias("vocab_size"),
                         F.lit(s["t"] or 0).cast("long").alias("total_tokens"))

"""Training dialogues from the view of every speaker.

A dialogue between several people teaches an assistant once for each of them:
that speaker's turns become the assistant's, all others speak as named users,
and only the assistant's words are learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.functions.ranking import numbered
from paperlake.session import read_table

END = "<|end|>\n"


def escaped(text: Column) -> Column:
    """``text`` with a backslash more inside every ``<|``, so that nothing said can pass for a sign of the format.

    Taking one backslash away from every ``<\\|`` gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _header(role: Column, speaker: Column, narrators: list[str]) -> Column:
    return (F.when(role == speaker, F.lit("<|assistant|>\n"))
            .when(role.isin(narrators), F.concat(F.lit("<|"), role, F.lit("|>\n")))
            .otherwise(F.concat(F.lit("<|user|>"), escaped(F.translate(role, "\r\n", "  ")), F.lit("\n"))))


def _repeated_turns(placed: DataFrame, most_turns: int, context_turns: int, narrators: list[str]) -> DataFrame:
    """The turns that parts of a long conversation repeat from earlier ones.

    Each part repeats the last ``most_turns`` narrator turns before it and
    those of others among the last ``context_turns`` turns.
    """
    long = placed.filter("last > 0")
    told = numbered(long.filter(F.col("role").isin(narrators)).withColumnRenamed("number", "at"), F.col("at"))
    # A narrator's turn is repeated until most_turns later ones have come.
    later = told.select((F.col("number") - most_turns).alias("number"), F.col("conversation").alias("of"),
                        F.col("part").alias("until"))
    same = (told["number"] == later["number"]) & told["conversation"].eqNullSafe(later["of"])
    told = (told.join(later, same, "left").withColumn("until", F.coalesce("until", "last")).filter("until > part")
            .select("conversation", F.explode(F.sequence(F.col("part") + 1, F.col("until"))).alias("part"),
                    F.col("at").alias("number"), "role", "text"))
    recent = long.filter(~F.col("role").isin(narrators) & (F.col("part") < F.col("last"))
                         & (F.col("nth") >= most_turns - context_turns))
    return told.unionByName(recent.select("conversation", (F.col("part") + 1).alias("part"), "number", "role", "text"))


def _in_parts(turns: DataFrame, most_turns: int, context_turns: int, narrators: list[str]) -> DataFrame:
    """(conversation, part, turns) with at most ``most_turns`` new turns in a part."""
    ordered = numbered(turns, F.col("conversation"), F.col("turn"), F.col("role"), F.col("text"))
    begins = ordered.groupBy(F.col("conversation").alias("of")).agg(
        F.min("number").alias("begin"), F.max("number").alias("end"))
    place = F.col("number") - F.col("begin")
    placed = (ordered.join(begins, F.col("conversation").eqNullSafe(F.col("of")))
              .select("conversation", F.floor(place / most_turns).alias("part"), (place % most_turns).alias("nth"),
                      F.floor((F.col("end") - F.col("begin")) / most_turns).alias("last"), "number", "role", "text"))
    repeated = _repeated_turns(placed, most_turns, min(context_turns, most_turns), narrators)
    return (placed.select("conversation", "part", "number", "role", "text", F.lit(True).alias("new"))
            .unionByName(repeated.withColumn("new", F.lit(False))).groupBy("conversation", "part")
            .agg(F.array_sort(F.collect_list(F.struct("number", "role", "text", "new"))).alias("turns")))


def rotate_speakers(turns: DataFrame, most_turns: int | None = None, context_turns: int = 32, narrators: tuple[str, ...] = ("system",),
                    conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """One row for each conversation and speaker, with the spans to learn.

    Returns ``conversation_col``, ``part``, ``speaker``, ``rendered``,
    ``learned`` (an array of character spans ``begin``, ``end`` of the
    rendered text: the speaker's words with their end sign) and ``n_turns``.
    ``narrators`` keep their own role and are no speakers.

    Every speaker gets the whole conversation as part 0. With ``most_turns``,
    a longer one goes on in further parts, for models that read no more at
    once; a part is rendered for those who speak in it.
    Later parts begin with the narrators' turns so far (the last
    ``most_turns`` of them) and what else was said in the ``context_turns``
    turns before; these are not learned again and not part of ``n_turns``.
    Turns of equal number are ordered by role and text. A null role speaks as
    "unknown", a null text is empty, and null conversation ids form one
    conversation. Repeated rows are turns of their own. Signs of the format
    inside texts and names are escaped. Other columns are ignored.
    """
    turns = turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
                         F.coalesce(F.col(role_col), F.lit("unknown")).alias("role"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keep = list(narrators)
    if most_turns is None:
        turn = F.struct("turn", "role", "text", F.lit(True).alias("new"))
        parts = turns.groupBy("conversation").agg(F.lit(0).cast("long").alias("part"), F.array_sort(F.collect_list(turn)).alias("turns"))
    else:
        parts = _in_parts(turns, most_turns, context_turns, keep)
    new = F.filter("turns", lambda t: t.new)
    speakers = F.array_except(F.array_distinct(new.role), F.array(*[F.lit(n) for n in keep]).cast("array<string>"))
    views = parts.withColumn("speaker", F.explode(speakers)).withColumn("said", F.transform("turns", lambda t: F.struct(
        _header(t.role, F.col("speaker"), keep).alias("header"), F.concat(escaped(t.text), F.lit(END)).alias("body"),
        (t.new & (t.role == F.col("speaker"))).alias("own"))))
    spans = F.aggregate(
        "said", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans")),
        lambda acc, s: F.struct(
            (acc.at + F.length(s.header) + F.length(s.body)).alias("at"),
            F.when(s.own, F.concat(acc.spans, F.array(F.struct(
                (acc.at + F.length(s.header)).alias("begin"),
                (acc.at + F.length(s.header) + F.length(s.body)).alias("end"))))).otherwise(acc.spans).alias("spans")))
    return views.select(
        F.col("conversation").alias(conversation_col), "part", "speaker",
        F.array_join(F.transform("said", lambda s: F.concat(s.header, s.body)), "").alias("rendered"),
        spans.spans.alias("learned"), F.size(new).alias("n_turns"))


def speaker_views(spark, folder: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return rotate_speakers(read_table(spark, folder, "conversations"))

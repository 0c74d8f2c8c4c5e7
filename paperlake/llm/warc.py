"""Web archives: writing pages as WARC records and reading them back.

Archives are plain text files of records laid end to end, so Spark's text
writer and reader carry them on any file system. Readers of different byte
ranges see only where the record sign stands, and a page may contain that sign
itself. Each candidate therefore names the offset where its successor would
begin, and pointer jumping from the start of the file keeps those that the
chain of records really reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlake.session import fresh_table, read_table, run_folder

SIGN = "WARC/1.0\r\n"
CLOSE = "\r\n\r\n"


def write_warc(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write ``pages (id, uri, payload)`` as WARC files below ``path``.

    ``payload`` is a string or binary; null is empty. Of equal payloads of at
    least ``least_bytes`` bytes, the page with the largest id becomes a
    response and the others short records that revisit it.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("id").cast("string").alias("name"), "id", "uri", payload.alias("payload"),
                         F.sha1(payload).alias("digest"))
    large = fresh_table(pages.filter(F.length("payload") >= least_bytes).select("id", "digest"))
    latest = large.groupBy("digest").agg(F.max("id").alias("latest"), F.count("*").alias("n")).filter("n > 1")
    again = fresh_table(large.join(latest, "digest").filter("id != latest").select(
        F.col("id").alias("of"), F.col("digest").alias("like"), F.col("latest").cast("string")))
    pages = pages.join(again, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("like")), "left")
    first = F.col("latest").isNull()
    body = F.when(first, F.col("payload").cast("string")).otherwise("")
    lines = F.concat_ws(
        "\r\n", F.concat(F.lit("WARC-Type: "), F.when(first, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce("name", F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("uri", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("latest"), F.lit(">")),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)))
    pages.select(F.concat(F.lit(SIGN), lines, F.lit(CLOSE), body).alias("value")).write.option(
        "lineSep", CLOSE).text(path)


def _headers(piece: bytes) -> tuple[dict[str, str], int] | None:
    """Header fields and their length, if a record can begin like this."""
    end = piece.find(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in piece[:max(end, 0)].decode("utf-8", "replace").split("\r\n")
                  if ": " in line)
    return (fields, end + 4) if end >= 0 and fields.get("Content-Length", "").isdigit() else None


def _places(batches: Iterator[pa.RecordBatch], keep_bytes: bool) -> Iterator[pa.RecordBatch]:
    """Offset of each piece inside its byte range, and the size of the record that it may begin."""
    at: dict[tuple[str, int], int] = {}
    for batch in batches:
        offsets, sizes, records = [], [], []
        for piece, *block in zip(*(batch.column(c).to_pylist() for c in ("piece", "file", "block"))):
            block = tuple(block)
            offsets.append(at.get(block, 0))
            sizes.append(len(piece) + len(SIGN))
            at[block] = offsets[-1] + sizes[-1]
            head = _headers(piece)
            records.append(head and len(SIGN) + head[1] + int(head[0]["Content-Length"]) + len(CLOSE))
        out = {"file": batch.column("file"), "block": batch.column("block"), "offset": pa.array(offsets, pa.int64()),
               "size": pa.array(sizes, pa.int64()), "record": pa.array(records, pa.int64())}
        yield pa.record_batch(out | ({"piece": batch.column("piece")} if keep_bytes else {}))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for record in batch.column("record").to_pylist():
            fields, begin = _headers(record)
            payload = record[begin:begin + int(fields["Content-Length"])]
            rows.append({
                "record_id": fields.get("WARC-Record-ID"), "record_type": fields.get("WARC-Type"),
                "uri": fields.get("WARC-Target-URI"), "refers_to": fields.get("WARC-Refers-To"), "payload": payload,
                "stated_digest": fields.get("WARC-Payload-Digest"), "digest": hashlib.sha1(payload).hexdigest()})
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [(c, pa.binary() if c == "payload" else pa.string()) for c in RECORD_COLUMNS]))


RECORD_COLUMNS = ("record_id", "record_type", "uri", "refers_to", "payload", "stated_digest", "digest")


def reachable(links: DataFrame) -> DataFrame:
    """The rows ``(file, at)`` of ``links (file, at, next)`` that the chain from offset 0 of each file reaches.

    Each round doubles how far the pointers jump, so a file of n records
    takes about log2(n) rounds.
    """
    places = links.select("file", "at")
    reached = places.filter("at = 0")
    jumps = fresh_table(links.join(places.withColumnRenamed("at", "next"), ["file", "next"], "left_semi"))
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = fresh_table(reached.unionByName(further).distinct())
        second = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("last"))
        jumps = fresh_table(jumps.join(second, ["file", "next"]).select("file", "at", F.col("last").alias("next")))
    return reached


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed WARC files below ``path``.

    Returns ``record_id``, ``record_type``, ``uri``, ``refers_to``,
    ``payload``, ``stated_digest`` and ``digest`` (SHA-1 of the payload read).
    Bytes before the first record, and after a record whose length is wrong,
    are skipped.
    """
    pieces = spark.read.option("lineSep", SIGN).text(path).select(
        F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))
    fields = "file string, block long, offset long, size long, record long"
    found = fresh_table(pieces.mapInArrow(lambda it: _places(it, False), fields))
    # The pieces of all ranges fill the file, so a range begins where the sizes before it end.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = fresh_table(found.groupBy("file", "block").agg(F.sum("size").alias("bytes")).select(
        "file", "block", (F.coalesce(F.sum("bytes").over(before), F.lit(0)) - len(SIGN)).alias("base")))
    at = (F.col("base") + F.col("offset")).alias("at")
    found = found.join(bases, ["file", "block"]).select("file", at, "size", "record").filter("at >= 0")
    links = fresh_table(found.filter("record is not null").select("file", "at", (F.col("at") + F.col("record")).alias("next")))
    real = reachable(links).withColumn("real", F.lit(True))

    # Pieces of a page that holds the sign belong to the last real record before them.
    owner = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stray = found.join(real, ["file", "at"], "left").withColumn(
        "owner", F.max(F.when(F.col("real"), F.col("at"))).over(owner))
    parts = stray.filter("real is null").select("file", "at", "owner")
    parts = fresh_table(parts.unionByName(parts.filter("owner is not null").select("file", F.col("owner").alias("at"), "owner")
                                          .distinct()))
    placed = (pieces.mapInArrow(lambda it: _places(it, True), fields + ", piece binary").join(bases, ["file", "block"])
              .select("file", at, "piece").filter("at >= 0"))
    whole = placed.join(parts, ["file", "at"], "left_anti").select(F.col("piece").alias("record"))
    joined = (placed.join(parts.filter("owner is not null"), ["file", "at"]).groupBy("file", "owner")
              .agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"))
              .select(F.aggregate(
                  F.slice("pieces.piece", 2, F.size("pieces")), F.col("pieces.piece")[0],
                  lambda acc, piece: F.concat(acc, F.lit(SIGN.encode()), piece)).alias("record")))
    kinds = ", ".join(f"{c} {'binary' if c == 'payload' else 'string'}" for c in RECORD_COLUMNS)
    return whole.unionByName(joined).mapInArrow(_parsed, kinds)


def archive_report(spark, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and say what each record holds."""
    path = run_folder(spark, "warc")
    write_warc(read_table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload")), path)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"<urn:page:(.*)>", 1).try_cast("long")

    records = read_warc(spark, path).select(
        page("record_id").alias("page_id"), F.length("payload").cast("long").alias("size"), "digest",
        F.substring_index("stated_digest", ":", -1).alias("stated"), "record_type", page("refers_to").alias("refers_to"))
    records = fresh_table(records)
    full = records.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("size").alias("full"))
    first = records.filter("record_type = 'response'").select(
        "page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    again = records.filter("record_type = 'revisit'").join(full, "refers_to").select(
        "page_id", F.col("full").alias("payload_bytes"), F.col("stated").alias("payload_digest"), "record_type", "refers_to")
    return first.unionByName(again)

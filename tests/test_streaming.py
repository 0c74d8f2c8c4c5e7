"""The feed upsert gives the same table after a stop and restart as a single
batch fold over all rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from paperlake.streaming import feed_upsert as fu

SCHEMA = ("entry_id string, fetch_category string, title string, summary string, "
          "categories array<string>, published timestamp, updated timestamp, fetched_at timestamp")


def ts(day):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day)


WAVE1 = [
    ("http://x.org/abs/2001.001v1", "cs.CL", "Old title", "s1", ["cs.CL"], ts(0), ts(0), ts(1)),
    ("http://x.org/abs/2001.001v2", "cs.LG", None, "s2", ["cs.LG", "cs.CL"], ts(0), ts(3), ts(4)),
    ("http://x.org/abs/2001.002v1", "cs.IR", "B", "b", ["cs.IR"], ts(1), ts(1), ts(2)),
]
WAVE2 = [
    # a late copy of v2 fetched under another category, and an exact repeat
    ("http://x.org/abs/2001.001v2", "cs.AI", "Late", "s2", ["cs.AI"], ts(0), ts(3), ts(400)),
    ("http://x.org/abs/2001.002v1", "cs.IR", "B", "b", ["cs.IR"], ts(1), ts(1), ts(2)),
    ("http://x.org/abs/2001.003v1", "cs.CV", "", "", ["cs.CV"], ts(2), ts(2), ts(2)),
]


def test_restart_gives_the_batch_result(spark):
    work = tempfile.mkdtemp(prefix="upsert-test-")
    src, target, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    spark.createDataFrame(WAVE1, SCHEMA).coalesce(1).write.parquet(f"{src}/a")
    fu.run_upsert(spark, f"{src}/a", schema, target, ckpt)
    first = {r["base_id"]: r for r in fu.read_target(spark, target).collect()}
    assert first["2001.001"]["version"] == 2 and first["2001.001"]["n_rows"] == 2

    spark.createDataFrame(WAVE2, SCHEMA).coalesce(1).write.parquet(f"{src}/b")
    # restart over a source that now holds both waves; wave 1 must not count twice
    spark.read.parquet(f"{src}/b").write.mode("append").parquet(f"{src}/a")
    fu.run_upsert(spark, f"{src}/a", schema, target, ckpt)
    fu.run_upsert(spark, f"{src}/a", schema, target, ckpt)   # a no-op rerun
    got = sorted(tuple(r) for r in fu.read_target(spark, target).collect())

    everything = spark.createDataFrame(WAVE1 + WAVE2, SCHEMA)
    want = sorted(tuple(r) for r in fu.final_table(fu._partial(everything)).collect())
    assert got == want
    row = {r[0]: r for r in got}["2001.001"]
    # highest version wins, ties by latest fetch: the late copy's title
    assert row[1] == 2 and row[2] == "Late" and row[8] == 3
    assert row[4] == ["cs.AI", "cs.CL", "cs.LG"]

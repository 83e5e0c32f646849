"""Streaming jobs stopped after a first wave of files and restarted from
their checkpoint on a second wave agree with the batch operators on all rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from mailsift.operators.duplicates import surplus_duplicates
from mailsift.operators.selection import distinct_messages, filter_mailbox
from mailsift.plans.jobs import select_candidates
from mailsift.plans.rules import DEFAULT_DELETE
from mailsift.streaming import jobs
from tests.fixture import fixture_tables

# Message ids of the first wave; the rest arrive later, with a repeat of
# row 1.  Row 8 shares its logical email with row 9 and arrives after it, so
# the kept copy of that email changes on restart.
FIRST_WAVE = [1, 2, 3, 4, 5, 6, 7, 9, 14]


def _land(df, folder: str) -> None:
    df.write.mode("append").parquet(os.path.join(folder, "messages.parquet"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_restart_resumes_without_loss_or_repeats(spark):
    t = fixture_tables(spark, stores=("a", "b"), pending={"b": 1})
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="streams-")
    runs = {name: jobs.StreamRun(f"{work}/{name}/checkpoint", f"{work}/{name}/output")
            for name in ("counts", "surplus", "drain")}
    first = t.messages.where(F.col("message_id").isin(FIRST_WAVE))
    second = t.messages.where(~F.col("message_id").isin(FIRST_WAVE)).unionByName(
        t.messages.where(F.col("message_id") == 1)
    )
    for wave in (first, second):
        _land(wave, landing)
        jobs.mailbox_counts_stream(jobs.table_stream(spark, landing, "messages"), runs["counts"])
        jobs.surplus_stream(jobs.table_stream(spark, landing, "messages"), t.mailboxes, "%INBOX%",
                            runs["surplus"])
        jobs.drain_stream(jobs.table_stream(spark, landing, "messages"), t, DEFAULT_DELETE, runs["drain"])

    all_rows = distinct_messages(t.messages)
    counts = all_rows.groupBy("store_id", "mailbox_id").agg(F.count(F.lit(1)).cast("long").alias("messages"))
    got_counts = jobs.latest_counts(spark, runs["counts"], ["store_id", "mailbox_id"], "messages")
    assert _rows(got_counts, ["store_id", "mailbox_id", "messages"]) == \
        _rows(counts, ["store_id", "mailbox_id", "messages"])

    want_surplus = surplus_duplicates(distinct_messages(filter_mailbox(t.messages, t.mailboxes, "%INBOX%")))
    got_surplus = jobs.current_surplus(spark, runs["surplus"])
    assert _rows(got_surplus, ["store_id", "message_id"]) == _rows(want_surplus, ["store_id", "message_id"])
    assert ("a", 9) in _rows(got_surplus, ["store_id", "message_id"])

    cols = ["store_id", "message_id", "from_mailbox_id", "to_mailbox_id", "status"]
    want_drain = select_candidates(t, DEFAULT_DELETE).withColumnRenamed("mailbox_id", "from_mailbox_id")
    got_drain = spark.read.parquet(runs["drain"].output)
    assert _rows(got_drain, cols) == _rows(want_drain, cols)
    assert got_drain.count() == got_drain.select("store_id", "message_id").distinct().count()
    assert got_drain.where(F.col("store_id") == "b").count() == 0
    assert got_drain.where(F.col("store_id") == "a").count() > 0


def test_messages_of_a_blocked_store_are_handled_once_it_is_ready(spark):
    t = fixture_tables(spark, stores=("a", "b"), pending={"b": 1})
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="streams-")
    run = jobs.StreamRun(f"{work}/checkpoint", f"{work}/output")
    synced = t.replace(local_message_actions=t.local_message_actions.where(F.lit(False)))

    def handled(store):
        rows = spark.read.parquet(run.output).where(F.col("store_id") == store)
        return sorted(r.message_id for r in rows.collect())

    _land(t.messages, landing)
    jobs.drain_stream(jobs.table_stream(spark, landing, "messages"), t, DEFAULT_DELETE, run)
    assert handled("a") == [1, 2, 3, 6, 8, 9] and handled("b") == []
    for _ in range(2):  # another run must not repeat them
        jobs.drain_stream(jobs.table_stream(spark, landing, "messages"), synced, DEFAULT_DELETE, run)
        assert handled("a") == handled("b") == [1, 2, 3, 6, 8, 9]


def test_redundant_copies_are_read_without_the_old_copies(spark):
    t = fixture_tables(spark, stores=("a",))
    inbox = filter_mailbox(t.messages, t.mailboxes, "%INBOX%").where("global_message_id is not null").first()
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="streams-")
    run = jobs.StreamRun(f"{work}/checkpoint", f"{work}/output")
    waves = [([70, 71], [71]), ([60, 72], [70, 71, 72]), ([73], [70, 71, 72, 73]), ([73, 50, 40], [50, 60, 70, 71, 72, 73])]
    for ids, surplus in waves:  # each copy of one email, lower ids coming late
        copies = spark.createDataFrame([{**inbox.asDict(), "message_id": i} for i in ids], t.messages.schema)
        _land(copies, landing)
        jobs.surplus_stream(jobs.table_stream(spark, landing, "messages"), t.mailboxes, "%INBOX%", run)
        found = jobs.current_surplus(spark, run)
        assert sorted(r.message_id for r in found.collect()) == surplus
        assert all("/surplus/" in path for path in found.inputFiles())
    last = max(int(name) for name in os.listdir(f"{run.checkpoint}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):  # as if the run had ended before its last commit
        os.remove(f"{run.checkpoint}/commits/{name}")
    jobs.surplus_stream(jobs.table_stream(spark, landing, "messages"), t.mailboxes, "%INBOX%", run)
    assert sorted(r.message_id for r in jobs.current_surplus(spark, run).collect()) == waves[-1][1]

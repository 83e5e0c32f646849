"""Incremental jobs on message and pending-change streams.

Sources are Parquet files landing in a folder (or one file); all state lives
in the checkpoint folder, so a restarted run continues where the last one
stopped.  Sinks are exactly-once: either Spark's file sink (its commit log
decides which files belong to the output) or ``foreachBatch`` writing one
folder per micro-batch id with ``overwrite``, so a replayed micro-batch
replaces its own output instead of adding to it.

* ``mailbox_counts_stream`` / ``pending_actions_stream`` - running counts:
  streaming de-duplication on the row identity, then a streaming aggregate
  in update mode.  Each micro-batch writes the groups it changed; the
  current value of a group is its largest count written so far (counts
  only grow).
* ``surplus_stream`` - keeps the set of redundant copies current: each
  micro-batch adds the copies that became redundant with it.
* ``drain_stream`` - applies a criteria rule to arriving messages against
  static lookups; the folder decision, scope and gate are those of the
  batch job.
* ``file_stream`` - files arriving messages by all saved rules at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.config import RECOMMENDED_CONF, new_work_dir
from mailsift.operators.reports import blocked_stores
from mailsift.operators.selection import filter_sender, filter_subject, scope_folders
from mailsift.plans.filing import file_messages, resolve_filing_rules
from mailsift.plans.jobs import folder_plan
from mailsift.plans.rules import Rule
from mailsift.sources.tables import MAIL_TABLES, MailTables


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its state and writes its output."""

    checkpoint: str
    output: str

    @property
    def waiting(self) -> str:
        """Messages set aside because their store was blocked."""
        return f"{self.output}-waiting"


def table_stream(
    spark: SparkSession, root: str, name: str, bytes_per_trigger: int = 8 << 30
) -> DataFrame:
    """Stream the files of one table (``root/name.parquet``, a file or a
    folder of part files) with its declared schema.

    The path is written as a one-character glob so the same call works for a
    single file and for a folder that keeps receiving files.  A micro-batch
    takes files of about ``bytes_per_trigger`` together.
    """
    reader = spark.readStream.schema(MAIL_TABLES[name]).option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")


#: Keeps growing state, such as every row seen, on disk instead of in memory.
_STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"])


def _run(writer, run: StreamRun) -> None:
    SparkSession.active().conf.set(*_STATE_STORE)
    query = writer.option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _per_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


# ------------------------------------------------------------------ running counts


def mailbox_counts_stream(messages: DataFrame, run: StreamRun) -> None:
    """Maintain distinct-message counts per (store_id, mailbox_id)."""
    counts = (
        messages.dropDuplicates(["store_id", "message_id"])
        .groupBy("store_id", "mailbox_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(_per_batch(run.output)), run)


def pending_actions_stream(actions: DataFrame, run: StreamRun) -> None:
    """Maintain distinct pending changes per store and lower-cased kind."""
    counts = (
        actions.dropDuplicates(["store_id", "action_id"])
        .groupBy("store_id", F.lower("action_type").alias("action_kind"))
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(_per_batch(run.output)), run)


def latest_counts(spark: SparkSession, run: StreamRun, keys: list[str], value: str) -> DataFrame:
    """Current value of each group from the per-batch updates written."""
    updates = spark.read.parquet(run.output)
    return updates.groupBy(*keys).agg(F.max(value).cast("long").alias(value))


# ------------------------------------------------------------------ redundant copies


def surplus_stream(messages: DataFrame, mailboxes: DataFrame, pattern: str, run: StreamRun) -> None:
    """Keep the set of redundant copies current as rows arrive.

    The kept copy of an email is the one with the lowest id so far.  That id
    only falls, so a copy once redundant stays so, and the set only grows.
    Each micro-batch of new distinct scope copies (streaming de-duplication
    on the row identity, state in the checkpoint) writes, under its batch id:

    * ``output/keepers``: the kept copy of every email for which it changed,
      with the copy kept before;
    * ``output/surplus``: new copies that are not kept, and copies that a
      lower id has just replaced.

    Of earlier batches only ``keepers`` is read, never the copies, and a
    repeated micro-batch finds the same keepers as the first time.
    """
    copies = (
        messages.join(scope_folders(mailboxes, pattern), ["store_id", "mailbox_id"], "left_semi")
        .where(F.col("global_message_id").isNotNull())
        .dropDuplicates(["store_id", "message_id"])
        .select("store_id", "global_message_id", "message_id")
    )

    email = ["store_id", "global_message_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        def kept(frame: DataFrame, name: str) -> DataFrame:
            path = f"{run.output}/{name}/batch_id={batch_id}"
            frame.write.mode("overwrite").parquet(path)
            return frame.sparkSession.read.schema(frame.schema).parquet(path)

        new = kept(batch, "copies")
        lowest = new.groupBy(*email).agg(F.min("message_id").alias("message_id"))
        if batch_id:
            earlier = batch.sparkSession.read.parquet(f"{run.output}/keepers").where(F.col("batch_id") < batch_id)
            earlier = earlier.join(lowest, email, "left_semi").groupBy(*email).agg(F.min("message_id").alias("replaced_id"))
            lowest = lowest.join(earlier, email, "left")
        else:
            lowest = lowest.withColumn("replaced_id", F.lit(None).cast("bigint"))
        keepers = kept(lowest.where("replaced_id is null or message_id < replaced_id"), "keepers")
        # Compared by row identity, never by the email, which may have very many copies.
        row = ["store_id", "message_id"]
        replaced = keepers.where("replaced_id is not null").select("store_id", F.col("replaced_id").alias("message_id"))
        kept(new.join(keepers, row, "left_anti").select(*row).unionByName(replaced), "surplus")

    _run(copies.writeStream.outputMode("append").foreachBatch(write), run)


def current_surplus(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Redundant copies as of the last completed micro-batch:
    (store_id, message_id)."""
    return spark.read.parquet(f"{run.output}/surplus").select("store_id", "message_id")


# ------------------------------------------------------------------ applying rules


#: Batch number of messages that had to wait for their store.
RESUMED = -1


def _run_gated(
    decided: DataFrame, decide_again: Callable[[DataFrame], DataFrame], blocked: DataFrame, run: StreamRun
) -> None:
    """Write what was decided about arriving messages, one row for each.

    Rows of blocked stores are set aside.  When the stream has caught up, those
    whose store has become ready since are decided again.  The order matters:
    a stream that was stopped before it noted a batch as done repeats it first,
    and then no row of that batch is both written and still set aside.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for how, path in (("left_semi", run.waiting), ("left_anti", run.output)):
            batch.join(blocked, "store_id", how).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        batch.unpersist()

    single = decided.dropDuplicates(["store_id", "message_id"])
    _run(single.writeStream.outputMode("append").foreachBatch(write), run)

    spark, schema, resumed = decided.sparkSession, decided.schema, f"{run.output}/batch_id={RESUMED}"
    for path in (resumed, f"{run.waiting}/batch_id={RESUMED}"):  # so that both folders can be read
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    waiting, done = (spark.read.schema(schema).parquet(path) for path in (run.waiting, resumed))
    due = waiting.select(*decided.columns).join(blocked, "store_id", "left_anti").join(done, ["store_id", "message_id"], "left_anti")
    decide_again(due).select(*decided.columns).write.mode("append").parquet(resumed)


def drain_stream(messages: DataFrame, tables: MailTables, rule: Rule, run: StreamRun) -> None:
    """Apply a delete or move rule to arriving messages.

    Matching messages of blocked stores wait until a later run finds their
    store ready.  Output rows: (store_id, message_id, from_mailbox_id,
    to_mailbox_id, status), one for each message, also after a stop or a
    repeated batch.
    """
    rule.validate()
    if rule.job == "deduplicate":
        raise ValueError("deduplication keeps the lowest id, which needs the whole scope; use the batch job")
    lma, addresses = tables.require("local_message_actions", "addresses")
    plan = folder_plan(tables, rule, gate=False).withColumnRenamed("mailbox_id", "from_mailbox_id")
    arrived = messages.withColumnRenamed("mailbox_id", "from_mailbox_id")
    picked = filter_sender(arrived.join(plan, ["store_id", "from_mailbox_id"]), addresses, rule.sender)
    if rule.subject is not None:
        subjects, = tables.require("subjects")
        picked = filter_subject(picked, subjects, rule.subject)

    def decide_again(due: DataFrame) -> DataFrame:
        return due.drop("to_mailbox_id", "status").join(plan, ["store_id", "from_mailbox_id"])

    actions = picked.select("store_id", "message_id", "from_mailbox_id", "to_mailbox_id", "status")
    _run_gated(actions, decide_again, blocked_stores(lma), run)


def file_stream(messages: DataFrame, tables: MailTables, rules: DataFrame, run: StreamRun) -> None:
    """File arriving messages by a table of saved rules: the first rule able to
    move a message does so, once.

    Messages of blocked stores wait as in ``drain_stream`` and are judged by
    the rules of the run that finds their store ready.  Output rows:
    (store_id, message_id, mailbox_id, sender_id, subject_id, rule_id,
    to_mailbox_id), where ``mailbox_id`` is the folder before.
    """
    lma, = tables.require("local_message_actions")
    # Stored once for all micro-batches of this run.
    resolved = resolve_filing_rules(tables, rules, gate=False).written(new_work_dir(messages.sparkSession, "filing-rules"))
    arrived = messages.select("store_id", "message_id", "mailbox_id", "sender_id", "subject_id")

    def decide_again(due: DataFrame) -> DataFrame:
        return file_messages(due.select(*arrived.columns), resolved)

    _run_gated(file_messages(arrived, resolved), decide_again, blocked_stores(lma), run)

"""Named streaming queries over a folder of mail tables.

Each function streams a table of ``root`` to the end (``availableNow``),
with a fresh checkpoint and output folder under the session's checkpoint
root, and returns the final result read back.  Pointed at a folder that
keeps receiving files with a kept ``StreamRun``, the same jobs in
``mailsift.streaming.jobs`` resume where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.config import new_work_dir
from mailsift.plans.rules import DEFAULT_DELETE
from mailsift.sources.tables import load_mail_tables
from mailsift.streaming import jobs


def _run_dirs(spark: SparkSession, label: str) -> jobs.StreamRun:
    base = new_work_dir(spark, label)
    return jobs.StreamRun(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def streaming_mailbox_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct-message counts per folder id, NULL id included."""
    run = _run_dirs(spark, "mailbox-counts")
    jobs.mailbox_counts_stream(jobs.table_stream(spark, root, "messages"), run)
    return jobs.latest_counts(spark, run, ["store_id", "mailbox_id"], "messages")


def pending_actions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Pending sync work per store and action kind, from the change stream."""
    run = _run_dirs(spark, "pending-actions")
    jobs.pending_actions_stream(jobs.table_stream(spark, root, "local_message_actions"), run)
    return jobs.latest_counts(spark, run, ["store_id", "action_kind"], "pending")


def incremental_surplus_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Redundant copies of the '%INBOX%' scope, kept current as rows arrive."""
    run = _run_dirs(spark, "surplus")
    tables = load_mail_tables(spark, root, ["mailboxes"])
    jobs.surplus_stream(jobs.table_stream(spark, root, "messages"), tables.mailboxes, "%INBOX%", run)
    return jobs.current_surplus(spark, run)


def drain_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The default delete rule applied to the message stream."""
    run = _run_dirs(spark, "drain")
    tables = load_mail_tables(spark, root, ["mailboxes", "addresses", "local_message_actions"])
    jobs.drain_stream(jobs.table_stream(spark, root, "messages"), tables, DEFAULT_DELETE, run)
    return spark.read.parquet(run.output).select(
        "store_id", "message_id", "from_mailbox_id", "to_mailbox_id", "status"
    )


def file_arriving_mail(spark: SparkSession, root: str) -> DataFrame:
    """Every message goes where the first saved rule able to move it says."""
    run = _run_dirs(spark, "filing")
    tables = load_mail_tables(spark, root, ["mailboxes", "addresses", "subjects", "local_message_actions", "cleanup_rules"])
    jobs.file_stream(jobs.table_stream(spark, root, "messages"), tables, tables.cleanup_rules, run)
    return spark.read.parquet(run.output).select(
        "store_id", "message_id", "rule_id", F.col("mailbox_id").alias("from_mailbox_id"), "to_mailbox_id"
    )

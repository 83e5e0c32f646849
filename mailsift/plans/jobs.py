"""End-to-end cleanup jobs: gate → select → batch → resolve → apply.

One job is one lazy DataFrame plan over one snapshot of the tables:

1. **Gate.** Stores with changes waiting to sync are left out entirely.
   For deduplicate rules, stores whose scope covers their own destination
   folder are refused as well (a trashed copy could otherwise be kept while
   the last live copy is trashed).
2. **Folder plan.** On ``mailboxes`` alone: which folders are in scope and,
   per folder, the status and target a candidate there gets (see
   ``operators.actions``).
3. **Select.** ``messages`` is joined once to the folder plan on
   ``(store_id, mailbox_id)`` - that single join applies the scope, the gate
   and the move decision - then filtered by sender/subject (semi-joins) or
   reduced to surplus copies.
4. **Batch.** Candidates are numbered per store without a per-store task
   (``operators.ordering``) and cut into batches of 50.
5. **Apply.** The new snapshot re-points moved rows; dry runs leave it as
   it was.

``write_job`` publishes a result: the action table first, then the snapshot
derived from the written actions, the summary and finally a completion
manifest, into a version folder that must not exist yet.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.config import new_work_dir, stored
from mailsift.functions.patterns import like
from mailsift.operators.actions import apply_moves, folder_targets, reverse_moves
from mailsift.operators.batches import BATCH_SIZE, assign_batches
from mailsift.operators.duplicates import surplus_duplicates
from mailsift.operators.reports import blocked_stores, run_summary, store_universe
from mailsift.operators.selection import filter_sender, filter_subject, messages_by_id
from mailsift.plans.rules import Rule
from mailsift.sources.tables import MailTables

CANDIDATE_COLUMNS = ["store_id", "message_id", "mailbox_id", "to_mailbox_id", "status"]
JOB_ACTION_COLUMNS = ["store_id", "message_id", "from_mailbox_id", "to_mailbox_id", "batch_no", "status"]


@dataclass(frozen=True)
class JobResult:
    rule: Rule
    actions: DataFrame
    messages: DataFrame
    summary: DataFrame
    refused: DataFrame
    before: DataFrame  # distinct input rows the snapshot is derived from
    tables: MailTables
    candidates: DataFrame
    batch_size: int

    def summary_of(self, actions: DataFrame) -> DataFrame:
        """The per-store summary computed from (written) action rows."""
        return job_summary(self.tables, self.rule, actions)


def refused_stores(mailboxes: DataFrame, rule: Rule) -> DataFrame:
    """Stores where a deduplicate rule's destination folder is in its own
    scope; empty for other jobs."""
    if rule.job != "deduplicate":
        return mailboxes.select("store_id").where(F.lit(False))
    return (
        mailboxes.where(
            (F.col("account_number") == rule.account)
            & (F.col("name") == rule.destination)
            & like("url", rule.mailbox_like)
        )
        .select("store_id")
        .distinct()
    )


def folder_plan(tables: MailTables, rule: Rule, gate: bool = True) -> DataFrame:
    """Scope folders of the stores the rule may run on, with the status and
    target a candidate in each would get: (store_id, mailbox_id, status,
    to_mailbox_id)."""
    mailboxes, = tables.require("mailboxes")
    if rule.store_id is not None:
        mailboxes = mailboxes.where(F.col("store_id") == rule.store_id)
    targets = folder_targets(mailboxes, rule.source, rule.destination, rule.account)
    scope = mailboxes.where(like("url", rule.mailbox_like)).select("store_id", "mailbox_id")
    plan = targets.join(scope, ["store_id", "mailbox_id"], "left_semi")
    if gate:
        lma, = tables.require("local_message_actions")
        plan = plan.join(blocked_stores(lma), "store_id", "left_anti")
    return plan.join(refused_stores(mailboxes, rule), "store_id", "left_anti")


def select_candidates(tables: MailTables, rule: Rule, gate: bool = True, folders: DataFrame | None = None) -> DataFrame:
    """Distinct candidates of a rule with their folder decision: the columns
    ``CANDIDATE_COLUMNS``.  Others are left out before rows are compared, so
    they are neither read nor shuffled.  ``folders`` is the rule's stored
    ``folder_plan``, if there is one: Spark knows its size and needs no shuffle
    to join it."""
    rule.validate()
    messages, = tables.require("messages")
    scoped = messages.join(folder_plan(tables, rule, gate) if folders is None else folders, ["store_id", "mailbox_id"])
    if rule.job == "deduplicate":
        keyed = scoped.select("global_message_id", *CANDIDATE_COLUMNS).distinct()
        return surplus_duplicates(keyed).select(*CANDIDATE_COLUMNS)
    addresses, = tables.require("addresses")
    picked = filter_sender(scoped, addresses, rule.sender)
    if rule.subject is not None:
        subjects, = tables.require("subjects")
        picked = filter_subject(picked, subjects, rule.subject)
    return picked.select(*CANDIDATE_COLUMNS).distinct()


def plan_actions(tables: MailTables, rule: Rule, batch_size: int = BATCH_SIZE, gate: bool = True) -> DataFrame:
    """The action table of a rule: one row per candidate with its batch."""
    return batched_actions(select_candidates(tables, rule, gate), batch_size)


def batched_actions(candidates: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The action table of distinct candidates (``CANDIDATE_COLUMNS``)."""
    return assign_batches(candidates, batch_size).select(
        "store_id",
        "message_id",
        F.col("mailbox_id").alias("from_mailbox_id"),
        "to_mailbox_id",
        "batch_no",
        "status",
    )


def stored_actions(candidates: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """As ``batched_actions``, with the candidates written first: numbering
    them reads them twice, and they would be selected twice as well."""
    path = new_work_dir(candidates.sparkSession, "candidates")
    return batched_actions(stored(candidates, path), batch_size)


def run_job(
    tables: MailTables, rule: Rule, batch_size: int = BATCH_SIZE, candidates: DataFrame | None = None
) -> JobResult:
    """Plan a whole job.  Nothing runs until a result DataFrame is used.

    ``candidates`` (``CANDIDATE_COLUMNS``, distinct, none in stores with pending
    changes) takes the place of the rule's own selection, for jobs whose
    condition a rule can't express.
    """
    messages, mailboxes, lma = tables.require("messages", "mailboxes", "local_message_actions")
    if candidates is None:
        candidates = select_candidates(tables, rule)
    actions = batched_actions(candidates, batch_size)
    before = snapshot = messages_by_id(messages)
    if not rule.dry_run:
        snapshot = apply_moves(snapshot, actions)
    # The summary needs statuses only, not batch numbers.
    summary = job_summary(tables, rule, candidates)
    refused = refused_stores(mailboxes, rule)
    return JobResult(rule, actions, snapshot, summary, refused, before, tables, candidates, batch_size)


def job_summary(tables: MailTables, rule: Rule, actions: DataFrame) -> DataFrame:
    """Outcome and totals per store: 'blocked', then 'refused' (deduplicate
    scope covering the trash), 'no_matches', then 'dry_run' or 'done'."""
    messages, mailboxes, lma = tables.require("messages", "mailboxes", "local_message_actions")
    universe = store_universe(messages, mailboxes, lma)
    summary = run_summary(actions, universe, blocked_stores(lma), rule.dry_run)
    if rule.job != "deduplicate":
        return summary
    refused = refused_stores(mailboxes, rule).withColumn("_refused", F.lit(True))
    return summary.join(refused, "store_id", "left").select(
        "store_id",
        F.when(F.col("_refused") & (F.col("outcome") != "blocked"), F.lit("refused"))
        .otherwise(F.col("outcome")).alias("outcome"),
        "matched", "moved", "skipped", "failed",
    )


def _write_manifest(spark, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "manifest string") \
        .coalesce(1).write.mode("errorifexists").text(path)


def write_job(result: JobResult, version_dir: str) -> dict[str, str]:
    """Publish a job result as a new snapshot version folder.

    Order: ``actions`` → ``messages`` (derived from the written actions, so
    the two always agree) → ``summary`` → ``_manifest``.  Every write uses
    ``errorifexists``: an existing version is never overwritten.  Readers
    treat a version as complete only once ``_manifest`` exists.  A dry run
    writes its actions only.
    """
    spark = result.actions.sparkSession
    base = version_dir.rstrip("/")
    paths = {"actions": f"{base}/actions"}
    stored_actions(result.candidates, result.batch_size).write.mode("errorifexists").parquet(paths["actions"])
    if result.rule.dry_run:
        return paths
    written = spark.read.parquet(paths["actions"])
    paths |= {"messages": f"{base}/messages", "summary": f"{base}/summary"}
    apply_moves(result.before, written).write.mode("errorifexists").parquet(paths["messages"])
    result.summary_of(written).write.mode("errorifexists").parquet(paths["summary"])
    _write_manifest(spark, f"{base}/_manifest", {"rule": repr(result.rule), **paths})
    return paths


def undo_job(
    messages: DataFrame, actions: DataFrame, version_dir: str, still_wanted: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Take back part of a job's moves and publish the restored snapshot.

    ``messages`` is the snapshot to restore, the job's own or a later one, with
    distinct rows.  ``still_wanted`` picks the messages whose moves stay.  Writes
    ``actions`` and ``messages`` under ``version_dir`` and returns the messages
    that moved back: (store_id, message_id, from_mailbox_id, to_mailbox_id).
    """
    key = ["store_id", "message_id"]
    # Few messages moved: only these are tested.
    moved = messages.join(actions.where("status = 'moved'"), key, "left_semi")
    back = reverse_moves(moved.join(still_wanted(moved).select(*key), key, "left_anti"), actions)
    written = stored(back, f"{version_dir}/actions")
    apply_moves(messages, written).write.mode("errorifexists").parquet(f"{version_dir}/messages")
    return written.where("status = 'moved'").drop("status")

"""Named queries over a folder of mail tables.

Each function takes ``(spark, root)`` - a session and the folder holding the
tables as ``<name>.parquet`` - and returns a DataFrame.  They are the
ready-made reports and jobs a data team runs; each one is a thin
composition of the operators and plans in this package with the shipped
default settings:

* scope ``'%INBOX%'``; source ``INBOX`` and trash ``Deleted Messages`` in
  account 1;
* delete rule: senders LIKE ``'%example.com'``;
* move rule: sender equal to ``'alerts@shop.test'``, into ``Archive``.

Functions that publish results (jobs, snapshots) write under the session's
checkpoint folder (see ``mailsift.config``) and return what they wrote, read
back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.config import new_work_dir, stored
from mailsift.operators import contacts
from mailsift.operators import duplicates as dup
from mailsift.operators import reports as rep
from mailsift.operators.batches import assign_batches, batch_manifest as manifest_of, batch_preview
from mailsift.operators.batches import next_batch as first_batch
from mailsift.operators.actions import apply_moves as apply_moves_to, folder_targets, own_account_targets
from mailsift.operators.selection import (
    MESSAGE_COLUMNS,
    Equals,
    Like,
    distinct_messages,
    filter_custom as custom_filter,
    filter_mailbox as in_scope,
    filter_sender,
    filter_subject,
    match_criteria as criteria_ids,
    scope_folders,
)
from mailsift.plans.filing import run_filing_rules
from mailsift.plans.jobs import (
    CANDIDATE_COLUMNS,
    folder_plan,
    plan_actions,
    run_job,
    select_candidates,
    stored_actions,
    undo_job,
    write_job,
)
from mailsift.plans.rules import DEFAULT_DEDUPLICATE, DEFAULT_DELETE, DEFAULT_MOVE, Rule
from mailsift.plans.versions import MessageVersions
from mailsift.sources.tables import MailTables, load_mail_tables

SCOPE = "%INBOX%"
DELETE_SENDER = Like("%example.com")
MOVE_SENDER = Equals("alerts@shop.test")
NEWSLETTER = Like("%Newsletter%")
CUSTOM_CONDITION = "address = 'updates@social.invalid' OR address = 'alerts@shop.test'"


def _tables(spark: SparkSession, root: str, *names: str) -> MailTables:
    return load_mail_tables(spark, root, names)


def _scope(t: MailTables, *columns: str) -> DataFrame:
    """Distinct messages in the scope folders.  With ``columns`` only these
    and the row's ids are read: rows with equal ids are copies."""
    scoped = in_scope(t.messages, t.mailboxes, SCOPE)
    return distinct_messages(scoped.select("store_id", "message_id", *columns) if columns else scoped)


def _copies(t: MailTables) -> DataFrame:
    """Distinct messages with what telling copies apart needs."""
    return distinct_messages(t.messages.select("store_id", "message_id", "global_message_id", "mailbox_id"))


# ---------------------------------------------------------------- reading


def scan_mail_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read all seven tables with declared schemas, checking every one, and
    return the messages table exactly as stored (repeats, nulls and raw
    text kept)."""
    from mailsift.sources.tables import scan_mail_tables as scan

    return scan(spark, root, report=True).messages


# ---------------------------------------------------------------- selection


def filter_mailbox(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose folder URL matches '%INBOX%' (the default scope)."""
    t = _tables(spark, root, "messages", "mailboxes")
    return _scope(t).select(*MESSAGE_COLUMNS)


def filter_sender_equals(spark: SparkSession, root: str) -> DataFrame:
    """Scope messages from exactly 'alerts@shop.test'."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses")
    scoped = in_scope(t.messages, t.mailboxes, SCOPE)
    return distinct_messages(filter_sender(scoped, t.addresses, MOVE_SENDER)).select(*MESSAGE_COLUMNS)


def filter_sender_like(spark: SparkSession, root: str) -> DataFrame:
    """Scope messages whose sender matches '%example.com'."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses")
    scoped = in_scope(t.messages, t.mailboxes, SCOPE)
    return distinct_messages(filter_sender(scoped, t.addresses, DELETE_SENDER)).select(*MESSAGE_COLUMNS)


def filter_subject_like(spark: SparkSession, root: str) -> DataFrame:
    """Scope messages whose subject matches '%Newsletter%'."""
    t = _tables(spark, root, "messages", "mailboxes", "subjects")
    scoped = in_scope(t.messages, t.mailboxes, SCOPE)
    return distinct_messages(filter_subject(scoped, t.subjects, NEWSLETTER)).select(*MESSAGE_COLUMNS)


def filter_subject_equals(spark: SparkSession, root: str) -> DataFrame:
    """Scope messages whose subject is exactly 'Weekly Newsletter'."""
    t = _tables(spark, root, "messages", "mailboxes", "subjects")
    scoped = in_scope(t.messages, t.mailboxes, SCOPE)
    return distinct_messages(filter_subject(scoped, t.subjects, Equals("Weekly Newsletter"))).select(
        *MESSAGE_COLUMNS
    )


def filter_custom(spark: SparkSession, root: str) -> DataFrame:
    """Scope messages whose sender satisfies a user-written SQL condition;
    the condition is applied after the scope and can never widen it."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses")
    scoped = in_scope(t.messages, t.mailboxes, SCOPE)
    return distinct_messages(custom_filter(scoped, CUSTOM_CONDITION, addresses=t.addresses)).select(
        *MESSAGE_COLUMNS
    )


def match_criteria(spark: SparkSession, root: str) -> DataFrame:
    """Ids of scope messages matching both the sender and subject patterns."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "subjects")
    return criteria_ids(t.messages, t.mailboxes, t.addresses, t.subjects, SCOPE, DELETE_SENDER, NEWSLETTER)


# ---------------------------------------------------------------- duplicates


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Logical emails with two or more copies in the scope."""
    return dup.duplicate_groups(_scope(_tables(spark, root, "messages", "mailboxes"), "global_message_id"))


def duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Every scope copy of a logical email with two or more copies."""
    return dup.duplicate_members(_scope(_tables(spark, root, "messages", "mailboxes"))).select(*MESSAGE_COLUMNS)


def duplicate_keepers(spark: SparkSession, root: str) -> DataFrame:
    """The kept (lowest-id) copy of every logical email in the scope."""
    return dup.duplicate_keepers(_scope(_tables(spark, root, "messages", "mailboxes"), "global_message_id"))


def surplus_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Redundant copies in the scope: all but the lowest id of each key."""
    return dup.surplus_duplicates(_scope(_tables(spark, root, "messages", "mailboxes"))).select(*MESSAGE_COLUMNS)


def duplicate_copy_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per store, how many logical emails have 2, 3, 4 … copies in scope."""
    return dup.copy_histogram(_scope(_tables(spark, root, "messages", "mailboxes"), "global_message_id"))


def duplicate_counts_by_mailbox(spark: SparkSession, root: str) -> DataFrame:
    """Redundant scope copies held by each folder."""
    return dup.surplus_by_mailbox(_scope(_tables(spark, root, "messages", "mailboxes"), "global_message_id", "mailbox_id"))


def cross_account_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Logical emails with copies in folders of two or more accounts."""
    t = _tables(spark, root, "messages", "mailboxes")
    return dup.cross_account_groups(_copies(t), t.mailboxes)


def self_mail_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Mail sent to oneself: a sent copy and an inbox copy of one key."""
    t = _tables(spark, root, "messages", "mailboxes")
    return dup.self_mail_groups(_copies(t), t.mailboxes)


def trash_keeper_hazards(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose lowest-id copy is in a trash folder: a scope covering the
    trash would keep the trashed copy and trash the live ones."""
    t = _tables(spark, root, "messages", "mailboxes")
    return dup.trash_keepers(_copies(t), t.mailboxes)


def estimate_distinct_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quick per-store estimate of distinct logical emails."""
    t = _tables(spark, root, "messages")
    return dup.estimate_distinct_keys(t.messages)


# ---------------------------------------------------------------- counts


def _universe(t: MailTables) -> DataFrame:
    return rep.store_universe(t.messages, t.mailboxes)


def sync_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per store: changes waiting to sync and whether cleanup may run."""
    t = _tables(spark, root, "local_message_actions", "messages", "mailboxes")
    return rep.sync_gate(t.local_message_actions, t.messages, t.mailboxes)


def count_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per store, messages the default delete rule selects (blocked stores
    included)."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses")
    picked = distinct_messages(
        filter_sender(in_scope(t.messages, t.mailboxes, SCOPE), t.addresses, DELETE_SENDER).select("store_id", "message_id")
    )
    return rep.zero_filled(_universe(t), rep.count_per_store(picked, "total"), "total")


def count_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per store, redundant copies in the scope (copies, not groups)."""
    t = _tables(spark, root, "messages", "mailboxes")
    return rep.zero_filled(_universe(t), dup.surplus_per_store(_scope(t, "global_message_id")), "total")


def count_remaining(spark: SparkSession, root: str) -> DataFrame:
    """Per store, distinct messages in the scope now."""
    t = _tables(spark, root, "messages", "mailboxes")
    return rep.zero_filled(_universe(t), rep.count_per_store(_scope(t, "mailbox_id"), "remaining"), "remaining")


def mailbox_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages in every folder, empty folders included."""
    t = _tables(spark, root, "messages", "mailboxes")
    return rep.mailbox_message_counts(
        distinct_messages(t.messages.select("store_id", "message_id", "mailbox_id")), t.mailboxes)


def top_senders_in_scope(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the ten sender addresses with most scope messages."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses")
    return rep.top_values(_scope(t, "sender_id"), t.addresses, "address_id", "sender_id", "address", 10)


def top_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the ten most frequent subject lines in the scope."""
    t = _tables(spark, root, "messages", "mailboxes", "subjects")
    return rep.top_values(_scope(t, "subject_id"), t.subjects, "subject_id", "subject_id", "subject", 10)


def correspondents(spark: SparkSession, root: str) -> DataFrame:
    """Per store and person: mail received, written and sent to oneself."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "recipients")
    return contacts.correspondents(t.messages, t.mailboxes, t.addresses, t.recipients)


def suggest_filing_rules(spark: SparkSession, root: str) -> DataFrame:
    """For each sender with mail in an inbox: where most of its mail is filed."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses")
    return contacts.suggest_filing(t.messages, t.mailboxes, t.addresses)


def top_sender_subject_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the ten most frequent (sender address, subject) pairs in
    the scope: candidates for delete rules that also test the subject."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "subjects")
    return rep.top_sender_subject_pairs(_scope(t, "sender_id", "subject_id"), t.addresses, t.subjects, 10)


# ---------------------------------------------------------------- batches and actions


def _delete_candidates(t: MailTables, gate: bool) -> DataFrame:
    return select_candidates(t, DEFAULT_DELETE, gate=gate)


def next_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the next (lowest-id) batch of 50 redundant copies; blocked
    stores included."""
    t = _tables(spark, root, "messages", "mailboxes")
    return first_batch(dup.surplus_duplicates(_scope(t, "global_message_id")), 50)


def assign_batches_query(spark: SparkSession, root: str) -> DataFrame:
    """Default delete candidates numbered into batches of 50 per store."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses")
    picked = distinct_messages(
        filter_sender(in_scope(t.messages, t.mailboxes, SCOPE), t.addresses, DELETE_SENDER).select("store_id", "message_id")
    )
    return assign_batches(picked.select("store_id", "message_id")).select("store_id", "message_id", "batch_no")


def batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per store and batch of the default delete rule: count and id list."""
    return manifest_of(assign_batches_query(spark, root))


def resolve_targets(spark: SparkSession, root: str) -> DataFrame:
    """Moved / skipped / failed for each default move candidate (no gate)."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses")
    picked = select_candidates(t, DEFAULT_MOVE, gate=False)
    return picked.select(
        "store_id", "message_id", F.col("mailbox_id").alias("from_mailbox_id"), "to_mailbox_id", "status"
    )


def apply_moves(spark: SparkSession, root: str) -> DataFrame:
    """The messages table after the default move rule's moves (no gate)."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses")
    actions = plan_actions(t, DEFAULT_MOVE, gate=False)
    return apply_moves_to(distinct_messages(t.messages), actions).select(*MESSAGE_COLUMNS)


def _preview(t: MailTables, rule: Rule) -> DataFrame:
    """Batches of a dry run.  Only the number of candidates matters."""
    if rule.job == "deduplicate":
        scoped = t.messages.join(folder_plan(t, rule), ["store_id", "mailbox_id"], "left_semi")
        copies = distinct_messages(scoped.select("store_id", "message_id", "global_message_id"))
        return batch_preview(dup.surplus_per_store(copies))
    return batch_preview(rep.count_per_store(select_candidates(t, rule), "total"))


def dry_run_preview(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the default delete job: candidates per batch, running total."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "local_message_actions")
    return _preview(t, DEFAULT_DELETE)


def deduplicate_preview(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the deduplicate job: redundant copies per batch."""
    t = _tables(spark, root, "messages", "mailboxes", "local_message_actions")
    return _preview(t, DEFAULT_DEDUPLICATE)


def move_preview(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the default move job: candidates per batch."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "local_message_actions")
    return _preview(t, DEFAULT_MOVE)


def running_progress(spark: SparkSession, root: str) -> DataFrame:
    """Moved per batch and cumulatively for the live default delete job."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "local_message_actions")
    counts = rep.batch_counts(stored_actions(select_candidates(t, DEFAULT_DELETE)))
    return rep.progress_of(stored(counts, new_work_dir(spark, "batch-counts")))


def _summary(spark: SparkSession, root: str, rule: Rule, *names: str) -> DataFrame:
    t = _tables(spark, root, "messages", "mailboxes", "local_message_actions", *names)
    return run_job(t, rule).summary


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-store outcome and totals of the live default delete job."""
    return _summary(spark, root, DEFAULT_DELETE, "addresses")


def deduplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-store outcome and totals of the live deduplicate job."""
    return _summary(spark, root, DEFAULT_DEDUPLICATE)


def move_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-store outcome and totals of the live default move job."""
    return _summary(spark, root, DEFAULT_MOVE, "addresses")


# ---------------------------------------------------------------- whole jobs


def _publish(spark: SparkSession, root: str, rule: Rule, label: str, *names: str) -> tuple[dict, DataFrame]:
    t = _tables(spark, root, "messages", "mailboxes", "local_message_actions", *names)
    paths = write_job(run_job(t, rule), new_work_dir(spark, label))
    return paths, spark.read.parquet(paths["actions"])


def deduplicate_mailbox(spark: SparkSession, root: str) -> DataFrame:
    """Whole deduplicate job; returns the written action table."""
    return _publish(spark, root, DEFAULT_DEDUPLICATE, "deduplicate")[1]


def delete_by_criteria(spark: SparkSession, root: str) -> DataFrame:
    """Whole default delete job; returns the written action table."""
    return _publish(spark, root, DEFAULT_DELETE, "delete", "addresses")[1]


def move_by_criteria(spark: SparkSession, root: str) -> DataFrame:
    """Whole default move job to 'Archive'; returns the written action table."""
    return _publish(spark, root, DEFAULT_MOVE, "move", "addresses")[1]


def move_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """File '%shop.test' senders' inbox mail into 'Receipts'."""
    rule = Rule("move", sender=Like("%shop.test"), destination="Receipts")
    return _publish(spark, root, rule, "move-domain", "addresses")[1]


def delete_by_sender_and_subject(spark: SparkSession, root: str) -> DataFrame:
    """Delete '%example.com' mail whose subject matches '%Newsletter%'."""
    rule = Rule("delete", sender=DELETE_SENDER, subject=NEWSLETTER)
    return _publish(spark, root, rule, "delete-subject", "addresses", "subjects")[1]


def delete_by_subject_only(spark: SparkSession, root: str) -> DataFrame:
    """Delete by subject alone: any sender ('%'), subjects like '%receipt%'."""
    rule = Rule("delete", sender=Like("%"), subject=Like("%receipt%"))
    return _publish(spark, root, rule, "delete-receipts", "addresses", "subjects")[1]


def deduplicate_sent(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate sent mail: scope '%Sent%', source 'Sent Messages'."""
    rule = Rule("deduplicate", mailbox_like="%Sent%", source="Sent Messages")
    return _publish(spark, root, rule, "deduplicate-sent")[1]


def deduplicate_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The messages table after the live deduplicate job, as written."""
    paths, _ = _publish(spark, root, DEFAULT_DEDUPLICATE, "deduplicate-snapshot")
    return spark.read.parquet(paths["messages"]).select(*MESSAGE_COLUMNS)


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish the default delete job as a new snapshot version and return
    the messages written, read back."""
    paths, _ = _publish(spark, root, DEFAULT_DELETE, "snapshot", "addresses")
    return spark.read.parquet(paths["messages"]).select(*MESSAGE_COLUMNS)


def delete_rerun_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run the default delete job again on its own written snapshot; the
    second run moves nothing."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "local_message_actions")
    paths = write_job(run_job(t, DEFAULT_DELETE), new_work_dir(spark, "delete-first-run"))
    second = t.replace(messages=spark.read.parquet(paths["messages"]))
    return run_job(second, DEFAULT_DELETE).summary


def undo_overbroad_delete(spark: SparkSession, root: str) -> DataFrame:
    """Take back what the default delete job trashed without looking at the
    subject: all but newsletters return to their folders."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "subjects", "local_message_actions")
    run = write_job(run_job(t, DEFAULT_DELETE), new_work_dir(spark, "overbroad-delete"))
    return undo_job(spark.read.parquet(run["messages"]), spark.read.parquet(run["actions"]), new_work_dir(spark, "undo"),
                    lambda messages: filter_subject(messages, t.subjects, NEWSLETTER))


def _publish_candidates(t: MailTables, rule: Rule, folders: DataFrame, picked: DataFrame, label: str) -> DataFrame:
    """Run a job on chosen messages, with a decision for each folder in scope."""
    allowed = folders.join(rep.blocked_stores(t.local_message_actions), "store_id", "left_anti")
    candidates = in_scope(picked, t.mailboxes, rule.mailbox_like).join(allowed, ["store_id", "mailbox_id"])
    candidates = candidates.select(*CANDIDATE_COLUMNS).distinct()
    spark = picked.sparkSession
    paths = write_job(run_job(t, rule, candidates=candidates), new_work_dir(spark, label))
    return spark.read.parquet(paths["actions"])


def archive_old_mail(spark: SparkSession, root: str) -> DataFrame:
    """Inbox mail received before 2020 goes to the archive of its account."""
    t = _tables(spark, root, "messages", "mailboxes", "local_message_actions")
    old = t.messages.where("date_received < timestamp_ntz'2020-01-01 00:00:00'")
    rule = Rule("move", sender=Like("%"), destination="Archive")
    return _publish_candidates(t, rule, own_account_targets(t.mailboxes, dup.INBOX_NAMES, rule.destination), old, "archive")


def delete_newsletters_sparing_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Inbox newsletters go to the trash, except from people written to."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "subjects", "recipients", "local_message_actions")
    unknown = contacts.strangers(t.messages, t.mailboxes, t.addresses, t.recipients).withColumnRenamed("address_id", "sender_id")
    picked = filter_subject(t.messages, t.subjects, NEWSLETTER).join(unknown, ["store_id", "sender_id"], "left_semi")
    rule = Rule("delete", sender=Like("%"), subject=NEWSLETTER)
    return _publish_candidates(t, rule, folder_targets(t.mailboxes, rule.source, rule.destination, rule.account), picked, "newsletters")


def publish_cleanup_versions(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate, delete and move in turn, publish a version after each, and
    list the moves between versions as these show them."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "local_message_actions")
    folder = new_work_dir(spark, "versions")
    versions = MessageVersions(spark, f"{folder}/messages")
    versions.publish_first(t.messages)
    found = []
    for number, rule in enumerate((DEFAULT_DEDUPLICATE, DEFAULT_DELETE, DEFAULT_MOVE)):
        actions = f"{folder}/actions-{number}"
        folders = stored(folder_plan(t, rule), f"{folder}/folders-{number}")
        select_candidates(t.replace(messages=versions.read(number)), rule, folders=folders).write.parquet(actions)
        version = versions.publish_moves(number, spark.read.parquet(actions))
        found.append(versions.moves(version).withColumn("version", F.lit(version)))
    return reduce(DataFrame.unionByName, found).select("store_id", "message_id", "version", "from_mailbox_id", "to_mailbox_id")


def _delete_before_after(spark: SparkSession, root: str) -> tuple[MailTables, DataFrame, DataFrame]:
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "local_message_actions")
    paths = write_job(run_job(t, DEFAULT_DELETE), new_work_dir(spark, "delete-audit"))
    return t, spark.read.parquet(paths["actions"]), spark.read.parquet(paths["messages"])


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose folder changed between the input and the default
    delete job's snapshot."""
    t, _, after = _delete_before_after(spark, root)
    before = distinct_messages(t.messages).select("store_id", "message_id", F.col("mailbox_id").alias("old_mailbox_id"))
    changed = before.join(
        after.select("store_id", "message_id", F.col("mailbox_id").alias("new_mailbox_id")),
        ["store_id", "message_id"],
    ).where(~F.col("old_mailbox_id").eqNullSafe(F.col("new_mailbox_id")))
    return changed.select("store_id", "message_id", "old_mailbox_id", "new_mailbox_id")


def audit_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per store: do the delete job's actions and snapshot agree with each
    other and with the input?"""
    t, actions, after = _delete_before_after(spark, root)
    counts = rep.compare_snapshots(t.messages, after)
    moved = rep.count_per_store(actions.where(F.col("status") == "moved"), "moved_actions")
    columns = ["rows_before", "rows_after", "moved_actions", "changed_rows"]
    out = rep.zero_filled(_universe(t), counts.join(moved, "store_id", "full"), *columns)
    return out.withColumn(
        "consistent",
        (F.col("rows_before") == F.col("rows_after")) & (F.col("moved_actions") == F.col("changed_rows")),
    )


def blocked_store_backlog(spark: SparkSession, root: str) -> DataFrame:
    """For blocked stores: pending changes and the delete candidates waiting."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "local_message_actions")
    pending = rep.pending_per_store(t.local_message_actions)
    waiting = rep.count_per_store(_delete_candidates(t, gate=False), "waiting")
    return pending.join(waiting, "store_id", "left").select(
        "store_id", F.col("pending").cast("long"), F.coalesce(F.col("waiting"), F.lit(0)).cast("long").alias("waiting")
    )


def store_overview(spark: SparkSession, root: str) -> DataFrame:
    """One planning line per store: size, folders, pending work, scope size
    and redundant copies."""
    t = _tables(spark, root, "messages", "mailboxes", "local_message_actions")
    return rep.store_overview(t.messages, t.mailboxes, t.local_message_actions, scope_folders(t.mailboxes, SCOPE))


# ---------------------------------------------------------------- data quality


def validate_mail_tables(spark: SparkSession, root: str) -> DataFrame:
    """Data problems per table, store and kind; message rows that cannot be
    routed (NULL or dangling folder) are written to a quarantine folder."""
    from mailsift.operators import quality

    t = _tables(spark, root, "messages", "mailboxes", "addresses", "subjects")
    quality.unroutable_messages(t.messages, t.mailboxes).write.mode("errorifexists").parquet(
        new_work_dir(spark, "quarantine")
    )
    return quality.validate_tables(t.messages, t.mailboxes, t.addresses, t.subjects)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Message references to no folder, address or subject of their store."""
    from mailsift.operators import quality

    t = _tables(spark, root, "messages", "mailboxes", "addresses", "subjects")
    return quality.orphan_references(t.messages, t.mailboxes, t.addresses, t.subjects)


def address_variants(spark: SparkSession, root: str) -> DataFrame:
    """Sender addresses differing only in case or surrounding white space."""
    from mailsift.operators import quality

    t = _tables(spark, root, "messages", "addresses")
    return quality.address_variants(t.messages, t.addresses)


def sender_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per sender domain per store over the whole table."""
    from mailsift.operators import quality

    t = _tables(spark, root, "messages", "addresses")
    return quality.sender_domains(t.messages, t.addresses)


def ambiguous_mailbox_names(spark: SparkSession, root: str) -> DataFrame:
    """Folder names used twice or more in one account of a store."""
    from mailsift.operators import quality

    return quality.ambiguous_names(_tables(spark, root, "mailboxes").mailboxes)


def mailbox_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Account and display name derived from each folder URL, compared with
    the stored values."""
    from mailsift.operators import quality

    t = _tables(spark, root, "mailboxes", "accounts")
    return quality.resolve_folder_names(t.mailboxes, t.accounts)


# ---------------------------------------------------------------- saved rules


def rule_sanity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per saved rule and store: folders exist? same folder? trash in scope?"""
    from mailsift.plans import rulebook

    t = _tables(spark, root, "cleanup_rules", "mailboxes")
    return rulebook.rule_sanity_checks(t.cleanup_rules, t.mailboxes)


def cleanup_rules_preview(spark: SparkSession, root: str) -> DataFrame:
    """For every saved rule, candidates per store on the current table."""
    from mailsift.plans import rulebook

    t = _tables(spark, root, "cleanup_rules", "messages", "mailboxes", "addresses", "subjects",
                "local_message_actions")
    return rulebook.cleanup_rules_preview(t, rulebook.saved_rules(t.cleanup_rules))


def rule_impact_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """For every saved rule, candidates per folder its scope reaches."""
    from mailsift.plans import rulebook

    t = _tables(spark, root, "cleanup_rules", "messages", "mailboxes", "addresses", "subjects")
    return rulebook.rule_impact_by_folder(t, rulebook.saved_rules(t.cleanup_rules))


def folder_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Messages per folder and month of arrival."""
    t = _tables(spark, root, "messages", "mailboxes")
    dated = t.messages.select("store_id", "message_id", "mailbox_id", "date_received")
    return rep.folder_age_profile(distinct_messages(dated), t.mailboxes)


def batch_failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Default move job: per store and batch, the missing folders that make
    its candidates fail, so that their names can be mended."""
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "local_message_actions")
    failed = plan_actions(t, DEFAULT_MOVE).where("status = 'failed'").groupBy("store_id", "batch_no").agg(
        F.count(F.lit(1)).alias("failed")
    )
    named = F.when(F.col("account_number") == DEFAULT_MOVE.account, F.col("name"))
    folders = t.mailboxes.groupBy("store_id").agg(
        *(F.coalesce(F.max(named == name), F.lit(False)).alias(kind)
          for kind, name in (("source", DEFAULT_MOVE.source), ("destination", DEFAULT_MOVE.destination)))
    )
    reasons = F.array(
        F.when(~F.col("source"), F.struct(F.lit("missing_source").alias("reason"), F.lit(DEFAULT_MOVE.source).alias("folder"))),
        F.when(~F.col("destination"),
               F.struct(F.lit("missing_destination").alias("reason"), F.lit(DEFAULT_MOVE.destination).alias("folder"))),
    )
    return failed.join(folders, "store_id").select(
        "store_id", F.col("batch_no").cast("long").alias("batch_no"), F.inline(F.array_compact(reasons)), "failed"
    )


def cleanup_rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Run every saved rule in order, dry runs included, and say per rule and
    store how that ended."""
    from mailsift.plans import rulebook

    t = _tables(spark, root, "cleanup_rules", "messages", "mailboxes", "addresses", "subjects",
                "local_message_actions")
    return rulebook.report_cleanup_rules(t, rulebook.saved_rules(t.cleanup_rules), new_work_dir(spark, "rule-report"))


def run_store_rules(spark: SparkSession, root: str) -> DataFrame:
    """Run every user's own rules until no message matches any more."""
    t = _tables(spark, root, "store_rules", "messages", "mailboxes", "addresses", "subjects", "local_message_actions")
    return run_filing_rules(t, t.store_rules, new_work_dir(spark, "store-rules")).moved


def rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Messages selected by two or more saved delete or move rules."""
    from mailsift.plans import rulebook

    t = _tables(spark, root, "cleanup_rules", "messages", "mailboxes", "addresses", "subjects")
    return rulebook.rule_overlap(t, rulebook.saved_rules(t.cleanup_rules))


def apply_cleanup_rules(spark: SparkSession, root: str) -> DataFrame:
    """Run the saved non-dry-run rules in priority order; every action."""
    from mailsift.plans import rulebook

    t = _tables(spark, root, "cleanup_rules", "messages", "mailboxes", "addresses", "subjects",
                "local_message_actions")
    result = rulebook.apply_cleanup_rules(t, rulebook.saved_rules(t.cleanup_rules),
                                          new_work_dir(spark, "rulebook"))
    return result.actions


def batch_rounds_until_empty(spark: SparkSession, root: str) -> DataFrame:
    """The default delete job as repeated rounds of at most 50 per store.

    A round takes each store's 50 lowest unhandled candidates of the current
    snapshot.  Handled candidates never come back and nothing new enters
    the scope during a run, so round ``r`` handles exactly batch ``r`` of
    the one-pass numbering: the rounds are computed in one pass instead of
    one Spark job per round.
    """
    t = _tables(spark, root, "messages", "mailboxes", "addresses", "local_message_actions")
    actions = plan_actions(t, DEFAULT_DELETE)
    return actions.groupBy("store_id").agg(
        F.max("batch_no").cast("long").alias("rounds"),
        F.count_if(F.col("status") == "moved").cast("long").alias("moved"),
        F.count_if(F.col("status") == "skipped").cast("long").alias("skipped"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed"),
    )

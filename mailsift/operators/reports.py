"""Per-store counts, the sync gate, progress and summaries.

An ungrouped count is 0 on empty input, but a count grouped by store has no
row for a store with nothing to count.  Reports therefore start from the
*store universe* (every ``store_id`` seen in the given tables) and left-join
each count onto it, filling 0.  All counts are aggregates with map-side
partial aggregation, so a very large store costs no more than others per
task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.actions import FAILED, MOVED, SKIPPED
from mailsift.operators.ordering import prefix_sum


def store_universe(*tables: DataFrame) -> DataFrame:
    """Distinct ``store_id`` over the given tables."""
    ids = [t.select("store_id") for t in tables]
    return reduce(DataFrame.unionByName, ids).distinct()


def zero_filled(universe: DataFrame, counts: DataFrame, *columns: str) -> DataFrame:
    """Left-join per-store ``counts`` onto ``universe``; missing counts are 0."""
    joined = universe.join(counts, "store_id", "left")
    return joined.select(
        "store_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns]
    )


def count_per_store(df: DataFrame, name: str) -> DataFrame:
    """(store_id, name): rows of ``df`` per store."""
    return df.groupBy("store_id").agg(F.count(F.lit(1)).alias(name))


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """(store_id, rows_before, rows_after, changed_rows): distinct messages in
    each of two snapshots, and those in both that changed their folder.

    Both are read once, with nothing but ids, and meet in one aggregate.
    """
    def side(snapshot: DataFrame, is_after: bool) -> DataFrame:
        return snapshot.select("store_id", "message_id", "mailbox_id", F.lit(is_after).alias("_after"))

    def folder(is_after: bool):
        return F.max(F.when(F.col("_after") == is_after, F.col("mailbox_id")))

    rows = side(before, False).unionByName(side(after, True)).repartition("store_id", "message_id")
    messages = rows.groupBy("store_id", "message_id").agg(
        F.max(~F.col("_after")).alias("_old"), F.max("_after").alias("_new"), folder(False).alias("_from"), folder(True).alias("_to")
    )
    return messages.groupBy("store_id").agg(
        F.count_if("_old").alias("rows_before"),
        F.count_if("_new").alias("rows_after"),
        F.count_if(F.col("_old") & F.col("_new") & ~F.col("_from").eqNullSafe(F.col("_to"))).alias("changed_rows"),
    )


def pending_per_store(local_message_actions: DataFrame) -> DataFrame:
    """(store_id, pending): distinct pending-change rows per store."""
    return count_per_store(local_message_actions.distinct(), "pending")


def blocked_stores(local_message_actions: DataFrame) -> DataFrame:
    """Stores with any change waiting to sync: cleanup must not run there."""
    return local_message_actions.select("store_id").distinct()


def sync_gate(local_message_actions: DataFrame, *tables: DataFrame) -> DataFrame:
    """(store_id, pending, ready) for every store of the given tables.

    Any pending row blocks the store for every cleanup job, dry runs
    included; other stores are unaffected.
    """
    universe = store_universe(local_message_actions, *tables)
    counts = zero_filled(universe, pending_per_store(local_message_actions), "pending")
    return counts.withColumn("ready", F.col("pending") == 0)


def status_counts(actions: DataFrame) -> DataFrame:
    """(store_id, matched, moved, skipped, failed) from action rows."""
    return actions.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("status") == MOVED).alias("moved"),
        F.count_if(F.col("status") == SKIPPED).alias("skipped"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
    )


SUMMARY_COUNTS = ["matched", "moved", "skipped", "failed"]


def run_summary(
    actions: DataFrame, universe: DataFrame, blocked: DataFrame, dry_run: bool = False
) -> DataFrame:
    """Final outcome per store: 'blocked', 'no_matches' or 'done' (the first
    that applies) with matched = moved + skipped + failed.  After a dry run
    the outcome is 'dry_run' instead of 'done', and nothing counts as moved."""
    counts = zero_filled(universe, status_counts(actions), *SUMMARY_COUNTS)
    if dry_run:
        counts = counts.withColumn("moved", F.lit(0))
    flagged = counts.join(blocked.withColumn("_blocked", F.lit(True)), "store_id", "left")
    is_blocked = F.coalesce(F.col("_blocked"), F.lit(False))
    outcome = (
        F.when(is_blocked, F.lit("blocked"))
        .when(F.col("matched") == 0, F.lit("no_matches"))
        .otherwise(F.lit("dry_run" if dry_run else "done"))
    )
    return flagged.select(
        "store_id",
        outcome.alias("outcome"),
        *[F.when(is_blocked, F.lit(0)).otherwise(F.col(c)).cast("long").alias(c) for c in SUMMARY_COUNTS],
    )


def batch_counts(batched_actions: DataFrame) -> DataFrame:
    """(store_id, batch_no, moved, _n): what ``progress_of`` sums up."""
    return batched_actions.groupBy("store_id", "batch_no").agg(
        F.count_if(F.col("status") == MOVED).alias("moved"),
        F.count(F.lit(1)).alias("_n"),
    )


def running_progress(batched_actions: DataFrame) -> DataFrame:
    """Per store and batch: moved in the batch, moved so far, and the
    store's initial candidate total."""
    return progress_of(batch_counts(batched_actions))


def progress_of(per_batch: DataFrame) -> DataFrame:
    """``running_progress`` from ``batch_counts``, which may be stored: they are
    read three times.

    The running sum uses range buckets of batch numbers, so a store with
    very many batches is not summed in one task.
    """
    running = prefix_sum(per_batch, ["store_id"], "batch_no", "running_moved", "moved", width=1 << 14)
    totals = per_batch.groupBy("store_id").agg(F.sum("_n").alias("total"))
    return running.join(totals, "store_id").select(
        "store_id",
        "batch_no",
        F.col("moved").cast("long"),
        F.col("running_moved").cast("long"),
        F.col("total").cast("long"),
    )


def mailbox_message_counts(messages: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Every folder with its distinct message count, empty folders included.

    Messages are counted per (store_id, mailbox_id) first (partial
    aggregation), then the small count table is joined onto ``mailboxes``.
    """
    counts = messages.groupBy("store_id", "mailbox_id").agg(F.count(F.lit(1)).alias("_n"))
    return mailboxes.join(counts, ["store_id", "mailbox_id"], "left").select(
        "store_id",
        "mailbox_id",
        "url",
        "account_number",
        "name",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("messages"),
    )


def top_values(
    messages: DataFrame, lookup: DataFrame, id_col: str, ref_col: str, value_col: str, k: int = 10
) -> DataFrame:
    """Per store, the ``k`` most frequent values of a lookup text among the
    given messages: (store_id, rank, value_col, messages).

    Messages are grouped by the exact text (rows of different ids with the
    same text merge); ties rank by the text in binary order.  The ranking
    filter lets Spark keep only ``k`` rows per store and task before the
    final shuffle.
    """
    texts = lookup.where(F.col(value_col).isNotNull()).select(
        "store_id", F.col(id_col).alias(ref_col), value_col
    )
    by_id = messages.groupBy("store_id", ref_col).agg(F.count(F.lit(1)).alias("_n"))
    counts = by_id.join(texts, ["store_id", ref_col]).groupBy("store_id", value_col).agg(F.sum("_n").alias("messages"))
    w = Window.partitionBy("store_id").orderBy(F.col("messages").desc(), F.col(value_col).cast("binary"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("store_id", "rank", value_col, "messages")
    )


def top_sender_subject_pairs(
    messages: DataFrame, addresses: DataFrame, subjects: DataFrame, k: int = 10
) -> DataFrame:
    """Per store, the ``k`` most frequent (sender address, subject) pairs
    among the given messages: (store_id, rank, address, subject, messages).

    A pair that covers many messages is a ready delete rule with the subject
    filter on.  Counts are taken per (sender_id, subject_id) first, so the
    lookup joins see one row per id pair instead of one per message; ids
    whose texts are equal then merge.  Messages without a known, non-null
    address or subject are left out.  Ties rank by address, then subject,
    in binary order.
    """
    senders = addresses.where(F.col("address").isNotNull()).select(
        "store_id", F.col("address_id").alias("sender_id"), "address"
    )
    titles = subjects.where(F.col("subject").isNotNull()).select("store_id", "subject_id", "subject")
    by_ids = messages.groupBy("store_id", "sender_id", "subject_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        by_ids.join(senders, ["store_id", "sender_id"])
        .join(titles, ["store_id", "subject_id"])
        .groupBy("store_id", "address", "subject")
        .agg(F.sum("_n").cast("long").alias("messages"))
    )
    w = Window.partitionBy("store_id").orderBy(
        F.col("messages").desc(), F.col("address").cast("binary"), F.col("subject").cast("binary")
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("store_id", "rank", "address", "subject", "messages")
    )


def folder_age_profile(messages: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Messages per folder and calendar month of arrival, to see where old
    mail piles up: (store_id, mailbox_id, url, month, messages).

    ``messages`` must be distinct rows.  They are counted before the folders
    join, so a very large folder costs no more than others.  Rows without a
    date have a null month; rows without a known folder are left out.
    """
    month = F.trunc(F.col("date_received").cast("date"), "month").alias("month")
    counts = messages.groupBy("store_id", "mailbox_id", month).agg(F.count(F.lit(1)).alias("messages"))
    folders = mailboxes.select("store_id", "mailbox_id", "url")
    return counts.join(folders, ["store_id", "mailbox_id"]).select("store_id", "mailbox_id", "url", "month", "messages")


def store_overview(messages: DataFrame, mailboxes: DataFrame, pending: DataFrame, scope: DataFrame) -> DataFrame:
    """One line per store: (store_id, rows, messages, mailboxes, pending,
    blocked, in_scope, surplus).  ``scope`` holds the ids of folders in scope.

    The counts of messages come from a single scan: repeated rows are merged,
    then copies of one email, then stores, each time combined before the
    shuffle.
    """
    key = ["store_id", "global_message_id"]
    distinct = messages.groupBy(*key, "message_id", "mailbox_id").agg(F.count("*").alias("rows"))
    placed = distinct.join(scope.withColumn("_inside", F.lit(True)), ["store_id", "mailbox_id"], "left")
    emails = placed.groupBy(*key).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("messages"), F.count_if("_inside").alias("in_scope")
    )
    surplus = F.when(F.col("global_message_id").isNotNull() & (F.col("in_scope") > 0), F.col("in_scope") - 1)
    counts = emails.groupBy("store_id").agg(
        F.sum("rows").alias("rows"), F.sum("messages").alias("messages"), F.sum("in_scope").alias("in_scope"), F.sum(surplus).alias("surplus")
    )
    folders, waiting = count_per_store(mailboxes, "mailboxes"), count_per_store(pending, "pending")
    found = counts.join(folders, "store_id", "full").join(waiting, "store_id", "full").fillna(0)
    return found.select("store_id", "rows", "messages", "mailboxes", "pending", (F.col("pending") > 0).alias("blocked"), "in_scope", "surplus")

"""Deciding and applying moves.

A mail client moves a message by folder *name* within one account, while
selection works on folder URLs.  Everything a candidate's fate depends on is
a property of its folder and its store, so it is decided once per folder on
the small ``mailboxes`` table and then attached to messages by a single join
on ``(store_id, mailbox_id)``:

* ``failed``  - the store's account has no folder named like the source, or
  none named like the destination;
* ``moved``   - the candidate's own folder is the source (that account, that
  exact name); it goes to the lowest-id destination folder;
* ``skipped`` - otherwise (in scope, but in another folder or account).

Names compare exactly (case-sensitive, untrimmed); NULL names or account
numbers never match.  A move only reassigns ``mailbox_id``: ids are stable
and nothing is erased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOVED, SKIPPED, FAILED = "moved", "skipped", "failed"

ACTION_COLUMNS = ["store_id", "message_id", "from_mailbox_id", "to_mailbox_id", "status"]


def folder_targets(mailboxes: DataFrame, source: str, destination: str, account: int) -> DataFrame:
    """For every folder: the status a candidate in it gets, and its target.

    (store_id, mailbox_id, status, to_mailbox_id).  Computed on mailboxes
    only; the per-store part is one small aggregate joined back on
    ``store_id`` within the lookup table.
    """
    in_account = F.col("account_number") == F.lit(account)
    is_source = F.coalesce(in_account & (F.col("name") == F.lit(source)), F.lit(False))
    is_dest = F.coalesce(in_account & (F.col("name") == F.lit(destination)), F.lit(False))
    per_store = mailboxes.groupBy("store_id").agg(
        F.max(is_source).alias("_has_source"),
        F.min(F.when(is_dest, F.col("mailbox_id"))).alias("_dest_id"),
    )
    status = (
        F.when(~F.col("_has_source") | F.col("_dest_id").isNull(), F.lit(FAILED))
        .when(is_source, F.lit(MOVED))
        .otherwise(F.lit(SKIPPED))
    )
    return (
        mailboxes.join(per_store, "store_id")
        .select(
            "store_id",
            "mailbox_id",
            status.alias("status"),
            F.when(status == MOVED, F.col("_dest_id")).alias("to_mailbox_id"),
        )
    )


def own_account_targets(mailboxes: DataFrame, sources: tuple[str, ...], destination: str) -> DataFrame:
    """As ``folder_targets``, with source and destination looked up in each
    folder's own account: a candidate fails if that account is unknown or has
    no folder named ``destination``."""
    here = ["store_id", "account_number"]
    targets = mailboxes.where(F.col("name") == destination).groupBy(*here).agg(F.min("mailbox_id").alias("_dest_id"))
    status = (
        F.when(F.col("_dest_id").isNull(), F.lit(FAILED))
        .when(F.col("name").isin(*sources), F.lit(MOVED))
        .otherwise(F.lit(SKIPPED))
    )
    return mailboxes.join(targets, here, "left").select(
        "store_id", "mailbox_id", status.alias("status"), F.when(status == MOVED, F.col("_dest_id")).alias("to_mailbox_id")
    )


def reverse_moves(messages: DataFrame, actions: DataFrame) -> DataFrame:
    """Actions that take moved messages back: (store_id, message_id,
    from_mailbox_id, to_mailbox_id, status).

    ``messages`` is the current snapshot, or the part of it to be restored.  A
    message that has left the folder it was moved to since then is skipped.
    """
    moved = actions.where(F.col("status") == MOVED).select(
        "store_id", "message_id", F.col("from_mailbox_id").alias("_before"), F.col("to_mailbox_id").alias("_after")
    )
    still_there = F.col("mailbox_id").eqNullSafe(F.col("_after"))
    return messages.select("store_id", "message_id", "mailbox_id").distinct().join(moved, ["store_id", "message_id"]).select(
        "store_id", "message_id", F.col("mailbox_id").alias("from_mailbox_id"),
        F.when(still_there, F.col("_before")).alias("to_mailbox_id"),
        F.when(still_there, F.lit(MOVED)).otherwise(F.lit(SKIPPED)).alias("status"),
    )


def apply_moves(messages: DataFrame, actions: DataFrame) -> DataFrame:
    """New snapshot: distinct message rows, moved ones in their new folder.

    ``messages`` must be distinct rows.  The moved actions are joined on the
    row identity, so the row count never changes and applying the same
    actions again changes nothing more.
    """
    moved = actions.where(F.col("status") == MOVED).select(
        "store_id", "message_id", F.col("to_mailbox_id").alias("_to")
    )
    return (
        messages.join(moved, ["store_id", "message_id"], "left")
        .withColumn("mailbox_id", F.coalesce(F.col("_to"), F.col("mailbox_id")))
        .select(*messages.columns)
    )

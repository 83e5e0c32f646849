"""Redundant copies of one logical email.

A *group* is the distinct message rows of one store that share a non-null
``global_message_id`` (compared exactly; ``''`` is an ordinary value).  The
*keeper* of a group is its lowest ``message_id`` - never the earliest date -
and every other member is *surplus*.  NULL keys are never duplicates.

All functions take a set of **distinct** message rows (see
``selection.distinct_messages``), usually a scope.

How it runs at scale: group statistics (size, lowest id) are one aggregate
with map-side partial aggregation, so even a group holding a large share of
all rows is reduced per map task before it is shuffled.  The row-level
answers (members, surplus) never join on the group key, which may be hot:
they anti-join the stats back on the row identity ``(store_id, message_id)``
of the keeper, a key that is unique per row.  The big side is already
partitioned on that key by the de-duplication, so only the group table
moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["store_id", "global_message_id"]


def keyed(messages: DataFrame) -> DataFrame:
    """Rows that can be duplicates: non-null ``global_message_id``."""
    return messages.where(F.col("global_message_id").isNotNull())


def group_stats(messages: DataFrame) -> DataFrame:
    """(store_id, global_message_id, copies, keeper_id) for every group."""
    return keyed(messages).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("message_id").alias("keeper_id")
    )


def duplicate_groups(messages: DataFrame) -> DataFrame:
    """Groups with more than one copy: (store_id, global_message_id, copies)."""
    return group_stats(messages).where("copies > 1").select(*KEY, "copies")


def duplicate_keepers(messages: DataFrame) -> DataFrame:
    """The kept copy of every group, single copies included:
    (store_id, global_message_id, message_id)."""
    return group_stats(messages).select(*KEY, F.col("keeper_id").alias("message_id"))


def _keeper_rows(stats: DataFrame) -> DataFrame:
    return stats.select("store_id", F.col("keeper_id").alias("message_id"))


def surplus_duplicates(messages: DataFrame) -> DataFrame:
    """Every copy except the keeper of its group (rows keep their columns)."""
    return keyed(messages).join(_keeper_rows(group_stats(messages)), ["store_id", "message_id"], "left_anti")


def duplicate_members(messages: DataFrame) -> DataFrame:
    """Every copy, keepers included, of the groups with two or more copies."""
    singles = group_stats(messages).where("copies = 1")
    return keyed(messages).join(_keeper_rows(singles), ["store_id", "message_id"], "left_anti")


def surplus_per_store(messages: DataFrame) -> DataFrame:
    """(store_id, total): number of surplus copies, Σ(copies − 1)."""
    return group_stats(messages).groupBy("store_id").agg(
        F.sum(F.col("copies") - 1).cast("long").alias("total")
    )


def copy_histogram(messages: DataFrame) -> DataFrame:
    """(store_id, copies, groups): how many groups have each size ≥ 2."""
    return (
        group_stats(messages).where("copies > 1")
        .groupBy("store_id", "copies").agg(F.count(F.lit(1)).alias("groups"))
    )


def surplus_by_mailbox(messages: DataFrame) -> DataFrame:
    """(store_id, mailbox_id, surplus): surplus copies held by each folder."""
    return surplus_duplicates(messages).groupBy("store_id", "mailbox_id").agg(
        F.count(F.lit(1)).alias("surplus")
    )


def cross_account_groups(messages: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Groups whose copies lie in folders of two or more accounts.

    (store_id, global_message_id, accounts, copies); ``copies`` counts every
    member whatever its folder, ``accounts`` the distinct non-null account
    numbers of the members' folders.
    """
    folders = mailboxes.select("store_id", "mailbox_id", "account_number")
    return (
        keyed(messages).join(folders, ["store_id", "mailbox_id"], "left")
        .groupBy(*KEY)
        .agg(
            F.count_distinct("account_number").alias("accounts"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where("accounts >= 2")
    )


# Folder names a mail client gives its sent, inbox and trash folders.
SENT_NAMES = ("Sent Messages", "Sent Items")
INBOX_NAMES = ("INBOX", "Inbox")
TRASH_NAMES = ("Deleted Messages", "Deleted Items")


def self_mail_groups(messages: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Keys with a copy in a sent folder and a copy in an inbox: mail sent to
    oneself, whose two copies are not duplicates of each other.

    (store_id, global_message_id, sent_copies, inbox_copies).
    """
    folders = mailboxes.select("store_id", "mailbox_id", "name")
    return (
        keyed(messages).join(folders, ["store_id", "mailbox_id"])
        .groupBy(*KEY)
        .agg(
            F.count_if(F.col("name").isin(*SENT_NAMES)).alias("sent_copies"),
            F.count_if(F.col("name").isin(*INBOX_NAMES)).alias("inbox_copies"),
        )
        .where("sent_copies >= 1 AND inbox_copies >= 1")
    )


def trash_keepers(messages: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Groups whose keeper lies in a trash folder.

    The scope is every message in a folder with a non-null URL.  For groups
    of two or more copies whose lowest-id copy sits in a folder named like a
    trash folder: (store_id, global_message_id, keeper_id, live_copies),
    ``live_copies`` being the copies in folders with any other name or none.
    One aggregate: ``min_by`` reads the keeper's folder name without joining
    the keeper back.
    """
    folders = mailboxes.where(F.col("url").isNotNull()).select("store_id", "mailbox_id", "name")
    in_trash = F.coalesce(F.col("name").isin(*TRASH_NAMES), F.lit(False))
    return (
        keyed(messages).join(folders, ["store_id", "mailbox_id"])
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("message_id").alias("keeper_id"),
            F.min_by(in_trash, F.col("message_id")).alias("keeper_in_trash"),
            F.count_if(~in_trash).alias("live_copies"),
        )
        .where("copies >= 2 AND keeper_in_trash")
        .select(*KEY, "keeper_id", F.col("live_copies").cast("long"))
    )


def estimate_distinct_keys(messages: DataFrame, log_entries: int = 14) -> DataFrame:
    """(store_id, distinct_estimate): distinct non-null keys per store.

    A theta sketch of ``2**log_entries`` entries counts up to that many keys
    exactly and more with an error of about one percent; its partial sketches
    merge without shuffling the keys.  The prefix keeps the empty string,
    which the sketch would otherwise ignore.  Stores whose keys are all NULL
    give 0.
    """
    sketch = F.theta_sketch_agg(F.concat(F.lit("."), "global_message_id"), log_entries)
    return messages.groupBy("store_id").agg(F.theta_sketch_estimate(sketch).cast("double").alias("distinct_estimate"))

"""Selecting messages by folder, sender and subject.

The mail tables form a small star: ``messages`` references ``mailboxes``,
``addresses`` (as ``sender_id``) and ``subjects`` by row id within a store.
Every selector here is a join that only *filters* ``messages``: a left-semi
join on ``(store_id, id)`` against the lookup rows that pass the test, so a
message is never multiplied and its own columns come out unchanged.  A NULL
or dangling reference never joins and is therefore never selected.

Lookups are filtered before the join (the pattern runs on the small side),
and Catalyst may broadcast the filtered lookup when adaptive execution
measures it small enough; it sort-merges otherwise.

``distinct_messages`` collapses identical repeated message rows.  Rows with
the same ``(store_id, message_id)`` are identical copies, so that key is the
row identity; the aggregate combines copies map-side before shuffling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.patterns import like

MESSAGE_COLUMNS = [
    "store_id",
    "message_id",
    "global_message_id",
    "mailbox_id",
    "sender_id",
    "subject_id",
    "date_received",
]


@dataclass(frozen=True)
class Equals:
    """Exact, case-sensitive, untrimmed text match."""

    value: str | None

    def test(self, column: str) -> Column:
        if self.value is None:
            return F.lit(False)
        return F.col(column) == F.lit(self.value)


@dataclass(frozen=True)
class Like:
    """Mail-index LIKE match (see ``mailsift.functions.patterns``)."""

    pattern: str | None

    def test(self, column: str) -> Column:
        if self.pattern is None:
            return F.lit(False)
        return like(column, self.pattern)


Matcher = Equals | Like


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message row, identical repeats collapsed.

    Rows sharing ``(store_id, message_id)`` are whole copies of one row, so a
    plain ``distinct`` gives the same rows as de-duplicating on the key.  It
    plans as a hash aggregate (string keys are fine there), where keeping
    the first of each string column would force a sort-based aggregate over
    the whole fact table.
    """
    return messages.distinct()


def messages_by_id(messages: DataFrame) -> DataFrame:
    """As ``distinct_messages``, for whole tables that are joined by row id next,
    such as with moves: rows are dealt out by that id first, so that one shuffle
    serves both steps."""
    return messages.repartition("store_id", "message_id").distinct()


def scope_folders(mailboxes: DataFrame, pattern: str) -> DataFrame:
    """(store_id, mailbox_id) of the folders whose URL matches ``pattern``."""
    return mailboxes.where(like("url", pattern)).select("store_id", "mailbox_id")


def filter_mailbox(messages: DataFrame, mailboxes: DataFrame, pattern: str) -> DataFrame:
    """Messages whose folder URL matches ``pattern`` (the job's scope)."""
    return messages.join(scope_folders(mailboxes, pattern), ["store_id", "mailbox_id"], "left_semi")


def matching_senders(addresses: DataFrame, matcher: Matcher) -> DataFrame:
    """(store_id, sender_id) of the addresses passing ``matcher``."""
    return addresses.where(matcher.test("address")).select(
        "store_id", F.col("address_id").alias("sender_id")
    )


def matching_subjects(subjects: DataFrame, matcher: Matcher) -> DataFrame:
    """(store_id, subject_id) of the subjects passing ``matcher``."""
    return subjects.where(matcher.test("subject")).select("store_id", "subject_id")


def filter_sender(messages: DataFrame, addresses: DataFrame, matcher: Matcher) -> DataFrame:
    """Messages whose sender address passes ``matcher``."""
    return messages.join(matching_senders(addresses, matcher), ["store_id", "sender_id"], "left_semi")


def filter_sender_equals(messages: DataFrame, addresses: DataFrame, address: str) -> DataFrame:
    """Messages whose sender address equals ``address`` byte for byte."""
    return filter_sender(messages, addresses, Equals(address))


def filter_sender_like(messages: DataFrame, addresses: DataFrame, pattern: str) -> DataFrame:
    """Messages whose sender address matches the LIKE ``pattern``."""
    return filter_sender(messages, addresses, Like(pattern))


def filter_subject(messages: DataFrame, subjects: DataFrame, matcher: Matcher) -> DataFrame:
    """Messages whose subject passes ``matcher``."""
    return messages.join(matching_subjects(subjects, matcher), ["store_id", "subject_id"], "left_semi")


def filter_subject_like(messages: DataFrame, subjects: DataFrame, pattern: str) -> DataFrame:
    return filter_subject(messages, subjects, Like(pattern))


def filter_subject_equals(messages: DataFrame, subjects: DataFrame, subject: str) -> DataFrame:
    return filter_subject(messages, subjects, Equals(subject))


def filter_custom(
    messages: DataFrame,
    condition: str | Column,
    addresses: DataFrame | None = None,
    subjects: DataFrame | None = None,
    mailboxes: DataFrame | None = None,
) -> DataFrame:
    """Messages satisfying a user-written condition on joined columns.

    ``condition`` is Spark SQL text (or a Column) over the message columns
    plus ``address`` (when ``addresses`` is given), ``subject`` (with
    ``subjects``) and ``url`` / ``name`` / ``account_number`` (with
    ``mailboxes``).  Each given lookup is inner-joined, so a NULL or dangling
    reference to it drops the message.  The condition is applied as a whole,
    in its own ``where``: an ``OR`` inside it can never widen a selection
    made before this call.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    df = messages
    if addresses is not None:
        df = df.join(
            addresses.select("store_id", F.col("address_id").alias("sender_id"), "address"),
            ["store_id", "sender_id"],
        )
    if subjects is not None:
        df = df.join(subjects.select("store_id", "subject_id", "subject"), ["store_id", "subject_id"])
    if mailboxes is not None:
        df = df.join(
            mailboxes.select("store_id", "mailbox_id", "url", "name", "account_number"),
            ["store_id", "mailbox_id"],
        )
    return df.where(cond).select(*messages.columns)


def match_criteria(
    messages: DataFrame,
    mailboxes: DataFrame,
    addresses: DataFrame,
    subjects: DataFrame | None,
    mailbox_pattern: str,
    sender: Matcher,
    subject: Matcher | None = None,
) -> DataFrame:
    """Distinct (store_id, message_id) of scope messages matching the sender
    test and, when given, the subject test.  Subjects are joined only when a
    subject test is on."""
    df = filter_sender(filter_mailbox(messages, mailboxes, mailbox_pattern), addresses, sender)
    if subject is not None:
        if subjects is None:
            raise ValueError("a subject test needs the subjects table")
        df = filter_subject(df, subjects, subject)
    return df.select("store_id", "message_id").distinct()

"""Filing mail by saved delete and move rules that are themselves a table.

Every user saves rules of their own, so rules grow with the stores.  They are
joined like any other table and never pass through the driver:

1. A rule meets the folders it takes mail from by account and folder name, and
   its destination likewise.  This gives each folder its list of rules, in the
   order in which they are tried.
2. Each address and subject gets the list of rules whose test it passes, so a
   pattern is tried once for each text of a store and not for each message.
3. A message joins these lists and takes the first rule that is in all of them.

Messages in the same folder with the same matching rules share their further
way through the folders.  ``run_filing_rules`` works that out once for each such
case, round by round, and then joins it to the messages.

A rule moves a message if the message lies in the rule's source folder (exact
name, the rule's account, URL like the rule's scope), the account has the
destination folder and sender and subject pass.  Nulls never match.  Rules that
are dry runs, deduplicate, or have one folder as source and destination are
left out; stores with unsynchronised changes are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.config import stored
from mailsift.functions.patterns import like, matches_prepared, prepared_pattern
from mailsift.operators.actions import MOVED, apply_moves
from mailsift.operators.reports import blocked_stores, zero_filled, store_universe
from mailsift.operators.selection import messages_by_id
from mailsift.sources.tables import MailTables

_RULE = ["rule_id", "priority", "sender_match", "sender_filter", "tests_subject", "subject_filter"]


@dataclass(frozen=True)
class FilingRules:
    """Saved rules, resolved against the folders, senders and subjects."""

    folders: DataFrame   # store_id, mailbox_id, rules: priority, rule_id, to_mailbox_id in order
    senders: DataFrame   # store_id, sender_id, by_sender: rule_id, tests_subject
    subjects: DataFrame  # store_id, subject_id, by_subject: rule_id

    def written(self, folder: str) -> "FilingRules":
        """The same, stored, for jobs that use them again and again."""
        return FilingRules(**{name: stored(getattr(self, name), f"{folder}/{name}") for name in ("folders", "senders", "subjects")})


def _rules_of_folders(rules: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """(store_id, mailbox_id, to_mailbox_id, and the columns of the rule) for
    every folder that a rule can take mail from."""
    usable = rules.where(
        F.col("job").isin("delete", "move") & ~F.col("dry_run") & (F.col("source_mailbox") != F.col("destination_mailbox"))
    ).withColumn("tests_subject", F.coalesce("use_subject_filter", F.lit(False))).withColumnRenamed("source_mailbox", "name")
    folders = mailboxes.select("store_id", "mailbox_id", "url", "account_number", "name")
    place = ["account_number", "name"]
    own = folders.join(usable.where("store_id is not null"), ["store_id", *place])
    shared = folders.join(usable.where("store_id is null").drop("store_id"), place)
    destinations = mailboxes.groupBy("store_id", "account_number", F.col("name").alias("destination_mailbox")).agg(
        F.min("mailbox_id").alias("to_mailbox_id")
    )
    columns = ["store_id", "mailbox_id", "url", "mailbox_filter", "account_number", "destination_mailbox", *_RULE]
    found = own.select(*columns).unionByName(shared.select(*columns)).where(like("url", F.col("mailbox_filter")))
    return found.join(destinations, ["store_id", "account_number", "destination_mailbox"]).select(
        "store_id", "mailbox_id", "to_mailbox_id", *_RULE
    )


def resolve_filing_rules(tables: MailTables, rules: DataFrame, gate: bool = True) -> FilingRules:
    """Resolve a table of saved rules; with ``gate``, only for stores whose
    changes are all synchronised."""
    mailboxes, addresses, subjects = tables.require("mailboxes", "addresses", "subjects")
    placed = _rules_of_folders(rules, mailboxes)
    if gate:
        placed = placed.join(blocked_stores(tables.require("local_message_actions")[0]), "store_id", "left_anti")
    order = F.struct("priority", "rule_id", "to_mailbox_id")
    folders = placed.groupBy("store_id", "mailbox_id").agg(F.array_sort(F.collect_set(order)).alias("rules"))

    active = placed.select("store_id", *_RULE).distinct()
    exact = F.col("sender_match") == "equals"
    tests = active.select(
        "store_id", "rule_id", "tests_subject",
        F.when(exact, F.col("sender_filter")).alias("exactly"),
        F.when(F.col("sender_match") == "like", prepared_pattern("sender_filter")).alias("pattern"),
    )
    passed = F.coalesce(F.col("address") == F.col("exactly"), matches_prepared("address", F.col("pattern")))
    by_sender = addresses.join(tests, "store_id").where(passed).groupBy("store_id", F.col("address_id").alias("sender_id")).agg(
        F.array_sort(F.collect_set(F.struct("rule_id", "tests_subject"))).alias("by_sender")
    )
    tests = active.where("tests_subject").select("store_id", "rule_id", prepared_pattern("subject_filter").alias("pattern"))
    by_subject = subjects.join(tests, "store_id").where(matches_prepared("subject", F.col("pattern"))).groupBy("store_id", "subject_id").agg(
        F.collect_set("rule_id").alias("by_subject")
    )
    return FilingRules(folders, by_sender, by_subject)


def _matching(messages: DataFrame, rules: FilingRules) -> DataFrame:
    """``messages`` with ``matching``: ids of the rules whose sender and subject
    tests they pass, wherever these take mail from; never empty."""
    tested = messages.join(rules.senders, ["store_id", "sender_id"]).join(rules.subjects, ["store_id", "subject_id"], "left")
    passed = F.filter("by_sender", lambda r: ~r["tests_subject"] | F.coalesce(F.array_contains("by_subject", r["rule_id"]), F.lit(False)))
    tested = tested.withColumn("matching", F.transform(passed, lambda r: r["rule_id"]))
    return tested.where(F.size("matching") > 0).drop("by_sender", "by_subject")


def _first_rule() -> Column:
    """The first of a folder's rules that is among the matching ones."""
    return F.get(F.filter("rules", lambda r: F.array_contains("matching", r["rule_id"])), F.lit(0))


def file_messages(messages: DataFrame, rules: FilingRules) -> DataFrame:
    """What the first rule able to move each message does with it: the rows of
    ``messages`` it moves, with ``rule_id`` and ``to_mailbox_id``.  Rows are
    judged one by one, so ``messages`` may be a stream."""
    there = _matching(messages.join(rules.folders, ["store_id", "mailbox_id"]), rules).withColumn("first", _first_rule())
    return there.where("first is not null").select(*messages.columns, "first.rule_id", "first.to_mailbox_id")


@dataclass(frozen=True)
class FilingResult:
    actions: DataFrame   # store_id, message_id, step, rule_id, from_mailbox_id, to_mailbox_id
    moved: DataFrame     # store_id, message_id, from_mailbox_id, to_mailbox_id, moves, looped
    messages: DataFrame  # the snapshot afterwards
    summary: DataFrame   # store_id, outcome, moved, moves, looped


_MOVES = "array<struct<rule_id: bigint, from_mailbox_id: bigint, to_mailbox_id: bigint>>"


def _follow(cases: DataFrame, folders: DataFrame, folder: str) -> DataFrame:
    """(store_id, mailbox_id, matching, moves, looped): the way from each case's
    folder until no rule fits or the next folder was visited before.

    A round takes every open case one folder further.  No folder is visited
    twice, so there are at most as many rounds as a store has folders.
    """
    spark = cases.sparkSession
    open_ = cases.select("*", F.col("mailbox_id").alias("now"), F.array().cast(_MOVES).alias("moves"))
    schema = None
    for number in range(1 << 30):
        steps = open_.join(folders.withColumnRenamed("mailbox_id", "now"), ["store_id", "now"], "left").withColumn("next", _first_rule())
        to = F.col("next.to_mailbox_id")
        visited = (to == F.col("mailbox_id")) | F.exists("moves", lambda m: m["to_mailbox_id"] == to)
        looped = F.coalesce(visited, F.lit(False))
        goes_on = to.isNotNull() & ~looped
        move = F.struct(F.col("next.rule_id").alias("rule_id"), F.col("now").alias("from_mailbox_id"), to.alias("to_mailbox_id"))
        steps = steps.select(
            "store_id", "mailbox_id", "matching", F.when(goes_on, to).alias("now"),
            F.when(goes_on, F.concat("moves", F.array(move))).otherwise(F.col("moves")).alias("moves"), looped.alias("looped"),
        )
        schema = schema or steps.schema
        steps.write.parquet(f"{folder}/round={number}")
        open_ = spark.read.schema(schema).parquet(f"{folder}/round={number}").where("now is not null").drop("looped")
        if open_.isEmpty():
            break
    return spark.read.schema(schema).parquet(folder).where("now is null and size(moves) > 0").drop("now", "round")


def run_filing_rules(tables: MailTables, rules: DataFrame, work_dir: str) -> FilingResult:
    """Move every message by the first rule that fits, again and again, until
    none fits any more or the message would return to a folder it was in.

    Writes ``actions`` (every single move), ``moved`` (one row for each message
    moved), ``messages`` (the snapshot afterwards) and ``summary`` (per store)
    under ``work_dir`` and returns them, read back.
    """
    messages, mailboxes, pending = tables.require("messages", "mailboxes", "local_message_actions")
    resolved = resolve_filing_rules(tables, rules).written(f"{work_dir}/rules")
    narrow = messages.select("store_id", "message_id", "mailbox_id", "sender_id", "subject_id")
    able = narrow.join(resolved.folders, ["store_id", "mailbox_id"], "left_semi")
    candidates = stored(_matching(able, resolved).select("store_id", "message_id", "mailbox_id", "matching").distinct(), f"{work_dir}/candidates")
    case = ["store_id", "mailbox_id", "matching"]
    ways = _follow(candidates.select(*case).distinct(), resolved.folders, f"{work_dir}/ways")

    last = F.element_at("moves", -1)["to_mailbox_id"]
    found = candidates.join(ways, case)
    actions = stored(found.select("store_id", "message_id", F.posexplode("moves").alias("step", "move")).select(
        "store_id", "message_id", (F.col("step") + 1).alias("step"), "move.*"), f"{work_dir}/actions")
    moved = stored(found.select(
        "store_id", "message_id", F.col("mailbox_id").alias("from_mailbox_id"), last.alias("to_mailbox_id"),
        F.size("moves").cast("bigint").alias("moves"), "looped"), f"{work_dir}/moved")
    after = stored(apply_moves(messages_by_id(messages), moved.withColumn("status", F.lit(MOVED))), f"{work_dir}/messages")

    counts = moved.groupBy("store_id").agg(
        F.count("*").alias("moved"), F.sum("moves").alias("moves"), F.count_if("looped").alias("looped")
    )
    filled = zero_filled(store_universe(messages, mailboxes, pending), counts, "moved", "moves", "looped")
    blocked = blocked_stores(pending).withColumn("blocked", F.lit(True))
    outcome = F.when(F.col("blocked"), "blocked").when(F.col("moved") == 0, "no_matches").otherwise("done")
    summary = filled.join(blocked, "store_id", "left").select("store_id", outcome.alias("outcome"), "moved", "moves", "looped")
    return FilingResult(actions, moved, after, stored(summary, f"{work_dir}/summary"))

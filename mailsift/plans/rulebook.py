"""Saved cleanup rules: checking, previewing, comparing and applying them.

``cleanup_rules`` is a small, fixed settings table (one row per saved rule),
so it is read to the driver once and each rule becomes a ``Rule`` value.
The data never goes through the driver: every folder, sender and subject row
gets the list of rules it fits, and a message joins these lists once.  What
is left after comparing them are the rules that reach the message, so a row
is repeated only for those, and only in the result.

Each rule sees the folders that the previous one left.  Delete and move rules
depend on nothing but a message's folder, sender and subject, so consecutive
ones are replayed for each message in a single pass.  A deduplicate rule
compares messages with each other and takes a pass of its own.  The running
state is the small table of moves made so far, written after every pass
(cutting the lineage); the snapshot is rebuilt from it once at the end.

Little of a message is sent between tasks.  Numbers stand for the long store
ids meanwhile, and a pass looks up moves only for messages that can be in its
folders by now.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.config import new_work_dir, stored
from mailsift.functions.patterns import like
from mailsift.operators.actions import FAILED, MOVED, SKIPPED, apply_moves
from mailsift.operators.duplicates import KEY
from mailsift.operators.reports import blocked_stores, store_universe
from mailsift.operators.selection import Equals, Like, messages_by_id
from mailsift.plans.jobs import folder_plan, refused_stores, select_candidates
from mailsift.plans.rules import Rule, RuleRejected
from mailsift.sources.tables import MailTables


@dataclass(frozen=True)
class SavedRule:
    rule_id: int
    priority: int
    store_id: str | None
    job: str
    dry_run: bool
    rule: Rule | None      # None when the row can't be read as a rule
    problem: str | None    # why the rule must not run; previews still evaluate it


def _to_rule(row) -> Rule:
    sender = None
    if row["job"] in ("delete", "move"):
        if row["sender_match"] == "equals":
            sender = Equals(row["sender_filter"])
        elif row["sender_match"] == "like":
            sender = Like(row["sender_filter"])
        else:
            raise RuleRejected(f"unknown sender_match {row['sender_match']!r}")
    subject = Like(row["subject_filter"]) if row["use_subject_filter"] and row["job"] != "deduplicate" else None
    return Rule(
        job=row["job"],
        mailbox_like=row["mailbox_filter"],
        sender=sender,
        subject=subject,
        source=row["source_mailbox"],
        destination=row["destination_mailbox"],
        account=row["account_number"],
        dry_run=bool(row["dry_run"]),
        store_id=row["store_id"],
    )


def saved_rules(cleanup_rules: DataFrame) -> list[SavedRule]:
    """The rules table as values, in run order (priority, then rule_id)."""
    out = []
    for row in cleanup_rules.orderBy("priority", "rule_id").collect():
        rule = problem = None
        try:
            rule = _to_rule(row)
            rule.validate()
        except RuleRejected as exc:
            problem = str(exc)
        out.append(SavedRule(row["rule_id"], row["priority"], row["store_id"], row["job"],
                             bool(row["dry_run"]), rule, problem))
    return out


# ------------------------------------------------------------------ per-rule folder decisions


def _per_store_flags(mailboxes: DataFrame, rules: list[tuple[int, Rule]]) -> DataFrame:
    """One aggregate over ``mailboxes`` giving, per store and rule, whether
    the source exists, the lowest destination id and whether a destination
    folder lies inside the rule's scope."""
    aggs = []
    for rid, rule in rules:
        acct = F.col("account_number") == F.lit(rule.account)
        src = F.coalesce(acct & (F.col("name") == F.lit(rule.source)), F.lit(False))
        dst = F.coalesce(acct & (F.col("name") == F.lit(rule.destination)), F.lit(False))
        aggs += [
            F.max(src).alias(f"_src_{rid}"),
            F.max(dst).alias(f"_dst_{rid}"),
            F.min(F.when(dst, F.col("mailbox_id"))).alias(f"_dest_id_{rid}"),
            F.max(dst & F.coalesce(like("url", rule.mailbox_like), F.lit(False))).alias(f"_dst_in_scope_{rid}"),
        ]
    return mailboxes.groupBy("store_id").agg(*aggs)


def folder_decisions(tables: MailTables, rules: list[SavedRule], gate: bool) -> DataFrame:
    """(store_id, mailbox_id, decisions, is_destination) for every folder in
    the scope of a rule.  ``decisions`` says for each such rule what happens
    to a candidate there: (rule_id, status, to_mailbox_id).  One aggregate and
    one join over ``mailboxes``: ``jobs.folder_plan`` for many rules."""
    mailboxes, = tables.require("mailboxes")
    joined = mailboxes.join(_per_store_flags(mailboxes, [(r.rule_id, r.rule) for r in rules]), "store_id")
    entries = []
    is_destination = F.lit(False)
    for rid, rule in ((r.rule_id, r.rule) for r in rules):
        in_scope = F.coalesce(like("url", rule.mailbox_like), F.lit(False))
        if rule.store_id is not None:
            in_scope = in_scope & (F.col("store_id") == F.lit(rule.store_id))
        is_source = F.coalesce(
            (F.col("account_number") == F.lit(rule.account)) & (F.col("name") == F.lit(rule.source)), F.lit(False)
        )
        status = (
            F.when(~F.col(f"_src_{rid}") | F.col(f"_dest_id_{rid}").isNull(), F.lit("failed"))
            .when(is_source, F.lit(MOVED))
            .otherwise(F.lit("skipped"))
        )
        entries.append(F.when(in_scope, F.struct(
            F.lit(rid).cast("long").alias("rule_id"),
            status.alias("status"),
            F.when(status == MOVED, F.col(f"_dest_id_{rid}")).alias("to_mailbox_id"),
        )))
        is_destination = is_destination | F.coalesce(F.col(f"_dest_id_{rid}") == F.col("mailbox_id"), F.lit(False))
    table = joined.select(
        "store_id", "mailbox_id", F.array_compact(F.array(*entries)).alias("decisions"),
        is_destination.alias("is_destination"),
    ).where(F.size("decisions") > 0)
    if gate:
        lma, = tables.require("local_message_actions")
        table = table.join(lma.select("store_id").distinct(), "store_id", "left_anti")
    return table


def _rules_met(lookup: DataFrame, id_col: str, out_col: str, value_col: str, rules_col: str,
               tests: list[tuple[int, object]]) -> DataFrame:
    """(store_id, out_col, rules_col): ids of the rules whose test a lookup
    row passes, from a single scan; rows that pass none are left out."""
    hits = F.array(*[F.when(matcher.test(value_col), F.lit(rid).cast("long")) for rid, matcher in tests])
    return lookup.select(
        "store_id", F.col(id_col).alias(out_col), F.array_compact(hits).alias(rules_col)
    ).where(F.size(rules_col) > 0)


def _with_matching_rules(
    tables: MailTables, messages: DataFrame, rules: list[SavedRule], work_dir: str | None = None
) -> DataFrame:
    """(store_id, message_id, mailbox_id, matching): the delete and move rules,
    in the order of ``rules``, whose sender and subject tests a message passes.

    With ``work_dir`` the rules of each address and subject are stored there
    first.  Most pass none, which Spark then knows: it needn't shuffle messages
    to join the few that do."""
    def known(lists: DataFrame, name: str) -> DataFrame:
        return lists if work_dir is None else stored(lists, f"{work_dir}/{name}")

    addresses, = tables.require("addresses")
    by_sender = _rules_met(addresses, "address_id", "sender_id", "address", "matching",
                           [(r.rule_id, r.rule.sender) for r in rules])
    picked = messages.join(known(by_sender, "senders"), ["store_id", "sender_id"])
    with_subject = [r for r in rules if r.rule.subject is not None]
    if with_subject:
        subjects, = tables.require("subjects")
        met = _rules_met(subjects, "subject_id", "subject_id", "subject", "_by_subject",
                         [(r.rule_id, r.rule.subject) for r in with_subject])
        needs = [r.rule_id for r in with_subject]
        picked = picked.join(known(met, "subjects"), ["store_id", "subject_id"], "left").withColumn("matching", F.filter(
            "matching",
            lambda rid: ~rid.isin(needs) | F.coalesce(F.array_contains("_by_subject", rid), F.lit(False)),
        )).where(F.size("matching") > 0)
    return picked.select("store_id", "message_id", "mailbox_id", "matching")


def _decision(decisions: Column, rule_id: Column) -> Column:
    """What a folder's decisions say about one rule; null outside its scope."""
    return F.get(F.filter(decisions, lambda d: d["rule_id"] == rule_id), F.lit(0))


# ------------------------------------------------------------------ checks


def rule_sanity_checks(cleanup_rules: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Per rule and store it applies to: do its folders exist, are source
    and destination the same, and is the destination inside the scope?

    All rules are checked in one aggregate over ``mailboxes``; a rule naming
    a store that has no folders still gets its row (all flags false except
    ``same_folder``)."""
    spark = cleanup_rules.sparkSession
    rows = cleanup_rules.collect()
    schema = ("rule_id long, store_id string, source_exists boolean, destination_exists boolean, "
              "same_folder boolean, destination_in_scope boolean")
    if not rows:
        return spark.createDataFrame([], schema)
    checks = [
        (r["rule_id"], Rule("deduplicate", mailbox_like=r["mailbox_filter"], source=r["source_mailbox"],
                            destination=r["destination_mailbox"], account=r["account_number"]))
        for r in rows
    ]
    flags = _per_store_flags(mailboxes, checks)
    entries = []
    for r in rows:
        rid = r["rule_id"]
        applies = F.lit(True) if r["store_id"] is None else F.col("store_id") == F.lit(r["store_id"])
        entries.append(F.struct(
            F.lit(rid).cast("long").alias("rule_id"),
            applies.alias("applies"),
            F.col(f"_src_{rid}").alias("source_exists"),
            F.col(f"_dst_{rid}").alias("destination_exists"),
            F.lit(r["source_mailbox"] == r["destination_mailbox"]).alias("same_folder"),
            F.col(f"_dst_in_scope_{rid}").alias("destination_in_scope"),
        ))
    found = (
        flags.select("store_id", F.explode(F.array(*entries)).alias("e"))
        .where("e.applies")
        .select("e.rule_id", "store_id", "e.source_exists", "e.destination_exists", "e.same_folder",
                "e.destination_in_scope")
    )
    named = [(r["rule_id"], r["store_id"], r["source_mailbox"] == r["destination_mailbox"])
             for r in rows if r["store_id"] is not None]
    if not named:
        return found
    absent = (
        spark.createDataFrame(named, "rule_id long, store_id string, same_folder boolean")
        .join(mailboxes.select("store_id").distinct(), "store_id", "left_anti")
        .select("rule_id", "store_id", F.lit(False).alias("source_exists"), F.lit(False).alias("destination_exists"),
                "same_folder", F.lit(False).alias("destination_in_scope"))
    )
    return found.unionByName(absent)


# ------------------------------------------------------------------ one pass over many rules


def _surplus_of_rules(messages: DataFrame, folders: DataFrame, rule_ids: list[int]) -> DataFrame:
    """Redundant copies under each of several deduplicate rules, whose scopes
    and decisions ``folders`` holds.

    One aggregate finds the copy of each email that every rule keeps; the long
    email ids are not sent between tasks again.  A copy is repeated last, for the
    rules under which it is redundant, so only those copies are compared to find
    repeated rows.
    """
    copies = messages.where("global_message_id is not null")
    lowest = [F.min(F.when(F.array_contains("decisions.rule_id", F.lit(i).cast("long")), F.col("message_id"))) for i in rule_ids]
    kept = copies.join(folders, ["store_id", "mailbox_id"]).groupBy(*KEY).agg(
        F.array(*[F.struct(F.lit(i).cast("long").alias("rule_id"), low.alias("message_id")) for i, low in zip(rule_ids, lowest)]).alias("kept")
    )
    kept_by = kept.select("store_id", F.inline("kept")).where("message_id is not null").groupBy("store_id", "message_id").agg(
        F.collect_set("rule_id").alias("kept_by")
    )
    found = _possibly_in(copies, folders, None).select("store_id", "message_id", "mailbox_id").join(
        kept_by, ["store_id", "message_id"], "left"
    ).join(folders, ["store_id", "mailbox_id"])
    surplus = F.filter("decisions", lambda d: ~F.coalesce(F.array_contains("kept_by", d["rule_id"]), F.lit(False)))
    found = found.select("store_id", "message_id", "mailbox_id", surplus.alias("surplus")).where(F.size("surplus") > 0)
    return found.distinct().select("store_id", "message_id", "mailbox_id", F.inline("surplus"))


def rule_candidates(tables: MailTables, rules: list[SavedRule], gate: bool) -> DataFrame:
    """Candidates of several rules, each evaluated alone on the same tables.

    (rule_id, store_id, message_id, mailbox_id, status, to_mailbox_id); one
    row per rule and distinct candidate.  Rules that must not run are
    evaluated too, so a preview shows what they would reach.  What the rules
    say about folders is stored first: Spark then knows how little it is and
    needn't shuffle messages to join it.
    """
    messages, = tables.require("messages")
    work_dir = new_work_dir(messages.sparkSession, "rule-candidates")
    live = [r for r in rules if r.rule is not None]
    criteria = [r for r in live if r.rule.job != "deduplicate"]
    dedup = [r for r in live if r.rule.job == "deduplicate"]
    cols = ["rule_id", "store_id", "message_id", "mailbox_id", "status", "to_mailbox_id"]

    parts = []
    if criteria:
        folders = stored(folder_decisions(tables, criteria, gate), f"{work_dir}/folders")
        reached = _with_matching_rules(tables, _possibly_in(messages, folders, None), criteria).join(folders, ["store_id", "mailbox_id"])
        hits = F.filter("decisions", lambda d: F.array_contains("matching", d["rule_id"]))
        reached = reached.select("store_id", "message_id", "mailbox_id", hits.alias("hits")).where(F.size("hits") > 0)
        parts.append(reached.distinct().select("store_id", "message_id", "mailbox_id", F.inline("hits")).select(*cols))
    if dedup:
        folders = stored(folder_decisions(tables, dedup, gate).drop("is_destination"), f"{work_dir}/deduplicated")
        parts.append(_surplus_of_rules(messages, folders, [r.rule_id for r in dedup]).select(*cols))
    if not parts:
        return messages.sparkSession.createDataFrame(
            [], "rule_id long, store_id string, message_id long, mailbox_id long, status string, to_mailbox_id long")
    return reduce(DataFrame.unionByName, parts)


def cleanup_rules_preview(tables: MailTables, rules: list[SavedRule]) -> DataFrame:
    """(rule_id, store_id, candidates) for every rule and store with any."""
    cands = rule_candidates(tables, rules, gate=True)
    return cands.groupBy("rule_id", "store_id").agg(F.count(F.lit(1)).alias("candidates"))


def rule_overlap(tables: MailTables, rules: list[SavedRule]) -> DataFrame:
    """Messages selected by two or more delete/move rules.

    (store_id, message_id, rules, first_rule_id): ``first_rule_id`` is the
    one that would run first (lowest priority, then lowest rule_id).
    """
    criteria = [r for r in rules if r.job in ("delete", "move")]
    if not criteria:
        return tables.messages.sparkSession.createDataFrame([], "store_id string, message_id long, rules long, first_rule_id long")
    order = {r.rule_id: i for i, r in enumerate(rules)}
    cands = rule_candidates(tables, criteria, gate=False)
    rank = F.create_map(*[x for rid, i in order.items() for x in (F.lit(rid), F.lit(i))])
    return (
        cands.withColumn("_order", rank[F.col("rule_id")])
        .groupBy("store_id", "message_id")
        .agg(F.count(F.lit(1)).alias("rules"), F.min_by("rule_id", "_order").alias("first_rule_id"))
        .where("rules >= 2")
    )


def rule_impact_by_folder(tables: MailTables, rules: list[SavedRule]) -> DataFrame:
    """Candidates of every saved rule per folder, to spot rules that reach
    folders the user did not mean: (rule_id, store_id, mailbox_id, url,
    meant, candidates).  ``meant`` is true for the rule's own source folder.
    """
    mailboxes, = tables.require("mailboxes")
    live = [r for r in rules if r.rule is not None]
    counts = rule_candidates(tables, live, gate=False).groupBy("rule_id", "store_id", "mailbox_id").agg(
        F.count(F.lit(1)).alias("candidates")
    )
    meant = F.lit(False)
    for saved in live:
        own = (F.col("account_number") == F.lit(saved.rule.account)) & (F.col("name") == F.lit(saved.rule.source))
        meant = F.when(F.col("rule_id") == saved.rule_id, F.coalesce(own, F.lit(False))).otherwise(meant)
    return counts.join(mailboxes, ["store_id", "mailbox_id"]).select(
        "rule_id", "store_id", "mailbox_id", "url", meant.alias("meant"), "candidates"
    )


# ------------------------------------------------------------------ applying in order


@dataclass(frozen=True)
class RulebookResult:
    actions: DataFrame     # rule_id, store_id, message_id, from/to mailbox, status
    messages: DataFrame    # final snapshot
    rejected: DataFrame    # rule_id, store_id (null = whole rule), reason


ACTIONS_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("from_mailbox_id", T.LongType()),
    T.StructField("to_mailbox_id", T.LongType()),
    T.StructField("status", T.StringType()),
])


REPORT_SCHEMA = "rule_id long, store_id string, outcome string, matched long, moved long, skipped long, failed long"

_DONE = "array<struct<rule_id: bigint, from_mailbox_id: bigint, to_mailbox_id: bigint, status: string>>"
_DECISIONS = "array<struct<rule_id: bigint, status: string, to_mailbox_id: bigint>>"


@dataclass(frozen=True)
class _Moves:
    """What the passes so far have moved."""

    latest: DataFrame  # store_id, message_id, to_mailbox_id: where each moved message is now
    left: DataFrame    # store_id, mailbox_id: the folders that messages were moved from

    def apply(self, messages: DataFrame) -> DataFrame:
        """Rows of ``messages`` with the folders they are in now."""
        now = F.coalesce(F.col("to_mailbox_id"), F.col("mailbox_id"))
        return messages.join(self.latest, ["store_id", "message_id"], "left").withColumn("mailbox_id", now).select(*messages.columns)


def _possibly_in(messages: DataFrame, folders: DataFrame, moves: _Moves | None) -> DataFrame:
    """Messages, as before any move, that can be in one of ``folders`` now: they
    were there or in a folder that messages have left."""
    places = folders.select("store_id", "mailbox_id")
    if moves is not None:
        places = places.unionByName(moves.left)
    return messages.join(places, ["store_id", "mailbox_id"], "left_semi")


def replay_rules(tables: MailTables, rules: list[SavedRule], work_dir: str, moves: _Moves | None = None) -> DataFrame:
    """Actions of consecutive delete and move rules, from one pass.

    (store_id, message_id, step, rule_id, from_mailbox_id, to_mailbox_id,
    status).  Every message goes through its matching rules in order; a rule
    that moves it decides in which folder the next one finds it, unless the
    rule is a dry run.  ``step`` numbers the actions of a message.  What the
    rules say about folders, addresses and subjects is stored in ``work_dir``.
    Messages start where ``moves`` have put them.
    """
    messages, = tables.require("messages")
    folders = stored(folder_decisions(tables, rules, gate=True), f"{work_dir}/folders")
    picked = _with_matching_rules(tables, _possibly_in(messages, folders, moves), rules, work_dir)
    if moves is not None:
        picked = moves.apply(picked)
    # At most one destination folder for each rule and store.
    destinations = folders.where("is_destination").groupBy("store_id").agg(
        F.collect_set(F.struct("mailbox_id", "decisions")).alias("destinations")
    )
    found = (
        picked.join(folders.drop("is_destination"), ["store_id", "mailbox_id"])
        .join(destinations, "store_id", "left")
    )

    dry_runs = [r.rule_id for r in rules if r.dry_run]

    def step(state: Column, rule_id: Column) -> Column:
        decision = _decision(state["decisions"], rule_id)
        moved = F.coalesce(decision["status"] == MOVED, F.lit(False))
        if dry_runs:
            moved = moved & ~rule_id.isin(dry_runs)
        target = F.get(F.filter("destinations", lambda d: d["mailbox_id"] == decision["to_mailbox_id"]), F.lit(0))
        action = F.struct(rule_id.alias("rule_id"), state["mailbox_id"].alias("from_mailbox_id"),
                          decision["to_mailbox_id"].alias("to_mailbox_id"), decision["status"].alias("status"))
        return F.struct(
            F.when(moved, decision["to_mailbox_id"]).otherwise(state["mailbox_id"]).alias("mailbox_id"),
            F.when(moved, F.coalesce(target["decisions"], F.array().cast(_DECISIONS)))
            .otherwise(state["decisions"]).alias("decisions"),
            F.when(decision.isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(action))).alias("done"),
        )

    start = F.struct("mailbox_id", "decisions", F.array().cast(_DONE).alias("done"))
    done = F.aggregate("matching", start, step, lambda state: state["done"])
    acted = found.select("store_id", "message_id", done.alias("done")).where(F.size("done") > 0).distinct()
    return acted.select("store_id", "message_id", F.posexplode("done").alias("step", "action")).select(
        "store_id", "message_id", "step", "action.*"
    )


def _passes(rules: list[SavedRule]) -> list[list[SavedRule]]:
    """Rules in order, consecutive delete and move rules together."""
    passes: list[list[SavedRule]] = []
    for saved in rules:
        alone = saved.rule.job == "deduplicate"
        if alone or not passes or passes[-1][0].rule.job == "deduplicate":
            passes.append([saved])
        else:
            passes[-1].append(saved)
    return passes


def _refused(mailboxes: DataFrame, saved: SavedRule) -> DataFrame:
    """Stores where a deduplicate rule doesn't run: (rule_id, store_id, reason)."""
    stores = refused_stores(mailboxes, saved.rule)
    if saved.rule.store_id is not None:
        stores = stores.where(F.col("store_id") == saved.rule.store_id)
    return stores.select(F.lit(saved.rule_id).cast("long").alias("rule_id"), "store_id",
                         F.lit("destination folder is inside the scope").alias("reason"))


def _numbered(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """``rows`` with the numbers of their stores as ``store_id``."""
    return rows.join(stores, "store_id", "left").withColumn("store_id", F.col("number")).select(*rows.columns)


def _named(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """``rows`` with the ids of their stores again."""
    names = stores.select(F.col("number").alias("store_id"), F.col("store_id").alias("name"))
    return rows.join(names, "store_id", "left").withColumn("store_id", F.col("name")).select(*rows.columns)


def _for_numbers(rules: list[SavedRule], stores: DataFrame) -> list[SavedRule]:
    """The rules for tables with store numbers; -1 is a store without messages."""
    own = [r.rule.store_id for r in rules if r.rule.store_id is not None]
    numbers = {row["store_id"]: row["number"] for row in stores.where(F.col("store_id").isin(own)).collect()} if own else {}
    return [r if r.rule.store_id is None else replace(r, rule=replace(r.rule, store_id=numbers.get(r.rule.store_id, -1))) for r in rules]


def apply_cleanup_rules(
    tables: MailTables, rules: list[SavedRule], work_dir: str, dry_runs: bool = False
) -> RulebookResult:
    """Run the non-dry-run rules in order, each on what the previous one left.
    With ``dry_runs`` the others take their turn too: their actions say what
    they would do then, and change nothing.

    Writes ``work_dir/actions`` (one table for all rules, partitioned by
    pass), ``work_dir/messages`` (the final snapshot) and
    ``work_dir/rejected``.  The snapshot after each pass is never
    materialised: the moves made so far (``work_dir/moves/pass=N``) are, and
    each pass reads ``base ⟕ moves``.  ``work_dir/stores`` numbers the stores.
    """
    messages, mailboxes = tables.require("messages", "mailboxes")
    spark = messages.sparkSession
    live = [r for r in rules if dry_runs or not r.dry_run]
    previews = [r.rule_id for r in live if r.dry_run]
    stores = stored(
        messages.select("store_id").distinct().withColumn("number", F.monotonically_increasing_id()), f"{work_dir}/stores"
    )
    names = ("messages", "mailboxes", "addresses", "subjects", "local_message_actions")
    numbered = tables.replace(**{name: _numbered(table, stores) for name, table in zip(names, tables.require(*names))})
    runnable = [r for r in live if r.problem is None]
    for saved in runnable:
        if saved.rule.job == "deduplicate":
            _refused(mailboxes, saved).write.mode("append").parquet(f"{work_dir}/rejected")
    passes = _passes(_for_numbers(runnable, stores))
    moves = None
    for number, group in enumerate(passes):
        # Candidates are de-duplicated inside the selection, so a pass reads
        # the raw rows (no whole-table de-duplication).
        resolved = f"{work_dir}/resolved/pass={number}"
        if group[0].rule.job == "deduplicate":
            folders = stored(folder_plan(numbered, group[0].rule), f"{resolved}/folders")
            current = _possibly_in(numbered.messages, folders, moves)
            if moves is not None:
                current = moves.apply(current)
            actions = select_candidates(numbered.replace(messages=current), group[0].rule, folders=folders).select(
                "store_id", "message_id", F.lit(0).alias("step"), F.lit(group[0].rule_id).cast("long").alias("rule_id"),
                F.col("mailbox_id").alias("from_mailbox_id"), "to_mailbox_id", "status",
            )
        else:
            actions = replay_rules(numbered, group, resolved, moves)
        acted = stored(_named(actions, stores), f"{work_dir}/actions/pass={number}")
        moved = _numbered(acted.where((F.col("status") == MOVED) & ~F.col("rule_id").isin(previews)), stores)
        left = stored(moved.select("store_id", F.col("from_mailbox_id").alias("mailbox_id")).distinct(), f"{resolved}/left")
        latest = moved.groupBy("store_id", "message_id").agg(F.max_by("to_mailbox_id", "step").alias("to_mailbox_id"))
        if moves is not None:
            latest = moves.latest.join(latest, ["store_id", "message_id"], "left_anti").unionByName(latest)
            left = moves.left.unionByName(left)
        moves = _Moves(stored(latest, f"{work_dir}/moves/pass={number}"), left)
    rejected = [(r.rule_id, None, r.problem) for r in live if r.problem is not None]
    spark.createDataFrame(rejected, "rule_id long, store_id string, reason string") \
        .write.mode("append").parquet(f"{work_dir}/rejected")
    final = messages_by_id(numbered.messages)
    if moves is not None:
        final = apply_moves(final, moves.latest.withColumn("status", F.lit(MOVED)))
    _named(final, stores).write.option("compression", "zstd").mode("errorifexists").parquet(f"{work_dir}/messages")
    if passes:
        actions = spark.read.schema(ACTIONS_SCHEMA).parquet(f"{work_dir}/actions")
    else:
        actions = spark.createDataFrame([], ACTIONS_SCHEMA)
    return RulebookResult(
        actions.select(*ACTIONS_SCHEMA.fieldNames()),
        spark.read.parquet(f"{work_dir}/messages"),
        spark.read.parquet(f"{work_dir}/rejected"),
    )


def report_cleanup_rules(tables: MailTables, rules: list[SavedRule], work_dir: str) -> DataFrame:
    """Run all rules in order, dry runs included, and say for each rule and
    store it covers how that ended: (rule_id, store_id, outcome, matched,
    moved, skipped, failed).

    ``outcome`` is the first that applies of 'blocked' (changes wait to be
    synchronised), 'rejected' (the rule is not safe there), 'no_matches',
    'dry_run' and 'done'.  Only rules that are done count what they moved,
    skipped and failed on.  Writes what ``apply_cleanup_rules`` writes.
    """
    messages, mailboxes, pending = tables.require("messages", "mailboxes", "local_message_actions")
    spark = messages.sparkSession
    result = apply_cleanup_rules(tables, rules, work_dir, dry_runs=True)
    named = spark.createDataFrame([(r.store_id,) for r in rules if r.store_id is not None], "store_id string")
    entries = [
        F.when(
            F.lit(r.store_id is None) | (F.col("store_id") == F.lit(r.store_id)),
            F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.lit(r.dry_run).alias("dry_run")),
        )
        for r in rules
    ]
    everywhere = store_universe(messages, mailboxes, pending)
    shared = [e for e, r in zip(entries, rules) if r.store_id is None]
    own = [e for e, r in zip(entries, rules) if r.store_id is not None]
    covered = [
        stores.select("store_id", F.inline(F.array_compact(F.array(*some))))
        for stores, some in ((everywhere, shared), (named.distinct(), own)) if some
    ]
    if not covered:
        return spark.createDataFrame([], REPORT_SCHEMA)
    key = ["rule_id", "store_id"]
    counts = result.actions.groupBy(*key).agg(
        F.count("*").alias("_matched"), *(F.count_if(F.col("status") == s).alias(f"_{s}") for s in (MOVED, SKIPPED, FAILED))
    )
    rejected = result.rejected.select(*key).distinct().withColumn("_rejected", F.lit(True))
    whole = rejected.where("store_id is null").select("rule_id", F.lit(True).alias("_whole"))
    blocked = blocked_stores(pending).withColumn("_blocked", F.lit(True))
    found = (
        reduce(DataFrame.unionByName, covered)
        .join(counts, key, "left").join(rejected, key, "left").join(whole, "rule_id", "left").join(blocked, "store_id", "left")
    )
    outcome = (
        F.when(F.col("_blocked"), "blocked").when(F.coalesce("_rejected", "_whole"), "rejected")
        .when(F.col("_matched").isNull(), "no_matches").when(F.col("dry_run"), "dry_run").otherwise("done")
    )
    found = found.withColumn("outcome", outcome)
    ran, done = F.col("outcome").isin("dry_run", "done"), F.col("outcome") == "done"
    return found.select(
        *key, "outcome", F.when(ran, F.col("_matched")).otherwise(0).cast("long").alias("matched"),
        *(F.when(done, F.col(f"_{s}")).otherwise(0).cast("long").alias(s) for s in (MOVED, SKIPPED, FAILED)),
    )

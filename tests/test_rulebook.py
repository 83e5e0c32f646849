"""Saved rules applied in order, checked against running each rule as its
own job on the snapshot the previous rule left."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from mailsift.operators.actions import apply_moves
from mailsift.operators.duplicates import surplus_duplicates
from mailsift.operators.selection import distinct_messages, filter_mailbox
from mailsift.plans.jobs import run_job
from mailsift.plans.rulebook import apply_cleanup_rules, cleanup_rules_preview, rule_candidates, rule_overlap, saved_rules
from mailsift.sources.tables import MAIL_TABLES
from tests.fixture import fixture_tables

# rule_id, job, mailbox_filter, sender_filter, sender_match, subject_filter, use_subject_filter,
# source_mailbox, destination_mailbox, account_number, dry_run, store_id, priority
RULES = [
    (1, "delete", "%INBOX%", "%example.com", "like", None, False, "INBOX", "Deleted Messages", 1, False, None, 1),
    (2, "move", "%", "alerts@shop.test", "equals", None, False, "INBOX", "Archive", 1, False, "a", 2),
    (7, "move", "%", "%shop.test", "like", None, False, "Archive", "Deleted Messages", 1, False, None, 2),
    (3, "delete", "%", "%", "like", None, False, "INBOX", "Deleted Messages", 1, True, None, 0),
    (4, "deduplicate", "%INBOX%", None, None, None, False, "INBOX", "Deleted Messages", 1, False, None, 3),
    (5, "delete", "%INBOX%", "%", "like", "%receipt%", True, "INBOX", "Deleted Messages", 1, False, "b", 3),
    (6, "move", "%INBOX%", "%", "bogus", None, False, "INBOX", "Archive", 1, False, None, 4),
]


def _sequential(tables, rules):
    """Each non-dry-run rule as one job on the previous rule's snapshot."""
    snapshot = distinct_messages(tables.messages)
    actions = []
    for saved in rules:
        if saved.dry_run or saved.rule is None:
            continue
        result = run_job(tables.replace(messages=snapshot), saved.rule)
        acts = result.actions.collect()
        actions += [(saved.rule_id, r["store_id"], r["message_id"], r["from_mailbox_id"], r["to_mailbox_id"],
                     r["status"]) for r in acts]
        snapshot = apply_moves(snapshot, result.actions)
    return sorted(actions), sorted(tuple(r) for r in snapshot.collect())


def test_rules_in_order_equal_one_job_per_rule(spark):
    base = fixture_tables(spark, stores=("a", "b"), pending=None, repeat_rows=True)
    tables = base.replace(cleanup_rules=spark.createDataFrame(RULES, MAIL_TABLES["cleanup_rules"]))
    rules = saved_rules(tables.cleanup_rules)
    assert [r.rule_id for r in rules] == [3, 1, 2, 7, 4, 5, 6]
    work = os.path.join(tempfile.mkdtemp(prefix="rulebook-"), "run")
    got = apply_cleanup_rules(tables, rules, work)
    got_actions = sorted(tuple(r) for r in got.actions.collect())
    want_actions, want_messages = _sequential(tables, rules)
    assert got_actions == want_actions
    assert sorted(tuple(r) for r in got.messages.select(*MAIL_TABLES["messages"].fieldNames()).collect()) \
        == want_messages
    rejected = {r["rule_id"] for r in got.rejected.collect()}
    acted = {a[0] for a in got_actions}
    assert 6 in rejected and 3 not in acted and {1, 2, 4, 5, 7} <= acted
    # Message 5 of store a goes to the archive, where the next rule finds it.
    assert [a[3:] for a in got_actions if a[1:3] == ("a", 5) and a[0] in (2, 7)] == [(1, 4, "moved"), (4, 3, "moved")]
    # Rules 1, 2 and 7 share a pass; the deduplicate rule has its own.
    assert len([name for name in os.listdir(f"{work}/actions") if name.startswith("pass=")]) == 3


def test_later_passes_find_moved_messages_by_store_number(spark):
    # The third pass covers only a folder that the first one moves mail to; no store is named c.
    rules = [
        (1, "move", "%INBOX%", "%shop.test", "like", None, False, "INBOX", "Archive", 1, False, None, 1),
        (2, "deduplicate", "%INBOX%", None, None, None, False, "INBOX", "Deleted Messages", 1, False, "b", 2),
        (3, "delete", "%Archive", "alerts@shop.test", "equals", None, False, "Archive", "Deleted Messages", 1, False, None, 3),
        (4, "delete", "%", "%", "like", None, False, "INBOX", "Deleted Messages", 1, False, "c", 4),
    ]
    tables = fixture_tables(spark, stores=("a", "b"), repeat_rows=True)
    saved = saved_rules(spark.createDataFrame(rules, MAIL_TABLES["cleanup_rules"]))
    work = os.path.join(tempfile.mkdtemp(prefix="rulebook-"), "run")
    got = apply_cleanup_rules(tables, saved, work)
    actions = sorted(tuple(r) for r in got.actions.collect())
    assert (actions, sorted(tuple(r) for r in got.messages.collect())) == _sequential(tables, saved)
    assert {(a[0], a[1]) for a in actions if a[5] == "moved"} == {(1, "a"), (1, "b"), (2, "b"), (3, "a"), (3, "b")}
    # Long store ids are not sent along with every message.
    assert dict(spark.read.parquet(f"{work}/moves/pass=2").dtypes)["store_id"] == "bigint"


def test_previews_include_rules_that_must_not_run(spark):
    # The destination of rule 1 is its source, and the trash of rule 2 lies in its scope.
    rules = [
        (1, "delete", "%INBOX%", "%example.com", "like", None, False, "INBOX", "INBOX", 1, True, None, 1),
        (2, "deduplicate", "%", None, None, None, False, "INBOX", "Deleted Messages", 1, False, None, 2),
        (3, "move", "%INBOX%", "%", "like", "%Newsletter%", True, "INBOX", "Archive", 1, False, None, 3),
    ]
    tables = fixture_tables(spark).replace(cleanup_rules=spark.createDataFrame(rules, MAIL_TABLES["cleanup_rules"]))
    saved = saved_rules(tables.cleanup_rules)
    assert [r.problem is None for r in saved] == [False, True, True]
    found = {r.rule_id: r.candidates for r in cleanup_rules_preview(tables, saved).collect()}
    assert found[1] == 6 and found[2] > 0 and found[3] == 4
    overlap = sorted((r.message_id, r.rules, r.first_rule_id) for r in rule_overlap(tables, saved).collect())
    assert overlap == [(1, 2, 1), (2, 2, 1), (3, 2, 1)]


def test_deduplicate_rules_share_their_first_aggregate(spark):
    rules = [(i, "deduplicate", scope, None, None, None, False, "INBOX", "Deleted Messages", 1, False, None, i)
             for i, scope in enumerate(["%INBOX%", "%", "%Sent%", "%one%"])]
    tables = fixture_tables(spark, stores=("a", "b"), repeat_rows=True)
    saved = saved_rules(spark.createDataFrame(rules, MAIL_TABLES["cleanup_rules"]))
    found = rule_candidates(tables, saved, gate=False)
    for r in saved:
        scope = distinct_messages(filter_mailbox(tables.messages, tables.mailboxes, r.rule.mailbox_like))
        want = sorted((x.store_id, x.message_id) for x in surplus_duplicates(scope).collect())
        assert sorted((x.store_id, x.message_id) for x in found.where(F.col("rule_id") == r.rule_id).collect()) == want
    # Rows are repeated for each rule (Generate) above aggregates only.
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = {i: len(line) - len(line.lstrip(" :+-")) for i, line in enumerate(plan)}
    for i, line in enumerate(plan):
        if "Generate inline" in line:
            below = [x for j, x in enumerate(plan) if j > i and all(depth[k] > depth[i] for k in range(i + 1, j + 1))]
            assert any("Aggregate" in x for x in below)


def test_deduplicate_rules_group_emails_once(spark):
    rules = [(i, "deduplicate", scope, None, None, None, False, "INBOX", "Deleted Messages", 1, False, store, i)
             for i, (scope, store) in enumerate([("%INBOX%", None), ("%", "b"), ("%nowhere%", None)])]
    tables = fixture_tables(spark, stores=("a", "b"), repeat_rows=True)
    # Without a folder or an email id, with an empty email id, and the lowest copy of an email.
    odd = [("b", 50, "g100", None), ("b", 51, None, 1), ("b", 52, "", 1), ("b", 53, "", 4), ("b", 0, "g100", 4)]
    more = spark.createDataFrame([(*row, None, None, None) for row in odd] * 2, tables.messages.schema)
    tables = tables.replace(messages=tables.messages.union(more))
    saved = saved_rules(spark.createDataFrame(rules, MAIL_TABLES["cleanup_rules"]))
    found = rule_candidates(tables, saved, gate=False)
    got = sorted((r.rule_id, r.store_id, r.message_id) for r in found.collect())
    want = []
    for r in saved:
        scope = distinct_messages(filter_mailbox(tables.messages, tables.mailboxes, r.rule.mailbox_like))
        want += [(r.rule_id, x.store_id, x.message_id) for x in surplus_duplicates(scope).collect() if r.rule.store_id in (None, x.store_id)]
    assert got == sorted(want) and (1, "b", 53) in got and (1, "b", 1) in got and (0, "b", 1) not in got
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Aggregate [" in line and "global_message_id" in line for line in plan) == 1

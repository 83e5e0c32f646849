from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from mailsift.operators import reports as rep
from mailsift.operators.selection import Equals, Like, filter_mailbox
from mailsift.plans.jobs import job_summary, plan_actions, run_job, write_job
from mailsift.plans.rules import DEFAULT_DEDUPLICATE, DEFAULT_DELETE, DEFAULT_MOVE, Rule, RuleRejected
from tests.fixture import fixture_tables


def _status(actions):
    out: dict[str, list[int]] = {}
    for r in actions.collect():
        out.setdefault(r["status"], []).append(r["message_id"])
    return {k: sorted(v) for k, v in out.items()}


def test_deduplicate_statuses(spark):
    t = fixture_tables(spark, repeat_rows=True)
    assert _status(plan_actions(t, DEFAULT_DEDUPLICATE)) == {"moved": [2, 3, 9], "skipped": [11]}


def test_delete_statuses(spark):
    t = fixture_tables(spark)
    acts = plan_actions(t, DEFAULT_DELETE)
    assert _status(acts) == {"moved": [1, 2, 3, 6, 9], "skipped": [8]}
    trash = {r["to_mailbox_id"] for r in acts.where("status = 'moved'").collect()}
    assert trash == {3}


def test_move_statuses_and_missing_destination(spark):
    t = fixture_tables(spark)
    assert _status(plan_actions(t, DEFAULT_MOVE)) == {"moved": [5], "skipped": [11]}
    missing = Rule("move", sender=Equals("alerts@shop.test"), destination="Nowhere")
    assert _status(plan_actions(t, missing)) == {"failed": [5, 11]}


def test_batches_of_four_and_progress(spark):
    t = fixture_tables(spark)
    acts = plan_actions(t, DEFAULT_DELETE, batch_size=4)
    batches = sorted((r["batch_no"], r["message_id"]) for r in acts.collect())
    assert [m for b, m in batches if b == 1] == [1, 2, 3, 6]
    assert [m for b, m in batches if b == 2] == [8, 9]
    prog = sorted((r["batch_no"], r["moved"], r["running_moved"], r["total"])
                  for r in rep.running_progress(acts).collect())
    assert prog == [(1, 4, 4, 6), (2, 1, 5, 6)]


def test_rules_are_validated():
    with pytest.raises(RuleRejected):
        Rule("move", sender=Equals("x"), source="INBOX", destination="INBOX").validate()
    with pytest.raises(RuleRejected):
        Rule("delete").validate()


def test_snapshot_laws(spark):
    t = fixture_tables(spark, repeat_rows=True)
    result = run_job(t, DEFAULT_DELETE)
    after = result.messages
    assert after.count() == 14                      # rows are preserved, repeats collapse
    moved = {r["message_id"]: r["mailbox_id"] for r in after.where(F.col("message_id").isin(1, 2, 3, 6, 9)).collect()}
    assert set(moved.values()) == {3}
    again = plan_actions(t.replace(messages=after), DEFAULT_DELETE)
    assert _status(again) == {"skipped": [8]}       # a second run moves nothing
    remaining = rep.count_per_store(filter_mailbox(after, t.mailboxes, "%INBOX%"), "n")
    assert remaining.first()["n"] == 6             # the manual recount: 6 left in scope


def test_dry_run_changes_nothing(spark):
    t = fixture_tables(spark)
    dry = run_job(t, Rule("delete", sender=Like("%example.com"), dry_run=True))
    before = sorted(t.messages.collect())
    assert sorted(dry.messages.collect()) == before
    assert dry.actions.count() == 6
    assert [tuple(r) for r in dry.summary.select("outcome", "matched", "moved").collect()] == [("dry_run", 6, 0)]
    folder = tempfile.mkdtemp(prefix="dry-run-")
    write_job(dry, f"{folder}/v1")
    assert os.listdir(f"{folder}/v1") == ["actions"]


def test_gate_blocks_only_the_pending_store(spark):
    t = fixture_tables(spark, stores=("a", "b"), pending={"b": 1})
    acts = plan_actions(t, DEFAULT_DELETE)
    assert {r["store_id"] for r in acts.collect()} == {"a"}
    summary = {r["store_id"]: (r["outcome"], r["matched"]) for r in run_job(t, DEFAULT_DELETE).summary.collect()}
    assert summary == {"a": ("done", 6), "b": ("blocked", 0)}


def test_other_stores_do_not_change_a_store(spark):
    one = sorted(tuple(r) for r in plan_actions(fixture_tables(spark), DEFAULT_DELETE).collect())
    two = plan_actions(fixture_tables(spark, stores=("a", "b")), DEFAULT_DELETE)
    assert sorted(tuple(r) for r in two.where("store_id = 'a'").collect()) == one
    assert two.where("store_id = 'b'").count() == len(one)


def test_summary_law_and_no_matches(spark):
    t = fixture_tables(spark)
    none = Rule("delete", sender=Equals("nobody@nowhere.test"))
    s = run_job(t, none).summary.first()
    assert (s["outcome"], s["matched"]) == ("no_matches", 0)
    s = job_summary(t, DEFAULT_DELETE, plan_actions(t, DEFAULT_DELETE)).first()
    assert s["matched"] == s["moved"] + s["skipped"] + s["failed"] == 6


def test_deduplicate_refuses_a_scope_covering_the_trash(spark):
    t = fixture_tables(spark)
    wide = Rule("deduplicate", mailbox_like="%")
    assert plan_actions(t, wide).count() == 0
    assert run_job(t, wide).summary.first()["outcome"] == "refused"


def test_write_job_publishes_once(spark, tmp_path):
    t = fixture_tables(spark)
    version = str(tmp_path / f"v-{uuid.uuid4().hex}")
    paths = write_job(run_job(t, DEFAULT_DELETE), version)
    assert os.path.exists(os.path.join(version, "_manifest"))
    written = spark.read.parquet(paths["messages"])
    assert written.count() == 14
    assert spark.read.parquet(paths["actions"]).count() == 6
    with pytest.raises(Exception):
        write_job(run_job(t, DEFAULT_DELETE), version)

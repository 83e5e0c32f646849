"""Filing by saved rules, reports on whole runs, taking moves back, versions and
contacts, on hand-checked rows.  See ``tests.fixture`` for the messages."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from mailsift.functions.patterns import like, matches_prepared, prepared_pattern
from mailsift.operators import contacts
from mailsift.operators.actions import own_account_targets
from mailsift.operators.selection import Like, distinct_messages, filter_subject
from mailsift.plans import versions
from mailsift.plans.filing import run_filing_rules
from mailsift.plans.jobs import run_job, undo_job, write_job
from mailsift.plans.rulebook import replay_rules, report_cleanup_rules, saved_rules
from mailsift.plans.rules import DEFAULT_DELETE, Rule
from mailsift.plans.versions import MessageVersions
from mailsift.sources.tables import MAIL_TABLES
from mailsift.streaming import jobs
from tests.fixture import fixture_tables

NEWSLETTER = Like("%Newsletter%")


def _folder(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), "run")


def _rules(spark, *rules):
    """(rule_id, job, scope, sender, sender_match, subject, source, destination, dry_run, store_id, priority)"""
    rows = [(i, job, scope, sender, match, subject, subject is not None, source, to, 1, dry, store, priority)
            for i, job, scope, sender, match, subject, source, to, dry, store, priority in rules]
    return spark.createDataFrame(rows, MAIL_TABLES["cleanup_rules"])


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_prepared_patterns_match_like_plain_ones(spark):
    patterns = ["", "%", "%%", "inbox", "INBOX%", "%inbox", "%InBox%", "in_ox", "%in%ox%", "%a\\b%", "a\\%", "É%", "%_", None]
    values = ["", "inbox", "INBOX/x", "my Inbox", "xINBOXx", "in%ox", "a\\b", "a\\", "École", "école", "a\nb", None]
    table = spark.createDataFrame([(p, v) for p in patterns for v in values], "p string, v string")
    table = table.withColumn("got", matches_prepared("v", prepared_pattern("p"))).withColumn("want", like("v", F.col("p")))
    for pattern in patterns[:-1]:
        plain = {r.v for r in table.where(F.col("p") == pattern).where(like("v", pattern)).collect()}
        assert plain == {r.v for r in table.where((F.col("p") == pattern) & F.col("got")).collect()}, pattern
    assert table.where("not (got <=> want)").count() == 0


def test_report_tells_how_every_rule_ended(spark):
    rules = _rules(
        spark,
        (1, "delete", "%INBOX%", "%example.com", "like", None, "INBOX", "Deleted Messages", False, None, 1),
        (2, "move", "%INBOX%", "alerts@shop.test", "equals", None, "INBOX", "Nowhere", False, None, 2),
        (3, "move", "%INBOX%", "%", "like", None, "INBOX", "Archive", True, "a", 3),
        (4, "delete", "%", "%", "like", None, "INBOX", "INBOX", False, None, 4),
        (5, "deduplicate", "%", None, None, None, "INBOX", "Deleted Messages", True, None, 5),
        (6, "delete", "%", "nobody", "equals", None, "INBOX", "Archive", True, None, 6),
        (7, "move", "%", "%", "like", None, "INBOX", "Archive", False, "no such store", 7),
        (8, "move", "%INBOX%", "%", "like", None, "INBOX", "Archive", False, None, 8),
        (9, "deduplicate", "%INBOX%", None, None, None, "INBOX", "Deleted Messages", True, None, 0),
    )
    tables = fixture_tables(spark, stores=("a", "b"), pending={"b": 1}, repeat_rows=True)
    work = _folder("report")
    report = report_cleanup_rules(tables, saved_rules(rules), work)
    assert {r[0] for r in _rows(report, "rule_id", "store_id", "outcome") if r[1:] == ("b", "blocked")} == {1, 2, 4, 5, 6, 8, 9}
    assert report.where("store_id = 'b' and matched + moved + skipped + failed > 0").count() == 0
    assert _rows(report.where("store_id != 'b'"), "rule_id", "store_id", "outcome", "matched", "moved", "skipped", "failed") == [
        (1, "a", "done", 6, 5, 1, 0),
        (2, "a", "done", 2, 0, 0, 2),
        (3, "a", "dry_run", 4, 0, 0, 0),  # after rule 1: messages 5, 7, 8 and 11
        (4, "a", "rejected", 0, 0, 0, 0),
        (5, "a", "rejected", 0, 0, 0, 0),
        (6, "a", "no_matches", 0, 0, 0, 0),
        (7, "no such store", "no_matches", 0, 0, 0, 0),
        (8, "a", "done", 4, 2, 2, 0),  # what rule 3 only previewed
        (9, "a", "dry_run", 4, 0, 0, 0),  # copies 2, 3, 9 and 11
    ]
    after = spark.read.parquet(f"{work}/messages").where("store_id = 'a'")
    assert _rows(after.where("mailbox_id = 4"), "message_id") == [(5,), (7,)]
    assert report_cleanup_rules(tables, [], _folder("report")).count() == 0


def test_rules_are_followed_until_none_fits_or_mail_would_return(spark):
    rules = _rules(
        spark,
        (1, "move", "%", "%shop.test", "like", None, "INBOX", "Archive", False, "a", 5),
        (2, "move", "%", "%SHOP.test", "like", "%receipt%", "Archive", "INBOX/Receipts", False, "a", 5),
        (3, "delete", "%", "alerts@shop.test", "equals", None, "INBOX/Receipts", "Deleted Messages", False, "a", 5),
        (4, "move", "%", "%notexample%", "like", None, "INBOX", "Archive", False, None, 1),
        (5, "move", "%", "%notexample%", "like", None, "Archive", "INBOX", False, None, 1),
        (6, "move", "%", "%", "like", None, "INBOX", "Nowhere", False, None, 0),
        (7, "move", "%", "%", "like", None, "INBOX", "Sent Messages", True, None, 0),
        (8, "move", "%Archive%", "%", "like", None, "INBOX", "Sent Messages", False, None, 0),
        (9, "move", "%", None, "like", None, "INBOX", "Sent Messages", False, None, 0),
    )
    tables = fixture_tables(spark, stores=("a", "b", "c"), pending={"c": 1}, repeat_rows=True)
    result = run_filing_rules(tables, rules, _folder("store-rules"))
    assert _rows(result.moved, "store_id", "message_id", "from_mailbox_id", "to_mailbox_id", "moves", "looped") == [
        ("a", 5, 1, 3, 3, False),  # by rules 1, 2 and 3
        ("a", 6, 1, 4, 1, True),
        ("a", 7, 1, 6, 2, False),
        ("a", 11, 6, 3, 1, False),
        ("b", 6, 1, 4, 1, True),
    ]
    assert _rows(result.actions.where("message_id = 5"), "step", "rule_id", "from_mailbox_id", "to_mailbox_id") == [
        (1, 1, 1, 4), (2, 2, 4, 6), (3, 3, 6, 3)
    ]
    assert _rows(result.summary, "store_id", "outcome", "moved", "moves", "looped") == [
        ("a", "done", 4, 7, 1), ("b", "done", 1, 1, 1), ("c", "blocked", 0, 0, 0)
    ]
    assert result.messages.count() == 3 * 14
    assert _rows(result.messages.where("store_id = 'a' and mailbox_id = 3"), "message_id") == [(5,), (11,), (14,)]
    assert run_filing_rules(tables, rules.limit(0), _folder("store-rules")).moved.count() == 0


def _forget_last_commit(run):
    """As if the job had been stopped before it noted its last batch as done."""
    commits = f"{run.checkpoint}/commits"
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    os.remove(f"{commits}/{last}")
    os.remove(f"{commits}/.{last}.crc")


@pytest.mark.parametrize("by_table", [False, True])
def test_stopped_streams_handle_every_message_once(spark, by_table):
    tables = fixture_tables(spark, stores=("a", "b"), pending={"b": 1}, repeat_rows=True)
    synced = tables.replace(local_message_actions=tables.local_message_actions.limit(0))
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="streams-")
    run = jobs.StreamRun(f"{work}/checkpoint", f"{work}/output")
    rules = _rules(
        spark,
        (2, "delete", "%", "%example.com", "like", None, "INBOX", "Deleted Messages", False, None, 2),
        (3, "move", "%", "%", "like", "%newsletter%", "INBOX", "Archive", False, None, 1),
    )

    def drain(state):
        stream = jobs.table_stream(spark, landing, "messages")
        jobs.file_stream(stream, state, rules, run) if by_table else jobs.drain_stream(stream, state, DEFAULT_DELETE, run)
        columns = ["message_id", "rule_id", "to_mailbox_id"] if by_table else ["message_id"]
        found = spark.read.parquet(run.output)
        return [_rows(found.where(F.col("store_id") == store), *columns) for store in "ab"]

    # By the default rule, message 8 is skipped; by the table, it is not touched.
    all_ = [(1, 3, 4), (2, 3, 4), (3, 3, 4), (6, 2, 3), (9, 2, 3)] if by_table else [(1,), (2,), (3,), (6,), (8,), (9,)]
    first = [row for row in all_ if row[0] < 4]
    tables.messages.where("message_id < 4").write.parquet(f"{landing}/messages.parquet")
    assert drain(tables) == [first, []]
    _forget_last_commit(run)
    assert drain(synced) == [first, first]
    tables.messages.where("message_id >= 3").write.mode("append").parquet(f"{landing}/messages.parquet")
    assert drain(tables) == [all_, first]
    assert drain(synced) == [all_, all_]


def test_undo_equals_having_tested_the_subject(spark):
    tables = fixture_tables(spark, stores=("a", "b"), pending={"b": 1})
    run = write_job(run_job(tables, DEFAULT_DELETE), _folder("delete"))
    messages, actions = spark.read.parquet(run["messages"]), spark.read.parquet(run["actions"])

    def newsletters(some):
        return filter_subject(some, tables.subjects, NEWSLETTER)

    folder = _folder("undo")
    back = undo_job(messages, actions, folder, newsletters)
    assert _rows(back, "store_id", "message_id", "from_mailbox_id", "to_mailbox_id") == [("a", 6, 3, 1), ("a", 9, 3, 1)]
    careful = run_job(tables, Rule("delete", sender=DEFAULT_DELETE.sender, subject=NEWSLETTER)).messages
    assert _rows(spark.read.parquet(f"{folder}/messages"), "*") == _rows(careful, "*")

    # Message 6 was moved on in the meantime and stays where it is.
    later = messages.withColumn("mailbox_id", F.when(F.col("message_id") == 6, 4).otherwise(F.col("mailbox_id")))
    assert _rows(undo_job(later, actions, _folder("undo"), newsletters), "message_id") == [(9,)]


def test_versions_share_what_did_not_change(spark):
    tables = fixture_tables(spark, stores=tuple("abcdefgh"), repeat_rows=True)
    versions = MessageVersions(spark, _folder("versions"))
    versions.publish_first(tables.messages, slices=50)
    first = versions.read(0)
    result = write_job(run_job(tables, Rule("delete", sender=Like("%example.com"), store_id="a")), _folder("delete"))
    actions = spark.read.parquet(result["actions"])
    assert versions.publish_moves(0, actions) == 1
    second = versions.read(1)
    assert _rows(second, "*") == _rows(spark.read.parquet(result["messages"]), "*")
    assert _rows(first, "*") == _rows(versions.read(0), "*") == _rows(distinct_messages(tables.messages), "*")
    rewritten = set(second.inputFiles()) - set(first.inputFiles())
    assert len(rewritten) == 1 and len(second.inputFiles()) == len(first.inputFiles()) > 3
    moved = actions.where("status = 'moved'")
    columns = ["store_id", "message_id", "from_mailbox_id", "to_mailbox_id"]
    assert _rows(versions.moves(1), *columns) == _rows(moved, *columns) != []
    # A job that moves nothing stores nothing.
    versions.publish_moves(1, actions.limit(0))
    assert set(versions.read(2).inputFiles()) == set(second.inputFiles()) and versions.moves(2).count() == 0

    empty = MessageVersions(spark, _folder("versions"))
    empty.publish_first(tables.messages.limit(0))
    assert empty.publish_moves(0, actions) == 1 and empty.read(1).count() == 0 == empty.moves(1).count()


def test_versions_store_moved_messages_first(spark):
    tables = fixture_tables(spark, stores=tuple("abcdefgh"), repeat_rows=True)
    lost = spark.createDataFrame([("a", 50, None, None, None, None, None)] * 2, tables.messages.schema)
    folder = _folder("versions")
    published = MessageVersions(spark, folder)
    published.publish_first(tables.messages.union(lost), slices=3)
    # Message 14 is in folder 3 already, and no store has a message 99.
    moves = [(s, m, 3, status) for s in "ab" for m, status in [(9, "moved"), (13, "moved"), (14, "moved"), (50, "moved"), (99, "moved"), (1, "skipped")]]
    actions = spark.createDataFrame(moves, "store_id string, message_id long, to_mailbox_id long, status string")
    published.publish_moves(0, actions)
    assert _rows(published.moves(1).na.fill(-1), "store_id", "message_id", "from_mailbox_id", "to_mailbox_id") == [
        ("a", 9, 1, 3), ("a", 13, 99, 3), ("a", 50, -1, 3), ("b", 9, 1, 3), ("b", 13, 99, 3)
    ]
    assert published.read(1).count() == published.read(0).count() == 8 * 14 + 1
    moved_rows = {}
    for file in published.read(1).inputFiles():
        rows = spark.read.parquet(file).select("moved", "_metadata.row_index").orderBy("row_index").collect()
        moved_rows[file] = [row.moved for row in rows]
    assert sum(map(sum, moved_rows.values())) == 5
    assert all(found == sorted(found, reverse=True) for found in moved_rows.values())


def test_old_mail_is_judged_by_its_own_account(spark):
    mailboxes = fixture_tables(spark).mailboxes
    second = spark.createDataFrame([("a", 9, "imap://two//Archive", 2, "Archive"), ("a", 8, None, None, "INBOX")], mailboxes.schema)
    names = ("INBOX", "Inbox")
    alone = {r.mailbox_id: (r.status, r.to_mailbox_id) for r in own_account_targets(mailboxes, names, "Archive").collect()}
    assert (alone[1], alone[5], alone[6]) == (("moved", 4), ("failed", None), ("skipped", None))
    both = {r.mailbox_id: (r.status, r.to_mailbox_id) for r in own_account_targets(mailboxes.union(second), names, "Archive").collect()}
    assert (both[1], both[5], both[8]) == (("moved", 4), ("moved", 9), ("failed", None))


def test_contacts_merge_spellings(spark):
    tables = fixture_tables(spark, repeat_rows=True)
    more = spark.createDataFrame([("a", 6, " News@Example.com "), ("a", 7, None), ("a", 8, "")], tables.addresses.schema)
    addresses = tables.addresses.union(more)
    # Message 4 is the sent one; it went to two spellings of one address, and to its own sender.
    to = [(4, 6), (4, 2), (4, 2), (4, 5), (4, 7), (4, None), (5, 4), (5, 8), (99, 1)]
    recipients = spark.createDataFrame([("a", *pair) for pair in to], MAIL_TABLES["recipients"])
    found = contacts.correspondents(tables.messages, tables.mailboxes, addresses, recipients)
    assert _rows(found, "address", "received", "written", "to_self", "spellings") == [
        ("alerts@shop.test", 3, 1, 2, 2),   # received 5, 7 and 11
        ("news@example.com", 7, 1, 0, 3),   # received 1, 2, 3, 8, 9, 13 and 14
        ("promo@notexample.com", 1, 0, 0, 1),
    ]
    unknown = contacts.strangers(tables.messages, tables.mailboxes, addresses, recipients)
    assert _rows(unknown, "address_id") == [(3,), (8,)]


def test_contacts_count_odd_and_repeated_rows_once(spark):
    tables = fixture_tables(spark)
    # Folder 2 holds sent mail; ids lie at both ends of a block of 64 and far away.
    mail = [(-1, 1, 1), (0, 2, 4), (63, 2, 1), (64, 2, 1), (65, None, 1), (1 << 40, 2, None), (66, 99, 99), (67, 1, 2)]
    messages = spark.createDataFrame([("a", i, None, box, sender, None, None) for i, box, sender in mail] * 2, tables.messages.schema)
    to = [(-1, 1), (0, 1), (0, 2), (63, 2), (64, 4), (65, 4), (1 << 40, 4), (66, 99), (67, None), (5000, 4)]
    recipients = spark.createDataFrame([("a", *pair) for pair in to] * 3 + [("b", 64, 4)], MAIL_TABLES["recipients"])
    found = contacts.correspondents(messages, tables.mailboxes, tables.addresses, recipients)
    assert _rows(found, "store_id", "address", "received", "written", "to_self", "spellings") == [
        ("a", "alerts@shop.test", 0, 2, 0, 2),   # written 64 and the last
        ("a", "news@example.com", 3, 2, 2, 2),   # received -1, 65 and 67, written 0 and 63, to oneself -1 and 63
    ]
    nothing = contacts.correspondents(messages.limit(0), tables.mailboxes, tables.addresses, recipients)
    assert nothing.count() == 0
    # Tasks hold no list of single messages to find repeated rows.
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("message_id" in some for some in keys)


def test_filing_is_suggested_from_most_used_folders(spark):
    tables = fixture_tables(spark, repeat_rows=True)
    rows = [("a", 100 + i, None, box, 4, None, None) for i, box in enumerate([4, 4, 6, 6, 2, 2, 2])]
    messages = tables.messages.union(spark.createDataFrame(rows, tables.messages.schema))
    found = contacts.suggest_filing(messages, tables.mailboxes, tables.addresses)
    # Three messages of the shop lie in INBOX/Receipts and two in the archive.
    assert _rows(found, "account_number", "address", "destination", "filed", "waiting") == [
        (1, "alerts@shop.test", "INBOX/Receipts", 3, 1), (1, "news@example.com", "Deleted Messages", 1, 3)
    ]
    tied = contacts.suggest_filing(messages.where("message_id != 11"), tables.mailboxes, tables.addresses)
    assert ("Archive", 2) in _rows(tied, "destination", "filed")


def test_versions_take_many_moves_in_several_runs(spark, monkeypatch):
    tables = fixture_tables(spark, stores=tuple("abcdefgh"))
    published = MessageVersions(spark, _folder("versions"))
    published.publish_first(tables.messages, slices=50)
    result = write_job(run_job(tables, DEFAULT_DELETE), _folder("delete"))
    actions = spark.read.parquet(result["actions"])
    monkeypatch.setattr(versions, "MOVES_AT_ONCE", 10)
    published.publish_moves(0, actions)
    assert len({file.split("/slice=")[0] for file in published.read(1).inputFiles()}) > 2
    assert _rows(published.read(1), "*") == _rows(spark.read.parquet(result["messages"]), "*")
    columns = ["store_id", "message_id", "from_mailbox_id", "to_mailbox_id"]
    assert _rows(published.moves(1), *columns) == _rows(actions.where("status = 'moved'"), *columns) != []


def test_rules_join_messages_without_a_shuffle(spark, capsys):
    tables = fixture_tables(spark, stores=("a", "b"))
    rules = _rules(spark, (1, "delete", "%INBOX%", "%example.com", "like", "%Newsletter%", "INBOX", "Deleted Messages", False, None, 1))
    found = replay_rules(tables, saved_rules(rules), _folder("rules"))
    found.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    # Messages 1 to 3 of each store.
    assert _rows(found, "store_id", "message_id", "status") == [(s, m, "moved") for s in "ab" for m in (1, 2, 3)]

"""Catalogue queries on the hand-checked tables of ``tests.fixture``: what they
return was worked out by reading the rows."""

from __future__ import annotations

import re
import tempfile

import pytest

from mailsift.operators import quality
from mailsift.plans import catalog
from mailsift.sources.tables import MAIL_TABLES
from tests.fixture import fixture_tables


@pytest.fixture(scope="module")
def folder(spark):
    """Store a is ready, b has two changes pending; every message row is stored
    twice.  Store a has some more addresses and a second folder of one name."""
    tables = fixture_tables(spark, stores=("a", "b"), pending={"b": 2}, repeat_rows=True)
    more = [("a", 6, " alerts@shop.test "), ("a", 7, "nobody"), ("a", 8, None)]
    addresses = tables.addresses.union(spark.createDataFrame(more, MAIL_TABLES["addresses"]))
    twin = spark.createDataFrame([("a", 7, "imap://one//Old%20Archive", 1, "Archive")], MAIL_TABLES["mailboxes"])
    tables = tables.replace(addresses=addresses, mailboxes=tables.mailboxes.union(twin))
    path = tempfile.mkdtemp(prefix="catalog-")
    for name in ("messages", "mailboxes", "addresses", "subjects", "local_message_actions", "accounts"):
        getattr(tables, name).write.parquet(f"{path}/{name}.parquet")
    return path


#: Rows of store a, for queries that say something about every store.
EXPECTED = {
    "sync_gate": [("a", 0, True)],
    "store_overview": [("a", 28, 14, 7, 0, False, 11, 4)],
    "address_variants": [("a", "alerts@shop.test", 3, 4), ("a", "news@example.com", 2, 7)],
    "sender_domain_counts": [("a", None, 2), ("a", "example.com", 7), ("a", "notexample.com", 1), ("a", "shop.test", 4)],
    "top_senders_in_scope": [
        ("a", 1, "news@example.com", 4), ("a", 2, "alerts@shop.test", 2), ("a", 3, "Alerts@Shop.test", 1),
        ("a", 4, "NEWS@EXAMPLE.COM", 1), ("a", 5, "promo@notexample.com", 1),
    ],
    "top_subjects": [("a", 1, "Weekly Newsletter", 5), ("a", 2, "Receipt", 4), ("a", 3, "weekly newsletter", 1)],
    "orphan_references": [("a", 12, "sender", 99), ("a", 13, "mailbox", 99)],
    "ambiguous_mailbox_names": [("a", 1, "Archive", 2, 4, 7)],
    "snapshot_diff": [("a", i, 1, 3) for i in (1, 2, 3, 6, 9)],
    "audit_reconcile": [("a", 14, 14, 5, 5, True)],
    "mailbox_name_resolution": [
        ("a", 1, 1, "INBOX", True), ("a", 2, 1, "Sent Messages", True), ("a", 3, 1, "Deleted Messages", True), ("a", 4, 1, "Archive", True),
        ("a", 5, 2, "Inbox", True), ("a", 6, 1, "INBOX/Receipts", True), ("a", 7, 1, "Old Archive", False),
    ],
    "running_progress": [("a", 1, 5, 5, 6)],
    "dry_run_preview": [("a", 1, 6, 6)],
    "deduplicate_preview": [("a", 1, 4, 4)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_worked_out_by_hand(spark, folder, name):
    rows = [tuple(r) for r in getattr(catalog, name)(spark, folder).where("store_id = 'a'").collect()]
    assert sorted(rows, key=str) == sorted(EXPECTED[name], key=str)


def test_rows_of_a_blocked_store(spark, folder):
    assert [tuple(r) for r in catalog.sync_gate(spark, folder).where("store_id = 'b'").collect()] == [("b", 2, False)]
    assert catalog.snapshot_diff(spark, folder).where("store_id = 'b'").count() == 0
    assert catalog.store_overview(spark, folder).where("store_id = 'b' and blocked and pending = 2").count() == 1


def test_missing_folders_are_named_for_each_batch(spark, folder):
    # The shop's mail in scope, messages 5 and 11, can't be archived without an archive.
    path, mailboxes = tempfile.mkdtemp(prefix="catalog-"), spark.read.parquet(f"{folder}/mailboxes.parquet")
    for name in ("messages", "addresses", "local_message_actions"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    mailboxes.where("name != 'Archive'").write.parquet(f"{path}/mailboxes.parquet")
    assert catalog.batch_failure_reasons(spark, folder).count() == 0
    assert [tuple(r) for r in catalog.batch_failure_reasons(spark, path).collect()] == [("a", 1, "missing_destination", "Archive", 2)]


@pytest.mark.parametrize("name", ["orphan_references", "validate_mail_tables", "audit_reconcile"])
def test_whole_messages_are_not_compared(spark, folder, name, capsys):
    getattr(catalog, name)(spark, folder).explain()
    plan = capsys.readouterr().out
    assert "keys=[" in plan and not re.search(r"keys=\[[^\]]*\bglobal_message_id#", plan), plan


def test_missing_references_of_any_ids(spark):
    tables, far = fixture_tables(spark), 1 << 40
    used = [-65, -64, -1, 0, 63, 64, far, far + 1, None]
    known = [-64, 0, 64, far, 7]
    messages = spark.createDataFrame([("b", i, "g", None, n, None, None) for i, n in enumerate(used)], tables.messages.schema)
    addresses = spark.createDataFrame([("b", n, "x") for n in known] + [("c", -1, "x")], tables.addresses.schema)
    found = quality.missing_references(messages, tables.mailboxes, addresses, tables.subjects)
    assert sorted(map(tuple, found.collect())) == [("b", "sender", n) for n in (-65, -1, 63, far + 1)]

"""Index-file ingestion from small SQLite files written by the test (made-up
folders, senders and subjects): a store split over two files with folder
rows repeated in both, a file in WAL mode, a file without a pending-changes
table, NULL columns and a folder URL outside every account."""

from __future__ import annotations

import datetime as dt
import os
import sqlite3
import tempfile

from mailsift.sources.index_files import ingest_index_files
from mailsift.sources.tables import MAIL_TABLES

DDL = [
    "CREATE TABLE messages (ROWID INTEGER PRIMARY KEY, global_message_id TEXT, mailbox INTEGER, "
    "sender INTEGER, subject INTEGER, date_received INTEGER)",
    "CREATE TABLE mailboxes (ROWID INTEGER PRIMARY KEY, url TEXT)",
    "CREATE TABLE addresses (ROWID INTEGER PRIMARY KEY, address TEXT)",
    "CREATE TABLE subjects (ROWID INTEGER PRIMARY KEY, subject TEXT)",
]
LMA_DDL = "CREATE TABLE local_message_actions (ROWID INTEGER PRIMARY KEY, message_id INTEGER, action_type TEXT)"


def _write(path: str, rows: dict[str, list[tuple]], wal: bool = False, pending: bool = True) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    conn = sqlite3.connect(path)
    if wal:
        conn.execute("PRAGMA journal_mode=WAL")
    for ddl in DDL + ([LMA_DDL] if pending else []):
        conn.execute(ddl)
    for table, values in rows.items():
        if values:
            marks = ", ".join("?" * len(values[0]))
            conn.executemany(f"INSERT INTO {table} VALUES ({marks})", values)
    conn.commit()
    if wal:
        conn.execute("PRAGMA wal_checkpoint(TRUNCATE)")
    conn.close()


def test_ingest_split_wal_and_missing_tables(spark):
    root = tempfile.mkdtemp(prefix="index-files-")
    folders = [(1, "imap://one//INBOX"), (2, "imap://one//Deleted%20Messages"), (3, "local:///Archive"),
               (4, "pop://elsewhere//INBOX")]
    _write(f"{root}/indexes/s1/part-0.sqlite", {
        "messages": [(1, "g1", 1, 1, 1, 1_700_000_000), (2, "g1", 2, 1, None, None)],
        "mailboxes": folders, "addresses": [(1, "a@example.com")], "subjects": [(1, "Hello")],
        "local_message_actions": [],
    })
    _write(f"{root}/indexes/s1/part-1.sqlite", {
        "messages": [(3, None, 3, None, 1, 1_700_000_060)],
        "mailboxes": folders, "addresses": [(1, "a@example.com")], "subjects": [(1, "Hello")],
        "local_message_actions": [(7, 3, "Move")],
    })
    _write(f"{root}/indexes/s2/index.sqlite", {
        "messages": [(1, "g9", 1, 1, 1, 0)], "mailboxes": [(1, "imap://two//INBOX")],
        "addresses": [(1, "b@example.com")], "subjects": [(1, None)],
    }, wal=True, pending=False)
    with open(f"{root}/indexes/s2/index.sqlite", "rb") as fh:
        assert fh.read(20)[18:20] == b"\x02\x02"  # the header still says WAL
    accounts = spark.createDataFrame(
        [("s1", 1, "imap://one//"), ("s2", 1, "imap://two//")], MAIL_TABLES["accounts"]
    )
    t = ingest_index_files(spark, f"{root}/indexes/*/*.sqlite", accounts, f"{root}/tables")

    assert sorted(tuple(r) for r in t.messages.collect()) == [
        ("s1", 1, "g1", 1, 1, 1, dt.datetime(2023, 11, 14, 22, 13, 20)),
        ("s1", 2, "g1", 2, 1, None, None),
        ("s1", 3, None, 3, None, 1, dt.datetime(2023, 11, 14, 22, 14, 20)),
        ("s2", 1, "g9", 1, 1, 1, dt.datetime(1970, 1, 1)),
    ]
    assert sorted(tuple(r) for r in t.mailboxes.collect()) == [
        ("s1", 1, "imap://one//INBOX", 1, "INBOX"),
        ("s1", 2, "imap://one//Deleted%20Messages", 1, "Deleted Messages"),
        ("s1", 3, "local:///Archive", None, "Archive"),
        ("s1", 4, "pop://elsewhere//INBOX", None, None),
        ("s2", 1, "imap://two//INBOX", 1, "INBOX"),
    ]
    assert t.addresses.count() == 2 and t.subjects.count() == 2
    assert sorted(tuple(r) for r in t.local_message_actions.collect()) == [("s1", 7, 3, "Move")]

"""The hand-checked edge-case tables: one store 'a' (made up for the tests).

Every row exists to exercise one rule: repeated keys across folders and
accounts, upper-case senders, mail to oneself, NULL keys, NULL and dangling
references, look-alike domains and a copy already in the trash.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from mailsift.sources.tables import MAIL_TABLES, MailTables

MAILBOXES = [
    (1, "imap://one//INBOX", 1, "INBOX"),
    (2, "imap://one//Sent Messages", 1, "Sent Messages"),
    (3, "imap://one//Deleted Messages", 1, "Deleted Messages"),
    (4, "imap://one//Archive", 1, "Archive"),
    (5, "imap://two//Inbox", 2, "Inbox"),
    (6, "imap://one//INBOX/Receipts", 1, "INBOX/Receipts"),
]
ADDRESSES = [
    (1, "news@example.com"),
    (2, "NEWS@EXAMPLE.COM"),
    (3, "promo@notexample.com"),
    (4, "alerts@shop.test"),
    (5, "Alerts@Shop.test"),
]
SUBJECTS = [(1, "Weekly Newsletter"), (2, "weekly newsletter"), (3, "Receipt")]
# message_id, global_message_id, mailbox_id, sender_id, subject_id, day of January 2024
MESSAGES = [
    (1, "g100", 1, 1, 1, 20),
    (2, "g100", 1, 1, 1, 2),
    (3, "g100", 1, 2, 2, 3),
    (4, "g200", 2, 4, 3, 4),
    (5, "g200", 1, 4, 3, 5),
    (6, None, 1, 3, 3, 6),
    (7, None, 1, 5, 3, 7),
    (8, "g300", 5, 1, 3, 8),
    (9, "g300", 1, 1, None, 9),
    (10, "g400", 1, None, 1, 10),
    (11, "g400", 6, 4, 1, 11),
    (12, "g500", 1, 99, 1, 12),
    (13, "g500", 99, 1, 1, 13),
    (14, "g100", 3, 1, 1, 14),
]


def fixture_rows(store: str = "a"):
    msgs = [
        (store, mid, g, mb, snd, sub, dt.datetime(2024, 1, day))
        for mid, g, mb, snd, sub, day in MESSAGES
    ]
    return {
        "messages": msgs,
        "mailboxes": [(store, *r) for r in MAILBOXES],
        "addresses": [(store, *r) for r in ADDRESSES],
        "subjects": [(store, *r) for r in SUBJECTS],
        "local_message_actions": [],
        "accounts": [(store, 1, "imap://one//"), (store, 2, "imap://two//")],
    }


def fixture_tables(
    spark: SparkSession, stores: tuple[str, ...] = ("a",), pending: dict[str, int] | None = None,
    repeat_rows: bool = False,
) -> MailTables:
    """Tables for one or more copies of the fixture store.

    ``pending`` gives stores a number of pending-change rows; with
    ``repeat_rows`` every message row is stored twice.
    """
    rows: dict[str, list] = {}
    for s in stores:
        for name, part in fixture_rows(s).items():
            rows.setdefault(name, []).extend(part)
    if repeat_rows:
        rows["messages"] = rows["messages"] * 2
    rows["local_message_actions"] = [
        (s, i, None, "Move") for s, n in (pending or {}).items() for i in range(1, n + 1)
    ]
    return MailTables(**{
        name: spark.createDataFrame(rows.get(name, []), MAIL_TABLES[name])
        for name in ("messages", "mailboxes", "addresses", "subjects", "local_message_actions", "accounts")
    })


def ids(df, col: str = "message_id") -> list[int]:
    return sorted(r[col] for r in df.select(col).collect())

from __future__ import annotations

from mailsift.operators.selection import (
    Equals,
    Like,
    distinct_messages,
    filter_custom,
    filter_mailbox,
    filter_sender,
    filter_sender_equals,
    filter_sender_like,
    filter_subject_equals,
    filter_subject_like,
    match_criteria,
)
from tests.fixture import fixture_tables, ids


def _scope(t):
    return filter_mailbox(t.messages, t.mailboxes, "%INBOX%")


def test_filter_mailbox(spark):
    t = fixture_tables(spark)
    assert ids(_scope(t)) == [1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12]


def test_sender_and_subject_filters(spark):
    t = fixture_tables(spark)
    s = _scope(t)
    assert ids(filter_sender_like(s, t.addresses, "%example.com")) == [1, 2, 3, 6, 8, 9]
    assert ids(filter_sender_equals(s, t.addresses, "alerts@shop.test")) == [5, 11]
    assert ids(filter_subject_like(s, t.subjects, "%Newsletter%")) == [1, 2, 3, 10, 11, 12]
    assert ids(filter_subject_equals(s, t.subjects, "Weekly Newsletter")) == [1, 2, 10, 11, 12]


def test_match_criteria(spark):
    t = fixture_tables(spark)
    got = match_criteria(t.messages, t.mailboxes, t.addresses, t.subjects, "%INBOX%",
                         Like("%example.com"), Like("%Newsletter%"))
    assert ids(got) == [1, 2, 3]
    assert got.columns == ["store_id", "message_id"]


def test_custom_condition_cannot_widen_scope(spark):
    t = fixture_tables(spark)
    cond = "address = 'promo@notexample.com' OR address = 'alerts@shop.test'"
    got = filter_custom(_scope(t), cond, addresses=t.addresses)
    # message 4 is from alerts@shop.test but in the Sent folder, outside the scope
    assert ids(got) == [5, 6, 11]


def test_repeated_rows_count_once(spark):
    t = fixture_tables(spark, repeat_rows=True)
    assert t.messages.count() == 28
    assert ids(distinct_messages(_scope(t))) == [1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12]


def test_stores_do_not_mix(spark):
    t = fixture_tables(spark, stores=("a", "b"))
    s = filter_sender(_scope(t), t.addresses, Equals("alerts@shop.test"))
    by_store = sorted((r["store_id"], r["message_id"]) for r in s.collect())
    assert by_store == [("a", 5), ("a", 11), ("b", 5), ("b", 11)]


from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from mailsift.operators import duplicates as dup
from mailsift.operators.selection import distinct_messages, filter_mailbox
from mailsift.sources.tables import MAIL_TABLES
from tests.fixture import fixture_tables, ids


def _scope(t):
    return distinct_messages(filter_mailbox(t.messages, t.mailboxes, "%INBOX%"))


def test_fixture_duplicates(spark):
    s = _scope(fixture_tables(spark, repeat_rows=True))
    groups = {r["global_message_id"]: r["copies"] for r in dup.duplicate_groups(s).collect()}
    assert groups == {"g100": 3, "g300": 2, "g400": 2}
    assert ids(dup.duplicate_members(s)) == [1, 2, 3, 8, 9, 10, 11]
    assert ids(dup.duplicate_keepers(s)) == [1, 5, 8, 10, 12]
    assert ids(dup.surplus_duplicates(s)) == [2, 3, 9, 11]
    assert [(r["store_id"], r["total"]) for r in dup.surplus_per_store(s).collect()] == [("a", 4)]


def test_histogram_and_per_mailbox_laws(spark):
    s = _scope(fixture_tables(spark))
    hist = {r["copies"]: r["groups"] for r in dup.copy_histogram(s).collect()}
    assert hist == {3: 1, 2: 2}
    assert sum((c - 1) * g for c, g in hist.items()) == 4
    per_box = {r["mailbox_id"]: r["surplus"] for r in dup.surplus_by_mailbox(s).collect()}
    assert per_box == {1: 3, 6: 1}


def test_self_mail_and_trash_keepers(spark):
    t = fixture_tables(spark)
    m = distinct_messages(t.messages)
    pairs = [(r["global_message_id"], r["sent_copies"], r["inbox_copies"])
             for r in dup.self_mail_groups(m, t.mailboxes).collect()]
    assert pairs == [("g200", 1, 1)]
    assert dup.trash_keepers(m, t.mailboxes).count() == 0
    cross = {r["global_message_id"]: (r["accounts"], r["copies"])
             for r in dup.cross_account_groups(m, t.mailboxes).collect()}
    assert cross == {"g300": (2, 2)}


def _brute_surplus(rows):
    lowest = {}
    for store, mid, key in rows:
        if key is not None:
            lowest[(store, key)] = min(lowest.get((store, key), mid), mid)
    return sorted({(s, m) for s, m, k in rows if k is not None and m > lowest[(s, k)]})


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(1, 40),
                          st.sampled_from([None, "", "k1", "K1", "k2"])), max_size=60))
def test_surplus_matches_brute_force(spark, raw):
    # rows with the same (store, id) are identical copies, as in real tables
    first = {}
    for store, mid, key in raw:
        first.setdefault((store, mid), key)
    rows = [(s, m, first[(s, m)]) for s, m, _ in raw]
    df = spark.createDataFrame(
        [(s, m, k, 1, None, None, None) for s, m, k in rows], MAIL_TABLES["messages"]
    )
    got = sorted((r["store_id"], r["message_id"]) for r in dup.surplus_duplicates(distinct_messages(df)).collect())
    assert got == _brute_surplus(rows)
    members = dup.duplicate_members(distinct_messages(df)).count()
    groups = dup.duplicate_groups(distinct_messages(df)).collect()
    assert members == sum(g["copies"] for g in groups)
    assert len(got) == sum(g["copies"] - 1 for g in groups)


def test_estimate_is_exact_for_small_stores_and_close_for_large(spark):
    rng = random.Random(7)
    rows = [("small", i, f"k{rng.randint(0, 300)}", 1, None, None, None) for i in range(900)]
    rows += [("large", i, f"k{rng.randint(0, 20000)}", 1, None, None, None) for i in range(30000)]
    rows += [("nulls", i, None, 1, None, None, None) for i in range(5)]
    df = spark.createDataFrame(rows, MAIL_TABLES["messages"])
    exact = {s: len({r[2] for r in rows if r[0] == s and r[2] is not None}) for s in ("small", "large", "nulls")}
    got = {r["store_id"]: r["distinct_estimate"] for r in dup.estimate_distinct_keys(df).collect()}
    assert got["small"] == exact["small"]
    assert got["nulls"] == 0
    assert abs(got["large"] - exact["large"]) / exact["large"] <= 0.05

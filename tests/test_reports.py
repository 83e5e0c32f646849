from __future__ import annotations

import pandas as pd

from mailsift.operators.reports import top_sender_subject_pairs
from mailsift.operators.selection import distinct_messages, filter_mailbox
from tests.fixture import fixture_tables


def _brute_force_pairs(t, k: int) -> list[tuple]:
    m = distinct_messages(filter_mailbox(t.messages, t.mailboxes, "%INBOX%")).toPandas()
    a = t.addresses.toPandas().rename(columns={"address_id": "sender_id"})
    s = t.subjects.toPandas()
    j = m.merge(a, on=["store_id", "sender_id"]).merge(s, on=["store_id", "subject_id"])
    j = j[j["address"].notna() & j["subject"].notna()]
    counts = j.groupby(["store_id", "address", "subject"]).size().reset_index(name="messages")
    out = []
    for store, g in counts.groupby("store_id"):
        g = g.assign(_a=g["address"].map(str.encode), _s=g["subject"].map(str.encode))
        g = g.sort_values(["messages", "_a", "_s"], ascending=[False, True, True]).head(k)
        out += [(store, i + 1, r.address, r.subject, int(r.messages)) for i, r in enumerate(g.itertuples())]
    return sorted(out)


def test_pairs_match_brute_force_with_repeated_rows(spark):
    t = fixture_tables(spark, stores=("a", "b"), repeat_rows=True)
    for k in (1, 2, 10):
        got = sorted(tuple(r) for r in top_sender_subject_pairs(
            distinct_messages(filter_mailbox(t.messages, t.mailboxes, "%INBOX%")), t.addresses, t.subjects, k
        ).collect())
        assert got == _brute_force_pairs(t, k)


def test_pairs_skip_missing_texts_and_merge_equal_texts(spark):
    t = fixture_tables(spark)
    pairs = top_sender_subject_pairs(
        distinct_messages(filter_mailbox(t.messages, t.mailboxes, "%INBOX%")), t.addresses, t.subjects, 10
    ).toPandas()
    # Message 9 has no subject, 10 no sender and 12 an unknown sender: none is counted.
    assert pairs["messages"].sum() == 8
    assert not pairs[["address", "subject"]].isna().any().any()
    assert isinstance(pairs, pd.DataFrame) and pairs["rank"].tolist() == list(range(1, len(pairs) + 1))

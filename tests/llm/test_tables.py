"""Operators on addresses, conversations and vectors.  All rows are made up
for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import vector_search
from mailsift.llm.chat_format import format_chats, masked_text, parse_turns
from mailsift.llm.url_rules import ALLOW, BLOCK, UrlRule, filter_rule, judge_urls, read_filter_list, site_rule, word_rule
from mailsift.llm.vector_search import balanced_parts, fit_router, learn_parts, neighbour_graph, search


def test_url_rules_equal_trying_every_rule(spark):
    sites = [(ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"), (BLOCK, "net/es/")]
    rules = [site_rule(*site) for site in sites] + [word_rule(BLOCK, "casino"), UrlRule("long", BLOCK, "[0-9]{9}", ())]
    urls = [
        None, "", "example.com/en/", "http://", "http://com", "http://com/", "HTTP://Example.COM/en/x?casino", "https://a.example.com/en",
        "x://www.example.com/en/", "x://b.www.example.com/en/1#t", "x://notexample.com/en/", "x://h.net/es/", "x://h.net/es", "x://h.net/ES/",
        "x://h.org/CASINO-win", "x://casinos.org/", "x://h.org/123456789", "x://h.org/?casino", "x://h.org/" + "a/" * 20_000, "x://h.org/é\n/casino",
    ]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls + urls)], "page_id int, url string, rule string")
    for row in judge_urls(pages, rules).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(s), s, a) for a, s in sites if f".{host}".endswith("." + s.split("/")[0]) and path.startswith(s[s.index("/") :])]
        want = max(fits)[1:] if fits else (None, ALLOW)
        if not fits and re.search(r"(?i)(^|[^a-z0-9])casino($|[^a-z0-9])", host + path):
            want = ("casino", BLOCK)
        elif not fits and re.search("[0-9]{9}", host + path):
            want = ("long", BLOCK)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *want), row.url
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_filter_lists(spark):
    """Made-up rules and addresses; the verdicts are worked out by hand."""
    lines = [
        "[Adblock Plus 2.0]", "! comment", "", None, "example.org##.banner", "||cdn.test^$script", "/ad[0-9]+/", "||ads.test^", "||shop.test/promo/*/big^",
        "@@||good.ads.test^", "/banner/*", "-pixel.gif|", "||SHOP.test/Promo/x", "||ads.test^",
    ]
    rules = read_filter_list(spark.createDataFrame([(line,) for line in lines], "value string"))
    assert len(rules) == 6 and filter_rule("||shop.test/promo/*/big^").tokens == ("shop", "test", "promo", "big")
    assert filter_rule("-pixel.gif|").tokens == ("pixel", "gif") and filter_rule("promo").tokens == ()
    wanted = {
        "https://ads.test": BLOCK, "https://x.ADS.test/a": BLOCK, "https://ads.tests/": ALLOW, "https://bads.test/": ALLOW,
        "https://good.ads.test/a": ALLOW, "https://shop.test/promo/1/2/big/": BLOCK, "https://shop.test/promo/big": ALLOW,
        "https://shop.test/promo/xyz": BLOCK, "https://a.test/Banner/1": BLOCK, "https://a.test/banners/1": ALLOW,
        "https://a.test/my-pixel.gif": BLOCK, "https://a.test/my-pixel.gif2": ALLOW, "https://cdn.test/": ALLOW,
    }
    pages = spark.createDataFrame([(url,) for url in wanted], "url string")
    assert {row.url: row.verdict for row in judge_urls(pages, rules).collect()} == wanted


def test_many_url_rules_are_few_constants(spark):
    rules = [site_rule(BLOCK, f"site{i}.test/") for i in range(20_000)]
    pages = spark.range(3000).select(F.concat(F.lit("http://www.site"), F.col("id") * 10, F.lit(".test/x")).alias("url"))
    judged = judge_urls(pages, rules)
    assert judged.where("verdict = 'block' and rule = substring(host, 5) || '/'").count() == 2000
    assert judged.where("rule is null").count() == 1000
    plan = judged._jdf.queryExecution().optimizedPlan()
    assert plan.expressions().size() < 10 and judge_urls(pages, []).where("verdict = 'allow'").count() == 3000


def test_chats_read_back_as_written(spark):
    hostile = ["</turn>", r"\</turn>", r"a\\<turn>b", "x\n</turn>\n<turn>assistant\ny", "\\", "", None, "plain", "\\" * 3000, "𝄞é", "<turn>"]
    rows = [(i % 4, j, role, text) for i, text in enumerate(hostile) for j, role in enumerate(["user", "assistant", None, "a\nb<turn>"])]
    rows += [(None, None, "assistant", "no ids"), (1, 0, "user", "</turn>"), (1, 0, "user", "</turn>")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    chats = format_chats(table).select("*", parse_turns(F.col("chat")).alias("read"), masked_text(F.col("chat"), F.col("loss_mask")).alias("loss"))
    found = chats.collect()
    assert {r.conv_id for r in found} == {0, 1, 2, 3, None}
    for chat in found:
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == chat.conv_id)
        assert chat.faithful and chat.n_turns == len(own)
        assert sorted((t.role, t.text) for t in chat.read) == sorted(turn[1:] for turn in own)
        assert chat.loss == "".join(t.text for t in chat.read if t.role == "assistant")
    assert format_chats(table.limit(0)).count() == 0


def _exact(vectors, query, nearest):
    norm = np.linalg.norm
    near = [(-float(np.dot(v, vectors[query]) / norm(v) / norm(vectors[query])), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(near)[:nearest]]


def test_neighbours_of_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = {0: [1.0, 0.0], 50: [0.0, 2.0], 1: [3.0, 1.0], 2: [1.0, 0.1], 7: [-1.0, 0.0], 8: [3.0, 1.0]}
    odd = [(100, None), (150, [0.0, 0.0]), (200, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, [1.0]), (None, [1.0, 1.0])]
    rows = [*vectors.items(), *odd, (0, vectors[0]), *((1000 + i, [3.0, 1.0]) for i in range(1, 40))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    same = vectors | {i: x for i, x in rows[-39:]}
    found = search(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    for query in (0, 50):
        assert [r.vec_id for r in found if r.query_id == query] == _exact(same, query, 5)
    assert {r.query_id for r in found} == {0, 50}
    assert search(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def _recall(spark, count, groups, spread, **settings):
    random = np.random.default_rng(2)
    centres = random.standard_normal((groups, 16))
    vectors = {i: centres[i % groups] + spread * random.standard_normal(16) for i in range(count)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id bigint, embedding array<double>")
    found = search(table, F.col("vec_id") % (count // 60) == 0, **settings).collect()
    matrix = np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    asked, hits = range(0, count, count // 60), 0
    for query in asked:
        near = np.argsort(-(matrix @ matrix[query]))
        hits += len({r.vec_id for r in found if r.query_id == query} & set(near[near != query][:5].tolist()))
    assert len(found) == 5 * len(asked)
    return hits / len(found)


@pytest.mark.parametrize("count", [500, 9000])
def test_learned_parts_find_nine_of_ten_neighbours(spark, monkeypatch, count):
    learnt = []
    monkeypatch.setattr(vector_search, "fit_router", lambda units, parts: learnt.append(parts.max() + 1) or fit_router(units, parts))
    assert _recall(spark, count, 12, 0.7) >= 0.9
    assert learnt == [4 if count == 500 else 64]


def test_parts_of_large_tables_are_split_again(spark, monkeypatch):
    split = []
    found = vector_search._split_parts
    monkeypatch.setattr(vector_search, "_split_parts", lambda *given: split.append(found(*given)) or split[-1])
    assert _recall(spark, 9000, 300, 0.7, sample=512, part_vectors=500) >= 0.9
    assert len(split[0]) == 8 and all(router.outer.shape[1] > 1 for router in split[0].values())


def test_results_are_whole_where_visited_parts_hold_few_vectors(spark):
    """One far-off group of two vectors among a thousand others."""
    random = np.random.default_rng(6)
    vectors = np.abs(random.standard_normal((1000, 8)))
    vectors[:2] *= -1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    assert search(table, F.col("vec_id") < 2, nearest=400).groupBy("query_id").count().where("count = 400").count() == 2


def test_parts_have_equal_sizes():
    vectors = np.random.default_rng(5).standard_normal((640, 8))
    parts = balanced_parts(neighbour_graph(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)), 4)
    assert np.bincount(parts).tolist() == [40] * 16


def test_queries_visit_few_parts_where_vectors_form_groups():
    random = np.random.default_rng(4)
    vectors = np.repeat(random.standard_normal((200, 32)), 23, axis=0) + 0.3 * random.standard_normal((4600, 32))
    grouped, loose = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (vectors, random.standard_normal((4600, 32))))
    assert learn_parts(grouped[random.permutation(4600)], 5).visited <= 6 < learn_parts(loose, 5).visited

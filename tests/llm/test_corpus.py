"""Operators that compare words, filters or fingerprints over a whole corpus,
against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pytest
import xxhash
from pyspark.sql import functions as F

from mailsift.llm import spelling
from mailsift.llm.filter_audit import audit_filters
from mailsift.llm.simhash import fingerprint, simhash_classes
from mailsift.llm.spelling import spelling_forms

DOCS = "doc_id int, lang string, text string, part string, digest int"


def _documents(spark, texts, langs=("en",)):
    rows = [(i, langs[i % len(langs)], text, "x", 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


@pytest.mark.parametrize("crowd", [spelling.CROWD, 1])
def test_spelling_forms_equal_comparing_all_words(spark, monkeypatch, crowd):
    draw = random.Random(5)
    base = ["cheese", "Überall", "naïveté", "aaaaaa", "banana", "letter", "better", "abcde", "abcdef", "ÿÿÿÿÿÿ", "straße"]
    words = []
    for word in base:
        for _ in range(12):
            at, change = draw.randrange(len(word) + 1), draw.choice(["", "x", "a"])
            variant = draw.choice([word, word[:at] + change + word[at:], word[:at] + change + word[at + 1 :]])
            words += [variant] * draw.choice([1, 3, 3, 7, 30])
    draw.shuffle(words)
    texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)]
    texts += [None, "", "1234 -- Łódź", "one×two÷three " * 4, "cheese9CHEESE_Cheese", texts[0], "long" + " filler" * 5000]
    monkeypatch.setattr(spelling, "PIECE", 50)
    found = {r.word: r for r in spelling_forms(_documents(spark, texts), crowd=crowd).collect()}

    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(lower)])
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    forms = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in forms.items() if counts[v] >= 2 * counts[w]}
    assert found.keys() == counts.keys() and len(forms) > 20
    for word, row in found.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (counts[word], len(near[word]), form, counts.get(form), root), word
    assert any(forms.get(form) for form in forms.values())  # some forms lead on
    assert spelling_forms(_documents(spark, [])).count() == 0


def test_filter_audit_equals_applying_filters_in_turn(spark):
    draw = random.Random(3)
    texts = [None, "", " ", " ", "|", "Ab", "x " * 250, "x" * 70 + " " + "x" * 70 + " " + "x" * 69 + "y", "É" * 9]
    for _ in range(60):
        words = [draw.choice(["a", "B", "çé", "𝄞", "word", "w" * 9, "#", str(draw.random())]) for _ in range(draw.choice([5, 199, 200, 320]))]
        texts.append(draw.choice([" ", "\n", "\x0b\t"]).join(words))
    texts += texts[:30]
    documents = _documents(spark, texts, ["en", None, "", "fr", "fr"])
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, len(texts), 2)]
    found = audit_filters(documents, spark.createDataFrame(labels + labels[:5], "doc_id bigint, quality int, toxic int"))

    def fails(i):
        text = texts[i] or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        return {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in [t or "" for t in texts[:i]],
        }

    failing = [fails(i) for i in range(len(texts))]
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    want, totals = {}, Counter()
    for part, langs in (("", (1, 2)), ("en", (0,)), ("fr", (3, 4))):
        own = {i for i in range(len(texts)) if i % 5 in langs}
        for order in permutations("ABCDE"):
            left = set(own)
            for step, letter in enumerate(order):
                all_failing = {i for i in own if failing[i][letter]}
                lost = left & all_failing
                left -= lost
                only = sum(failing[i][letter] and sum(failing[i].values()) == 1 for i in own)
                want[part, "".join(order), step + 1] = (len(left), len(lost), len(all_failing - lost), only, len(lost & good), len(lost & toxic))
                totals[part, letter] += len(lost)
    rows = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert rows == {key: (*counts, totals[key[0], key[1][key[2] - 1]]) for key, counts in want.items()}
    assert audit_filters(documents.limit(0), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0


def _slow_fingerprint(text):
    words = [w for w in re.split(rb"[\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())) if w]
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [4096, 3])
def test_simhash_classes_equal_comparing_all_fingerprints(spark, crowd):
    draw = random.Random(11)
    texts = [None, "", " \n", "one", "One", "two words", "É A b", "x " * 40_000]
    for _ in range(12):
        words = [f"w{draw.randrange(900)}" for _ in range(draw.choice([30, 200, 600]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"W{draw.randrange(900)}"
            texts.append(" ".join(copy))
    rows = {r.doc_id: r for r in simhash_classes(_documents(spark, texts), crowd=crowd).collect()}
    prints = [_slow_fingerprint(text) for text in texts]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{bits:016x}" for bits in prints]
    assert [rows[i].component_id for i in range(len(texts))] == component
    assert len(set(component)) < len(set(prints)) - 20


def test_simhash_of_odd_rows(spark):
    documents = _documents(spark, ["a b c d", "a b c d", "e"]).withColumn("doc_id", F.when(F.col("doc_id") != 0, F.col("doc_id")))
    twice = documents.unionByName(documents)
    rows = sorted((r.doc_id or 0, r.component_id) for r in simhash_classes(twice).collect())
    assert rows == [(0, None), (0, None), (1, 1), (1, 1), (2, 2), (2, 2)]
    assert simhash_classes(documents.limit(0)).count() == 0
    assert fingerprint(None) == fingerprint("\n ") == 0

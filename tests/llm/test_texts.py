"""Operators on document texts against brute-force versions, exact round
trips and held-out labels.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import os
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import ngram_join
from mailsift.llm.byte_pair import decode_ids, encode_texts
from mailsift.llm.ngram_join import keep_one_of_each_class, near_duplicate_classes
from mailsift.llm.packing import pack_documents
from mailsift.llm.quality_model import fit_quality, score_quality
from mailsift.llm.quality_rules import keep_good, score_rules
from mailsift.llm.range_coder import decode_segment, encode_segment
from mailsift.llm.set_index import SetIndex
from mailsift.llm.token_files import read_token_files, write_token_files
from mailsift.llm.toxicity import drop_toxic, fit_chain, score_toxicity
from mailsift.llm.vocabularies import RANKS_FILE, SPLIT_PATTERN, TOKENIZER_FILE, load_ranks, vocabulary_path

SCHEMA = "doc_id bigint, text string, component_id string, length string"

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def texts(seed: int = 1, count: int = 60) -> list[tuple[int | None, str | None]]:
    """Random prose with odd rows, copies and near copies."""
    random = np.random.default_rng(seed)
    words = ["ba", "co", "Dé", "fu<|endoftext|>", "gi", "it's", "1234", "été", "世界", "x" * 30, "\t", "  ", "\n", "ho\nho", "🙂"]
    prose = [" ".join(words[i] + str(i % 7) for i in random.integers(0, len(words), random.integers(1, 300))) for _ in range(count)]
    rows = [(i, text) for i, text in enumerate(prose)]
    for i in range(20):
        near = prose[i].split(" ")
        near[len(near) // 2] = "changed"
        rows += [(1000 + i, " ".join(near)), (2000 + i, prose[i])]
    odd = [None, "", " ", "\n\n", "one", "one two", "ONE two", " lead", "trail ", "a  b\r\n\tc", "w " * 30_000]
    odd += ["\0", "\0lead", "a \0b c", "a \0", "\0 \0\0 a", "x\0 y \0\n z \0"]
    return rows + [(3000 + i, text) for i, text in enumerate(odd)] + [(None, prose[0]), (None, None), rows[5], rows[5]]


def frame(spark, rows):
    """The rows, with extra columns named like results."""
    return spark.createDataFrame([(i, text, "x", None) for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    return frame(spark, texts())


def test_byte_pairs_equal_the_reference_tokenizer_and_decode_to_the_text(documents):
    import tiktoken

    ranks = load_ranks(vocabulary_path(RANKS_FILE))
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = decode_ids(encode_texts(documents)).collect()
    want = sorted((i or -1, encoding.encode_ordinary(text or ""), (text or "").encode()) for i, text in texts())
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found) == want


def test_range_coder_round_trip_and_damage():
    random = np.random.default_rng(0)
    for ids in ([], [5], [7] * 1000, random.integers(0, 50257, 5000), random.geometric(0.01, 1_500_000)):
        ids = np.array(ids, np.uint16)
        data = encode_segment(ids)
        assert np.array_equal(decode_segment(data), ids)
    assert np.array_equal(decode_segment(data, [1]), ids[1 << 20 :])
    with pytest.raises(ValueError, match="damaged"):
        decode_segment(data[:-4] + bytes(4))


def test_token_files_hold_every_document_in_order(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    for rows in (texts(), []):
        folder = tempfile.mkdtemp(prefix="token-files-") + "/files"
        write_token_files(frame(spark, rows), folder)
        found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
        ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
        assert [r.start for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
        want = [(-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows]
        assert [(-1 if r.doc_id is None else r.doc_id, x) for r, x in zip(found, ids)] == sorted(want)


def test_packing_is_gapless_and_close_to_the_least_possible(spark, documents):
    assert pack_documents(frame(spark, [])).count() == 0
    found = pack_documents(documents, capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    sizes = found.groupby("sequence_id").length.sum()
    assert sizes.max() <= 512 and len(sizes) <= 1.02 * -(-found.length.sum() // 512) + 1
    assert (found.groupby("sequence_id").length.cumsum() - found.length == found.offset).all()
    named = found[found.doc_id.notna() & (found.doc_id != 5)].sort_values(["doc_id", "piece"])
    assert (named.groupby("doc_id").length.cumsum() - named.length == named.start).all()
    assert (named[named.piece > 0].length == 512).all()
    assert len(found[found.piece == 0]) == len(texts())


def _set(text: str | None, size: int) -> frozenset:
    table = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(table))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def _classes(rows, size, percent):
    named = [(i, _set(text, size)) for i, text in rows if i is not None]
    root = {i: i for i, _ in named}
    changed = True
    while changed:
        changed = False
        for a, x in named:
            for b, y in named:
                if x and y and root[a] > root[b] and 100 * len(x & y) >= percent * len(x | y):
                    root[a], changed = root[b], True
    return sorted((-1 if i is None else i, len(_set(text, size)), root.get(i)) for i, text in rows)


def _link_counts(rows, size, percent):
    """Links of each row with others that have a doc_id."""
    named = [(i, _set(text, size)) for i, text in rows if i is not None]
    return sorted((i, sum(bool(x) and 100 * len(x & y) >= percent * len(x | y) for _, y in named) - bool(x)) for i, x in named)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, documents, size, percent):
    found = near_duplicate_classes(documents, size, percent).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, r.component_id) for r in found)
    assert got == _classes(texts(), size, percent)
    assert sorted((r.doc_id, r.n_links) for r in found if r.doc_id is not None) == _link_counts(texts(), size, percent)


@pytest.mark.parametrize("crowd, block", [(ngram_join.CROWD, 4), (2, 3)])
def test_crowded_signatures_and_large_families_lose_no_link(spark, monkeypatch, crowd, block):
    monkeypatch.setattr(ngram_join, "CROWD", crowd)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    monkeypatch.setattr(ngram_join, "RANGE_SIGNATURES", 3000)
    random = np.random.default_rng(4)
    rows = []
    for start in range(0, 120, 40):
        words = [f"w{i}" for i in random.integers(0, 500, 90)]
        for i in range(start, start + 40):  # a chain whose ends no longer link
            words[int(random.integers(0, 90))] = f"v{i}"
            rows.append((i, " ".join(words)))
    found = near_duplicate_classes(frame(spark, rows), 4, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == _classes(rows, 4, 85)
    assert sorted((r.doc_id, r.n_links) for r in found) == _link_counts(rows, 4, 85)


def test_one_document_of_each_class_stays(spark, documents):
    kept = keep_one_of_each_class(documents)
    assert kept.columns == documents.columns
    want = collections.Counter(i for i, words, root in _classes(texts(), 5, 80) if i >= 0 and (not words or root == i))
    want[5] = min(want[5], 1)  # repeated rows
    got = collections.Counter(r.doc_id for r in kept.collect())
    assert got.pop(None) == 2 and got == +want
    assert keep_one_of_each_class(frame(spark, [])).count() == 0
    clashing = documents.selectExpr("doc_id", "text", "1 as id", "2 as set_key", "3 as rows", "4 as copy", "5 as component_id")
    assert keep_one_of_each_class(clashing).count() == kept.count()


def test_linked_sets_share_a_signature():
    random = np.random.default_rng(1)
    for percent in (60, 80, 85, 95):
        index = SetIndex(percent)
        for _ in range(1500):
            a = np.unique(random.integers(0, 2**64 - 1, int(random.integers(1, 150)), dtype=np.uint64))
            change = index.most_difference(2 * len(a) + 2) + 1
            b = random.permutation(a)[: max(1, len(a) - int(random.integers(0, change)))]
            b = np.unique(np.concatenate([b, random.integers(0, 2**64 - 1, int(random.integers(0, change)), dtype=np.uint64)]))
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                assert len(np.intersect1d(index.signatures(a), index.signatures(b)))


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = collections.Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if count[window] > 1 for j in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_rule_counts_equal_brute_force(spark, documents):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = score_rules(documents).collect()
    assert sorted((r.doc_id or -1, *(r[name] for name in names)) for r in found) == sorted((i or -1, *_counts(t)) for i, t in texts())
    for row in found:
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.base_failed and row.kept)
    assert keep_good(documents).count() == sum(row.kept for row in found)
    assert score_rules(frame(spark, [])).count() == 0


def test_texts_far_from_others_of_their_language_are_rejected(spark):
    random = np.random.default_rng(3)
    words = [a + b + c for a in ("re", "con", "in", "de") for b in ("ta", "mi", "for", "ver", "so") for c in ("tion", "ble", "ing", "ment", "s")]
    prose = [" ".join(random.choice(words, 100)) for _ in range(100)]
    menu, noise = " | ".join(random.choice(words, 60)), " ".join(word + "###" for word in random.choice(words, 60))
    rows = [(i, text, "en") for i, text in enumerate([menu, noise, *prose])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {row.doc_id: row for row in score_rules(documents).collect()}
    assert not any(row.base_failed for row in found.values())
    assert not found[0].kept and not found[1].kept
    assert sum(row.kept for row in found.values()) >= 98
    assert keep_good(documents).where("doc_id < 2").count() == 0


def test_few_documents_are_judged_like_many(spark, sf_medium):
    documents, labels = (spark.read.parquet(f"{sf_medium}/{name}.parquet") for name in ("documents", "labels"))
    # Base rules look at one text only, so texts that fail them say nothing here.
    among = score_rules(documents).where("not base_failed").select("doc_id", "kept")
    few = documents.join(labels, "doc_id").join(among, "doc_id", "left_semi").orderBy("doc_id").limit(100)
    alone = score_rules(few).select("doc_id", "kept")
    both = few.join(alone, "doc_id").join(among.withColumnRenamed("kept", "kept_among"), "doc_id").toPandas()
    assert (both.kept == both.kept_among).mean() >= 0.97
    junk = both[(both.quality == 0) & ~both.kept_among]
    assert len(junk) > 5 and junk.kept.mean() < 0.1 and both.kept[both.quality == 1].mean() > 0.97


def test_quality_rules_agree_with_labels_they_never_see(spark, sf_medium):
    documents, labels = (spark.read.parquet(f"{sf_medium}/{name}.parquet") for name in ("documents", "labels"))
    found = score_rules(documents).where("not base_failed").join(labels, "doc_id").toPandas()
    assert found.kept[found.quality == 0].mean() < 0.25
    assert found.kept[found.quality == 1].mean() > 0.98


def test_classifiers_tell_held_out_documents_apart(spark, sf_medium):
    documents, labels = (spark.read.parquet(f"{sf_medium}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    learn, test = labels.where(~held_out), labels.where(held_out)
    good = score_quality(documents, fit_quality(documents, learn)).join(test, "doc_id").toPandas()
    assert ((good.score >= 0.5) == (good.quality == 1)).mean() > 0.9
    links = fit_chain(documents, learn, {"poor": "toxic = 1 and quality = 0", "toxic": "toxic = 1"})
    toxic = score_toxicity(documents, links).join(test.withColumnRenamed("toxic", "label"), "doc_id").toPandas()
    assert ((toxic.toxic >= 0.5) == (toxic.label == 1)).mean() > 0.9


def test_classifiers_without_usable_labels(spark, documents):
    none = spark.createDataFrame([(None, None, None), (1, None, 1)], "doc_id bigint, quality int, toxic int")
    assert {r.score for r in score_quality(documents, fit_quality(documents, none)).collect()} == {0.5}
    assert drop_toxic(documents, fit_chain(documents, none, {"toxic": "toxic = 1"}), "toxic").count() == len(texts())


def test_checksums_cover_pieces(spark):
    row = pack_documents(frame(spark, [(1, None)])).first()
    assert (row.length, row.ids_crc32, row.offset) == (1, zlib.crc32(bytes(4)), 0)

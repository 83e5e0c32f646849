"""Every digest that the queries on whole tables return, against plain Python
on a small folder of tables.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from mailsift.llm import queries
from mailsift.llm.vocabularies import RANKS_FILE, SPLIT_PATTERN, TOKENIZER_FILE, load_ranks, vocabulary_path
from tests.llm.test_texts import _classes, texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

DOCUMENTS = [(i, text) for i, text in dict(texts(7, 40)).items() if i is not None]
CHATS = [(1, 0, "user", "Hi </turn>"), (1, 1, "assistant", "a\\<turn>b"), (1, 2, "assistant", None), (2, 0, "user", ""), (3, 0, "assistant", "é𝄞")]
URLS = [None, "", "no scheme", "http://A.Example.com/en/x?y", "http://www.example.com/en/", "x://h.net/es/1#t", "x://net/fr/", "x://h.org/a", "x://h.net/ES/"]


def _ids_digest(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    random = np.random.default_rng(8)
    vectors = [(i, random.standard_normal(8).tolist()) for i in range(1, 301)] + [(350, None), (400, [0.0] * 8)]
    tables = {
        "documents": (DOCUMENTS, "doc_id bigint, text string"),
        "labels": ([(i, i % 2, 0) for i, _ in DOCUMENTS], "doc_id bigint, quality int, toxic int"),
        "embeddings": (vectors, "vec_id bigint, embedding array<double>"),
        "pages": (list(enumerate(URLS)), "page_id bigint, url string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_byte_pair_digests(spark, folder):
    import tiktoken

    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(vocabulary_path(RANKS_FILE)), special_tokens={})
    want = {}
    for i, text in DOCUMENTS:
        ids = encoding.encode_ordinary(text or "")
        want[i] = (len(ids), hashlib.sha256(_ids_digest(ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert {r[0]: tuple(r)[1:4] for r in queries.byte_pair_round_trip(spark, folder).collect()} == want


def test_token_file_and_packing_digests(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in sorted(DOCUMENTS)}
    start, want = 0, []
    for i, own in ids.items():
        want.append((i, start, len(own) + 1, zlib.crc32(_ids_digest([*own, 2]))))
        start += len(own) + 1
    found = queries.token_file_round_trip(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == want

    pieces = queries.packed_documents(spark, folder).collect()
    for piece in pieces:
        own = [*ids[piece.doc_id], 0][piece.start : piece.start + piece.length]
        assert len(own) == piece.length and piece.ids_crc32 == zlib.crc32(_ids_digest(own))
        assert 0 < piece.length <= 2048 and (piece.piece == 0 or piece.length == 2048)
    assert sum(piece.length for piece in pieces) == start
    assert all(len(ids[piece.doc_id]) >= 2048 for piece in pieces if piece.piece)


def test_near_duplicate_classes(spark, folder):
    found = queries.near_duplicates(spark, folder).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == _classes(DOCUMENTS, 4, 85)


def test_quality_scores_never_see_held_out_labels(spark, folder, tmp_path):
    first = {r.doc_id: r for r in queries.quality_scores(spark, folder).collect()}
    assert first.keys() == dict(DOCUMENTS).keys()
    for i, row in first.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    other = str(tmp_path)
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{other}/documents.parquet")
    labels = [(i, 1 - i % 2 if first[i].held_out else i % 2, 0) for i, _ in DOCUMENTS]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{other}/labels.parquet")
    again = {r.doc_id: r.score for r in queries.quality_scores(spark, other).collect()}
    assert all(math.isclose(again[i], row.score, abs_tol=1e-9) for i, row in first.items())


def test_nearest_vectors(spark, folder):
    rows = {r.vec_id: np.array(r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id <= 300").collect()}
    found = {(r.query_id, r["rank"]): r for r in queries.nearest_vectors(spark, folder).collect()}
    assert found.keys() == {(query, rank) for query in range(50, 301, 50) for rank in range(1, 6)}
    hits = 0
    for query in range(50, 301, 50):
        scores = {i: float(v @ rows[query] / np.linalg.norm(v) / np.linalg.norm(rows[query])) for i, v in rows.items() if i != query}
        own = [found[query, rank] for rank in range(1, 6)]
        assert all(math.isclose(r.score, scores[r.vec_id], abs_tol=1e-12) for r in own)
        assert [r.score for r in own] == sorted((r.score for r in own), reverse=True)
        hits += len({r.vec_id for r in own} & set(sorted(scores, key=lambda i: -scores[i])[:5]))
    assert hits >= 27  # of 30


def test_url_verdicts(spark, folder):
    sites = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    for row in queries.url_verdicts(spark, folder).collect():
        match = re.match("[^:]*://([^/?#]*)([^?#]*)", URLS[row.page_id] or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [s for s in sites if f".{host}".endswith("." + s.split("/")[0]) and path.startswith(s[s.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, sites.get(rule, "allow"))


def test_chat_digests(spark):
    found = queries.chat_digests(spark.createDataFrame(CHATS, "conv_id bigint, turn int, role string, text string")).collect()
    assert len(found) == 3
    for row in found:
        turns = [(role, text or "") for conversation, _, role, text in CHATS if conversation == row.conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        read = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(read.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    random = np.random.default_rng(9)
    words = [a + b + c for a in ("re", "con", "in", "de") for b in ("ta", "mi", "for", "ver", "so") for c in ("tion", "ble", "ing", "ment", "s")]
    prose = [list(random.choice(words, 120)) for _ in range(120)]
    for i in range(0, 120, 4):
        prose[i][5::10] = ["vilebadword"] * 12  # stands for abuse
    rows = [(i, " ".join(own)) for i, own in enumerate(prose)]
    rows += [(200, " ".join(prose[1])), (201, " ".join([*prose[2][:-1], "changed"])), (202, "too short"), (203, None), (204, "again and " * 100)]
    documents = [(i, text, "en", "made-up", len(text or "")) for i, text in rows]
    spark.createDataFrame(documents, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(120) if i % 4}
    assert kept <= clean and len(kept) >= 0.95 * len(clean)

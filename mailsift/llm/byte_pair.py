"""Byte-level byte-pair encoding and decoding by merge replay.

The new words of a block of texts form one corpus.  An inverted index maps
each possible merge to the places where its token pair stands in any word;
merges are replayed in rank order over the whole corpus, and each one touches
only its own places and their neighbours.  Words met before are looked up.

Null and empty texts have no ids.  Rows are independent, so repeated rows
give repeated results; other columns of the input are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.vocabularies import FIRST, RANKS_FILE, SPLIT_PATTERN, PieceIds, load_ranks, vocabulary_path

_WORD_END = -1
_MERGED = -2
#: Stands between words; no UTF-8 text has this byte.
_GAP = b"\xff"


class MergeReplay:
    """Encodes lists of UTF-8 words with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(255)] + [_WORD_END])
        self.byte_pair_ranks = np.full((256, 256), -1)
        self.merges: dict[int, int] = {}
        for token, rank in ranks.items():
            if len(token) == 2 and _GAP not in token:
                self.byte_pair_ranks[token[0], token[1]] = rank
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left << 32 | right] = rank

    def encode(self, words: list[bytes]) -> Iterator[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        corpus = np.frombuffer(_GAP.join([b"", *words, b""]), np.uint8)
        tokens = self.byte_ids[corpus].tolist()
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        ranks = self.byte_pair_ranks[corpus[:-1], corpus[1:]]
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0) :]
        queue, starts = np.unique(ranks[order], return_index=True)
        queue = queue.tolist()  # in order, so already a heap
        places = defaultdict(list, zip(queue, (part.tolist() for part in np.split(order, starts[1:]))))
        find = self.merges.get
        while queue:
            rank = heappop(queue)
            found = places.pop(rank, None)
            if found is None:
                continue
            found.sort()
            for done, i in enumerate(found, 1):
                j = after[i]
                if tokens[i] < 0 or find(tokens[i] << 32 | tokens[j]) != rank:
                    continue  # a neighbour was merged meanwhile
                tokens[i], tokens[j] = rank, _MERGED
                following = after[i] = after[j]
                before[following] = i
                lower = False
                preceding = before[i]
                for place, pair in ((preceding, tokens[preceding] << 32 | rank), (i, rank << 32 | tokens[following])):
                    new = find(pair)
                    if new is not None:
                        if new not in places:
                            heappush(queue, new)
                        places[new].append(place)
                        lower |= new < rank
                if lower and done < len(found):  # that merge comes first
                    places[rank] = found[done:]
                    heappush(queue, rank)
                    break
        left = np.array(tokens)
        left = left[left != _MERGED]
        ends = (4 * np.flatnonzero(left == _WORD_END)).tolist()
        data = left.astype("<u4").tobytes()
        for start, end in zip(ends, ends[1:]):
            yield data[start + 4 : end]


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceIds:
    """Encoder of one worker process, with the words it has met."""
    import regex

    replay, split = MergeReplay(load_ranks(path)), regex.compile(SPLIT_PATTERN).findall

    def encode_many(pieces: list[str]) -> Iterator[bytes]:
        parts = [split(piece[1:] if piece[:1] == FIRST else " " + piece) for piece in pieces]
        words = list(set().union(*parts))
        ids = dict(zip(words, replay.encode([word.encode() for word in words])))
        for part in parts:
            yield b"".join(map(ids.__getitem__, part))

    return PieceIds(encode_many)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> list[bytes]:
    ranks = load_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def encode_texts(
    texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """Rows of (id, ids): ids are little-endian unsigned 32-bit integers.

    ``vocabulary`` is the folder of rank files (default: TOKENIZER_DIR).
    """
    path = vocabulary_path(RANKS_FILE, vocabulary)
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = pa.array(encoder.of(part.column("text").to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), ids], ["id", "ids"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, id_column: str = "doc_id", vocabulary: str | None = None) -> DataFrame:
    """Rows of (id, ids, decoded): the bytes that the ids stand for."""
    path = vocabulary_path(RANKS_FILE, vocabulary)
    rows = encoded.select(F.col(id_column).alias("id"), "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(path).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["id", "ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_column)

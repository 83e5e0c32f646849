"""Public tokenizer vocabularies, read from a folder given by the caller.

The folder must be readable at the same path on every executor; its default
is the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Splits text into the pieces that byte-pair merges never cross.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks, from a base64 rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceIds:
    """Token ids of whole texts, each distinct piece encoded only once.

    Byte-pair tokens never span a single space between two other characters,
    so a text is the join of its space-separated pieces.  ``encode_many``
    turns a list of strings into one bytes object of ids each.  The table of
    known pieces is emptied when it holds ``limit`` of them.
    """

    def __init__(self, encode_many, limit: int = 700_000):
        self.encode_many, self.limit = encode_many, limit
        self.known: dict[str, bytes] = {}

    def of(self, texts: list[str | None], block_chars: int = 1 << 21) -> Iterator[bytes]:
        """Ids of each text in order; null counts as empty."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= block_chars:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > self.limit:
            self.known.clear()
        split = [_pieces(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.encode_many(new)))
        for pieces in split:
            yield b"".join(map(self.known.__getitem__, pieces))


#: Marks the first piece of a text, which no space precedes.  Decoded UTF-8
#: never holds this lone surrogate.
FIRST = "\ud800"

#: A space that doesn't begin a word: more white space or nothing follows.
_LOOSE = re.compile(r" (?:\s|$)")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def _pieces(text: str) -> list[str]:
    """The text cut at every single space that begins a word.  The first
    piece is marked by ``FIRST``."""
    return (FIRST + text).split(" ") if not _LOOSE.search(text) else _CUT.split(FIRST + text)


@lru_cache(maxsize=4)
def piece_ids(path: str, dtype: str = "<u2") -> PieceIds:
    """Encoder for a rank file without special tokens; one table of known
    pieces for each worker process."""
    import tiktoken

    encoding = tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={}
    )
    (line_feed,) = encoding.encode_ordinary("\n")

    def encode_many(pieces: list[str]) -> Iterator[bytes]:
        # A line feed before a space is a token of its own, so pieces without
        # one can share a call.
        alone = [piece[:1] == FIRST or "\n" in piece or piece[-1:].isspace() for piece in pieces]
        joined = "\n ".join(piece for piece, single in zip(pieces, alone) if not single)
        ids = encoding.encode_to_numpy(" " + joined, disallowed_special=()).astype(dtype)
        cuts = np.flatnonzero(ids == line_feed) * ids.itemsize
        data = ids.tobytes()
        shared = map(data.__getitem__, map(slice, [0, *(cuts + ids.itemsize).tolist()], [*cuts.tolist(), len(data)]))
        for piece, single in zip(pieces, alone):
            if single:
                text = piece[1:] if piece[:1] == FIRST else " " + piece
                yield np.asarray(encoding.encode_ordinary(text), dtype).tobytes()
            else:
                yield next(shared)

    return PieceIds(encode_many)

"""Token ids of a whole corpus in files, in ascending order of doc_id.

Documents are tokenised once, moved to ranges of doc_id of about equal size,
sorted there, and written as entropy-coded segments (see ``range_coder``).
The files are Parquet files with one row for each segment: its range and
number within it, doc_id and number of ids of each document, and the coded
ids.  Any task can read any segment alone.

A null or empty text has only the end token.  Rows without doc_id come first.
Rows with equal doc_id follow each other in the order of their ids.  Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.range_coder import decode_segment, encode_segment
from mailsift.llm.vocabularies import RANKS_FILE, piece_ids, vocabulary_path

#: Bytes of text in each range of doc_id, on average.
RANGE_BYTES = 12_000_000
#: Ids after which a segment ends with its current document.
SEGMENT_IDS = 4_000_000

_FILE = "range int, segment int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"


def write_token_files(documents: DataFrame, folder: str, end_id: int = 2, vocabulary: str | None = None) -> None:
    """Tokenise ``documents`` and write them to the new folder ``folder``."""
    path = vocabulary_path(RANKS_FILE, vocabulary)
    end = np.array([end_id], "<u2").tobytes()
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    ranges = int((rows.select(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES) + 1
    shares = [i / ranges for i in range(1, ranges)]
    cuts = rows.select(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] if shares else []
    bounds = np.array(cuts or [], np.int64)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                ids = pa.array((found + end for found in piece_ids(path).of(part.column("text").to_pylist())), pa.binary())
                doc_ids = part.column("doc_id")
                place = np.searchsorted(bounds, doc_ids.fill_null(-(1 << 63)).to_numpy(), side="left")
                yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), doc_ids, ids], ["range", "doc_id", "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size, segment = None, [], 0, 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("range", "doc_id", "ids"))):
                if held and (size >= 2 * SEGMENT_IDS or row[0] != number):
                    yield coded(number, segment, held)
                    segment = segment + 1 if row[0] == number else 0
                    held, size = [], 0
                number = row[0]
                held.append(row[1:])
                size += len(row[2])
        if held:
            yield coded(number, segment, held)

    def coded(number: int, segment: int, held: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(found for _, found in held), "<u2")
        values = [[number], [segment], [len(ids)], [[doc for doc, _ in held]], [[len(found) // 2 for _, found in held]], [encode_segment(ids)]]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        names = ["range", "segment", "n_ids", "doc_ids", "lengths", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(value, kind) for value, kind in zip(values, kinds)], names)

    tokens = rows.mapInArrow(tokenise, "range int, doc_id bigint, ids binary")
    ordered = tokens.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "doc_id", "ids")
    ordered.mapInArrow(encode, _FILE).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of doc_id, start (ids of all documents before it), n_tokens and
    ids (little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(_FILE).parquet(folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                lengths = one.column("lengths").flatten()
                ends = np.cumsum(lengths.to_numpy())
                data = decode_segment(one.column("ids")[0].as_py()).tobytes()
                begins = ends - lengths.to_numpy()
                for first in range(0, len(lengths), 512):
                    own = slice(first, first + 512)
                    ids = pa.array((data[4 * a : 4 * b] for a, b in zip(begins[own].tolist(), ends[own].tolist())), pa.binary())
                    n = len(ids)
                    place = [pa.array(np.full(n, one.column(name)[0].as_py()), pa.int32()) for name in ("range", "segment")]
                    yield pa.RecordBatch.from_arrays(
                        [*place, one.column("doc_ids").flatten()[own], pa.array(begins[own]), lengths[own], ids],
                        ["range", "segment", "doc_id", "within", "n_tokens", "ids"],
                    )

    schema = "range int, segment int, doc_id bigint, within bigint, n_tokens bigint, ids binary"
    decoded = files.select("range", "segment", "doc_ids", "lengths", "ids").mapInArrow(decode, schema)
    # One row of 16 bytes for some four million ids: 150 MB for 100 TB of text.
    return decoded.join(F.broadcast(_segment_starts(files)), ["range", "segment"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids"
    )


def _segment_starts(files: DataFrame) -> DataFrame:
    """Ids before each segment, by running sums within and over groups of
    1000 ranges."""
    segments = files.select("range", "segment", "n_ids", F.floor(F.col("range") / 1000).alias("part"))
    earlier = "coalesce(sum(n_ids) over ({} rows between unbounded preceding and 1 preceding), 0)"
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", F.expr(earlier.format("order by part")).alias("parts_before"))
    within = F.expr(earlier.format("partition by part order by range, segment"))
    found = segments.withColumn("within_part", within).join(parts, "part")
    return found.select("range", "segment", (F.col("parts_before") + F.col("within_part")).alias("before"))

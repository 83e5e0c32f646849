"""Declared schemas of the mail tables and a checked, lazy loader.

Every table but ``cleanup_rules`` carries ``store_id``: the mail index the
row came from.  Row ids are unique only within a store, so every join and
grouping in this package includes ``store_id``.

Loading checks a table's stored schema (a Parquet footer read, no data scan)
against the declaration, and ``scan_mail_tables`` that of every file: a missing column, or a stored type that
cannot be read as the declared one, raises ``SchemaMismatch`` naming the
table and column.  Extra stored columns are ignored (and pruned from the
scan).  Text is never trimmed, case-changed or normalised here.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, fields
from typing import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_schema
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

log = logging.getLogger(__name__)

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()

MAIL_TABLES: dict[str, T.StructType] = {
    "messages": T.StructType([
        T.StructField("store_id", _S),
        T.StructField("message_id", _L),
        T.StructField("global_message_id", _S),
        T.StructField("mailbox_id", _L),
        T.StructField("sender_id", _L),
        T.StructField("subject_id", _L),
        T.StructField("date_received", T.TimestampNTZType()),
    ]),
    "mailboxes": T.StructType([
        T.StructField("store_id", _S),
        T.StructField("mailbox_id", _L),
        T.StructField("url", _S),
        T.StructField("account_number", _I),
        T.StructField("name", _S),
    ]),
    "addresses": T.StructType([
        T.StructField("store_id", _S),
        T.StructField("address_id", _L),
        T.StructField("address", _S),
    ]),
    "subjects": T.StructType([
        T.StructField("store_id", _S),
        T.StructField("subject_id", _L),
        T.StructField("subject", _S),
    ]),
    "local_message_actions": T.StructType([
        T.StructField("store_id", _S),
        T.StructField("action_id", _L),
        T.StructField("message_id", _L),
        T.StructField("action_type", _S),
    ]),
    "accounts": T.StructType([
        T.StructField("store_id", _S),
        T.StructField("account_number", _I),
        T.StructField("url_prefix", _S),
    ]),
    "cleanup_rules": T.StructType([
        T.StructField("rule_id", _L),
        T.StructField("job", _S),
        T.StructField("mailbox_filter", _S),
        T.StructField("sender_filter", _S),
        T.StructField("sender_match", _S),
        T.StructField("subject_filter", _S),
        T.StructField("use_subject_filter", _B),
        T.StructField("source_mailbox", _S),
        T.StructField("destination_mailbox", _S),
        T.StructField("account_number", _I),
        T.StructField("dry_run", _B),
        T.StructField("store_id", _S),
        T.StructField("priority", _I),
    ]),
    "recipients": T.StructType([
        T.StructField("store_id", _S),
        T.StructField("message_id", _L),
        T.StructField("address_id", _L),
    ]),
}
# Rules that users of single stores saved; they look like the shared ones.
MAIL_TABLES["store_rules"] = MAIL_TABLES["cleanup_rules"]

#: Tables read when none are named; the others come with some exports only.
INDEX_TABLES = [
    "messages", "mailboxes", "addresses", "subjects", "local_message_actions", "accounts", "cleanup_rules",
]

# Stored types that read losslessly as a declared type (integer widening and
# timestamps without a time zone).
_READABLE_AS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
    T.BooleanType: (T.BooleanType,),
    T.TimestampNTZType: (T.TimestampNTZType,),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it as another type."""


def _check(table: str, stored: T.StructType, declared: T.StructType) -> None:
    by_name = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"table {table!r}: column {field.name!r} is missing")
        got = by_name[field.name]
        allowed = _READABLE_AS.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(got, allowed):
            raise SchemaMismatch(
                f"table {table!r}: column {field.name!r} is stored as "
                f"{got.simpleString()}, declared {field.dataType.simpleString()}"
            )


def table_path(root: str, name: str) -> str:
    """Location of one table under a folder of tables: ``root/name.parquet``
    (a single file or a folder of part files)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one mail table with its declared columns and types.

    The stored schema comes from the Parquet footers; the returned
    DataFrame selects exactly the declared columns (casting only lossless
    integer widenings) so Catalyst prunes everything else from the scan.
    """
    declared = MAIL_TABLES[name]
    raw = spark.read.parquet(table_path(root, name))
    _check(name, raw.schema, declared)
    cols = []
    stored = {f.name: f.dataType for f in raw.schema.fields}
    for field in declared.fields:
        c = F.col(field.name)
        if stored[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


@dataclass(frozen=True)
class MailTables:
    """The bundle of input DataFrames every operator takes.

    Fields left as ``None`` were not loaded; operators that need them fail
    with a clear error.
    """

    messages: DataFrame | None = None
    mailboxes: DataFrame | None = None
    addresses: DataFrame | None = None
    subjects: DataFrame | None = None
    local_message_actions: DataFrame | None = None
    accounts: DataFrame | None = None
    cleanup_rules: DataFrame | None = None
    recipients: DataFrame | None = None
    store_rules: DataFrame | None = None

    def require(self, *names: str) -> tuple[DataFrame, ...]:
        out = []
        for n in names:
            df = getattr(self, n)
            if df is None:
                raise ValueError(f"table {n!r} is needed but was not loaded")
            out.append(df)
        return tuple(out)

    def replace(self, **changes: DataFrame) -> "MailTables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return MailTables(**values)

    def row_counts(self) -> DataFrame:
        """Rows read per loaded table: (table_name STRING, rows BIGINT)."""
        parts = [
            getattr(self, f.name).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(f.name).alias("table_name"), "rows")
            for f in fields(self)
            if getattr(self, f.name) is not None
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def load_mail_tables(
    spark: SparkSession, root: str, names: Iterable[str] | None = None
) -> MailTables:
    """Load (lazily) the named mail tables from ``root``; all seven by default.

    Only footers are read here; the data is scanned when a query runs.
    """
    wanted = INDEX_TABLES if names is None else list(names)
    return MailTables(**{n: read_table(spark, root, n) for n in wanted})


def check_every_file(spark: SparkSession, root: str, name: str) -> None:
    """Raise ``SchemaMismatch`` if any file of a table lacks a declared column
    or stores it as another type.

    Spark takes a table's schema from one file and reads a column that another
    file lacks as NULL.  Here tasks read the footers of all files in parallel.
    Where the files lie in a store that only Spark can open, the check of the
    one file made on loading has to do, and a warning says so.
    """
    declared = MAIL_TABLES[name]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems, unread = [], []
            for file in batch.column(0).to_pylist():
                try:
                    filesystem, path = FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
                    with filesystem.open_input_file(path) as opened:
                        schema = read_schema(opened)
                except (OSError, pa.ArrowException) as reason:
                    problems.append(f"{file}: {reason}")
                    unread.append(True)
                    continue
                fields = [schema.field(field.name) for field in declared.fields if field.name in schema.names]
                try:
                    _check(name, from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True), declared)
                except SchemaMismatch as mismatch:
                    problems.append(f"{mismatch} in {file}")
                    unread.append(False)
            yield pa.RecordBatch.from_arrays([pa.array(problems, pa.string()), pa.array(unread, pa.bool_())], ["problem", "unread"])

    files = spark.read.parquet(table_path(root, name)).select("_metadata.file_path").distinct()
    found = files.mapInArrow(check, "problem string, unread boolean").groupBy("unread").agg(F.min("problem").alias("problem")).collect()
    for row in found:
        if not row.unread:
            raise SchemaMismatch(row.problem)
    for row in found:
        log.warning("only one file of table %r was checked, since others can't be opened outside Spark: %s", name, row.problem)


def scan_mail_tables(spark: SparkSession, root: str, report: bool = False) -> MailTables:
    """Read all seven tables with declared schemas and check every file.

    With ``report`` the rows read per table are computed and logged at INFO
    level (one small job per table).  Identical repeated rows, nulls and raw
    text are all kept as stored.
    """
    tables = load_mail_tables(spark, root)
    for name in INDEX_TABLES:
        check_every_file(spark, root, name)
    if report:
        for row in tables.row_counts().collect():
            log.info("read %s rows from %s", row["rows"], row["table_name"])
    return tables

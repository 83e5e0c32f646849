"""Reading mail clients' SQLite index files in parallel.

A mail client keeps its message index in a SQLite database.  Collected from
many users, the index files become one table set: each file is read by one
Spark task (``binaryFile`` source → ``mapInPandas``) with Python's built-in
``sqlite3``, straight from the bytes in memory.  A store may be split over
several files (for example one per id range); rows of a store are unioned
and lookup rows repeated across its files are collapsed.

The index stores row ids as ``ROWID``, folders as URLs and no account or
folder name: account numbers and names are derived from the URL with the
``accounts`` prefixes (see ``operators.quality.resolve_folder_names``).
``date_received`` is converted from the integer the index stores with
``date_unit`` (Unix seconds by default).

Files must be checkpointed copies: a ``-wal`` side file is not read.  A file
in WAL mode is opened by marking its copy in memory as a rollback-journal
database (header bytes 18 and 19).
"""

from __future__ import annotations

import sqlite3
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.quality import resolve_folder_names
from mailsift.sources.tables import MAIL_TABLES, MailTables, table_path

# Columns each index table is read with, ROWID first.
INDEX_QUERIES = {
    "messages": "SELECT ROWID, CAST(global_message_id AS TEXT), mailbox, sender, subject, date_received FROM messages",
    "mailboxes": "SELECT ROWID, url FROM mailboxes",
    "addresses": "SELECT ROWID, address FROM addresses",
    "subjects": "SELECT ROWID, subject FROM subjects",
    "local_message_actions": "SELECT ROWID, message_id, action_type FROM local_message_actions",
}

# One row layout for every table read from a file: ``table_name`` says
# which; unused columns are NULL.
STAGED_SCHEMA = (
    "table_name string, path string, row_id long, global_message_id string, mailbox_id long, "
    "sender_id long, subject_id long, date_value long, url string, text string, "
    "message_id long, action_type string"
)

_COLUMN_MAP = {
    "messages": ["row_id", "global_message_id", "mailbox_id", "sender_id", "subject_id", "date_value"],
    "mailboxes": ["row_id", "url"],
    "addresses": ["row_id", "text"],
    "subjects": ["row_id", "text"],
    "local_message_actions": ["row_id", "message_id", "action_type"],
}
_ALL = [c.split()[0] for c in STAGED_SCHEMA.split(", ")]


def _open(content: bytes) -> sqlite3.Connection:
    data = bytearray(content)
    if len(data) >= 20 and data[18] == 2 and data[19] == 2:
        data[18] = data[19] = 1  # WAL → rollback journal, for the in-memory copy only
    conn = sqlite3.connect(":memory:")
    conn.deserialize(bytes(data))
    return conn


def _tables_present(conn: sqlite3.Connection) -> set[str]:
    return {r[0] for r in conn.execute("SELECT name FROM sqlite_master WHERE type = 'table'")}


def read_index_batches(batches: Iterator[pd.DataFrame], rows_per_batch: int = 50_000) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: one staged row per table row of each file."""
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            conn = _open(content)
            try:
                present = _tables_present(conn)
                for table, query in INDEX_QUERIES.items():
                    if table not in present:
                        continue
                    cursor = conn.execute(query)
                    while True:
                        rows = cursor.fetchmany(rows_per_batch)
                        if not rows:
                            break
                        frame = pd.DataFrame(rows, columns=_COLUMN_MAP[table])
                        for col in _ALL:
                            if col not in frame.columns:
                                frame[col] = None
                        frame["table_name"] = table
                        frame["path"] = path
                        yield frame[_ALL]
            finally:
                conn.close()


def store_id_from_path(path_col: str = "path") -> F.Column:
    """Default store id: the name of the folder holding the index file."""
    return F.element_at(F.split(F.col(path_col), "/"), -2)


def stage_index_files(spark: SparkSession, glob: str) -> DataFrame:
    """All rows of all index files matching ``glob``, in the staged layout."""
    files = spark.read.format("binaryFile").load(glob).select("path", "content")
    return files.mapInPandas(read_index_batches, STAGED_SCHEMA)


def ingest_index_files(
    spark: SparkSession,
    glob: str,
    accounts: DataFrame,
    out_root: str,
    date_unit: str = "s",
    store_id: F.Column | None = None,
) -> MailTables:
    """Convert index files into the Parquet table set under ``out_root``.

    The files are read once into a staging table (partitioned by table
    name); each mail table is then selected from its partition, given its
    declared columns, and written as ``out_root/<table>.parquet``.
    """
    sid = store_id if store_id is not None else store_id_from_path()
    staging = f"{out_root.rstrip('/')}/_staging"
    stage_index_files(spark, glob).withColumn("store_id", sid).drop("path") \
        .write.mode("errorifexists").partitionBy("table_name").parquet(staging)
    staged = spark.read.parquet(staging)

    def part(name: str) -> DataFrame:
        return staged.where(F.col("table_name") == name)

    seconds = {"s": 1, "ms": 1_000, "us": 1_000_000}[date_unit]
    messages = part("messages").select(
        "store_id",
        F.col("row_id").alias("message_id"),
        "global_message_id",
        "mailbox_id",
        "sender_id",
        "subject_id",
        F.when(F.col("date_value").isNotNull(),
               F.expr(f"timestampadd(MICROSECOND, date_value * {1_000_000 // seconds}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"))
        .alias("date_received"),
    )
    raw_mailboxes = part("mailboxes").select(
        "store_id", F.col("row_id").alias("mailbox_id"), "url"
    ).dropDuplicates(["store_id", "mailbox_id"])
    names = resolve_folder_names(
        raw_mailboxes.withColumn("account_number", F.lit(None).cast("int")).withColumn("name", F.lit(None).cast("string")),
        accounts,
    ).select("store_id", "mailbox_id", "account_number", "name")
    mailboxes = raw_mailboxes.join(names, ["store_id", "mailbox_id"])
    tables = {
        "messages": messages,
        "mailboxes": mailboxes,
        "addresses": part("addresses").select("store_id", F.col("row_id").alias("address_id"),
                                              F.col("text").alias("address"))
        .dropDuplicates(["store_id", "address_id"]),
        "subjects": part("subjects").select("store_id", F.col("row_id").alias("subject_id"),
                                            F.col("text").alias("subject"))
        .dropDuplicates(["store_id", "subject_id"]),
        "local_message_actions": part("local_message_actions").select(
            "store_id", F.col("row_id").alias("action_id"), "message_id", "action_type"
        ).dropDuplicates(["store_id", "action_id"]),
    }
    for name, df in tables.items():
        declared = MAIL_TABLES[name]
        df.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields]) \
            .write.mode("errorifexists").parquet(table_path(out_root, name))
    from mailsift.sources.tables import load_mail_tables

    return load_mail_tables(spark, out_root, list(tables))

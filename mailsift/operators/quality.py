"""Data-quality reports on the mail tables.

Mail indexes are dirty: repeated rows, NULL and dangling references, folder
names re-created twice in one account, and address variants that differ only
in case or padding.  These reports count and list such problems so that a
cleanup run can be planned (and so that rows which cannot be routed are set
aside instead of silently dropped by a join).

Dangling references are found by comparing sets of ids; counts are aggregates
with map-side partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.config import new_work_dir, stored
from mailsift.functions.ids import count_ids, id_bit, id_block, ids_of
from mailsift.functions.text import WHITE_SPACE, address_domain, normal_address, percent_decode
from mailsift.operators.selection import distinct_messages


#: The references of a message: kind, column, and the id column of the table it points to.
REFERENCES = (
    ("mailbox", "mailbox_id", "mailbox_id"),
    ("sender", "sender_id", "address_id"),
    ("subject", "subject_id", "subject_id"),
)


def missing_references(messages: DataFrame, mailboxes: DataFrame, addresses: DataFrame, subjects: DataFrame) -> DataFrame:
    """(store_id, reference, missing_id): ids that messages point to and that
    no folder, address or subject of the store has, once each.

    Row ids lie close together, so the ids of a store are compared as bits, 64
    neighbours in one number: tasks combine their rows before they shuffle
    anything, and no message is joined.  Scattered ids take a row each.
    """
    def ids(frame: DataFrame, side: str, *columns: tuple[str, str]) -> DataFrame:
        found = frame.select("store_id", F.inline(F.array(*[
            F.struct(F.lit(kind).alias("reference"), F.col(column).alias("id")) for kind, column in columns
        ]))).where("id is not null")
        bits = found.groupBy("store_id", "reference", id_block("id").alias("block")).agg(F.bit_or(id_bit("id")).alias("bits"))
        return bits.withColumnRenamed("bits", side)

    lookups = [ids(table, "known", (kind, key)) for table, (kind, _, key) in zip((mailboxes, addresses, subjects), REFERENCES)]
    used = ids(messages, "used", *[(kind, column) for kind, column, _ in REFERENCES])
    both = used.join(reduce(DataFrame.unionByName, lookups), ["store_id", "reference", "block"], "left")
    missing = F.col("used").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("long"))))
    return both.withColumn("missing", missing).where("missing != 0").select(
        "store_id", "reference", F.explode(ids_of("block", "missing")).alias("missing_id")
    )


def _problem_counts(df: DataFrame, table: str, problem: str) -> DataFrame:
    return df.groupBy("store_id").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "store_id", F.lit(problem).alias("problem"), "rows"
    )


def _flag_counts(df: DataFrame, table: str, flags: dict[str, object]) -> DataFrame:
    """Unpivot per-store ``count_if`` columns into (table, store, problem, rows)."""
    counted = df.groupBy("store_id").agg(*[F.count_if(cond).alias(name) for name, cond in flags.items()])
    stacked = counted.select(
        "store_id",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("problem"), F.col(name).alias("rows")) for name in flags
        ])).alias("p"),
    )
    return stacked.select(F.lit(table).alias("table_name"), "store_id", "p.problem", F.col("p.rows").cast("long").alias("rows"))


def message_problems(messages: DataFrame, orphans: DataFrame) -> DataFrame:
    """(table_name, store_id, problem, rows) for the messages table, given its
    ``orphan_references``.  Only rows with a problem are compared with each
    other to count them once."""
    ids = count_ids(messages, "message_id")
    repeated = ids.select(
        F.lit("messages").alias("table_name"), "store_id", F.lit("repeated_row").alias("problem"), (F.col("rows") - F.col("ids")).alias("rows")
    )
    flags = {
        "null_global_message_id": F.col("global_message_id").isNull(),
        "empty_global_message_id": F.coalesce(F.col("global_message_id") == "", F.lit(False)),
        "null_mailbox": F.col("mailbox_id").isNull(),
        "null_sender": F.col("sender_id").isNull(),
        "null_subject": F.col("subject_id").isNull(),
        "null_date": F.col("date_received").isNull(),
    }
    flagged = messages.where(reduce(lambda a, b: a | b, flags.values())).select(
        "store_id", "message_id", *[test.alias(name) for name, test in flags.items()]
    ).distinct()
    dangling = orphans.groupBy("store_id", "reference").agg(F.count("*").alias("rows")).select(
        F.lit("messages").alias("table_name"), "store_id", F.concat(F.lit("dangling_"), "reference").alias("problem"), "rows"
    )
    return reduce(DataFrame.unionByName, [repeated, _flag_counts(flagged, "messages", {name: F.col(name) for name in flags}), dangling])


def ambiguous_folder_rows(mailboxes: DataFrame) -> DataFrame:
    """Folders whose (account_number, name) occurs on more than one row of
    their store."""
    w = Window.partitionBy("store_id", "account_number", "name")
    return (
        mailboxes.where(F.col("account_number").isNotNull() & F.col("name").isNotNull())
        .withColumn("_n", F.count(F.lit(1)).over(w))
        .where("_n > 1")
        .drop("_n")
    )


def lookup_problems(mailboxes: DataFrame, addresses: DataFrame, subjects: DataFrame) -> DataFrame:
    parts = [
        _flag_counts(mailboxes, "mailboxes", {
            "null_url": F.col("url").isNull(),
            "null_name": F.col("name").isNull(),
        }),
        _problem_counts(ambiguous_folder_rows(mailboxes), "mailboxes", "ambiguous_name"),
        _flag_counts(addresses, "addresses", {
            "null_address": F.col("address").isNull(),
            "blank_address": F.regexp_replace(F.col("address"), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "") == "",
        }),
        _flag_counts(subjects, "subjects", {"null_subject": F.col("subject").isNull()}),
    ]
    return reduce(DataFrame.unionByName, parts)


def validate_tables(messages: DataFrame, mailboxes: DataFrame, addresses: DataFrame, subjects: DataFrame) -> DataFrame:
    """One row per (table_name, store_id, problem) with rows > 0."""
    orphans = orphan_references(messages, mailboxes, addresses, subjects)
    allp = message_problems(messages, orphans).unionByName(
        lookup_problems(mailboxes, addresses, subjects)
    )
    return allp.where(F.col("rows") > 0).select("table_name", "store_id", "problem", F.col("rows").cast("long"))


def unroutable_messages(messages: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Distinct message rows that no folder join can place, with ``problem``
    'null_mailbox' or 'dangling_mailbox': the quarantine."""
    nulls = messages.where(F.col("mailbox_id").isNull()).withColumn("problem", F.lit("null_mailbox"))
    known = mailboxes.select("store_id", "mailbox_id")
    dangling = messages.where(F.col("mailbox_id").isNotNull()).join(known, ["store_id", "mailbox_id"], "left_anti")
    dangling = dangling.select(*messages.columns, F.lit("dangling_mailbox").alias("problem"))
    return nulls.unionByName(dangling).distinct()


def orphan_references(messages: DataFrame, mailboxes: DataFrame, addresses: DataFrame, subjects: DataFrame) -> DataFrame:
    """(store_id, message_id, reference, missing_id) per dangling reference.

    The missing ids are found first and stored: they are few, and Spark then
    knows that and looks messages up among them without a shuffle.
    """
    missing = missing_references(messages, mailboxes, addresses, subjects)
    missing = stored(missing, new_work_dir(messages.sparkSession, "missing-references"))
    references = messages.select("store_id", "message_id", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("reference"), F.col(column).alias("missing_id")) for kind, column, _ in REFERENCES
    ])))
    found = references.join(missing, ["store_id", "reference", "missing_id"], "left_semi")
    return found.select("store_id", "message_id", "reference", "missing_id").distinct()


def _per_sender(messages: DataFrame) -> DataFrame:
    """(store_id, sender_id, n): distinct messages of each sender id."""
    sent = distinct_messages(messages.select("store_id", "message_id", "sender_id"))
    return sent.groupBy("store_id", "sender_id").agg(F.count("*").alias("n"))


def address_variants(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Address texts that differ only in case or surrounding white space.

    (store_id, normal, variants, messages): ``variants`` distinct raw texts
    per normal form (groups with at least two), ``messages`` the distinct
    messages sent from any of the group's address rows.
    """
    normed = addresses.where(F.col("address").isNotNull()).withColumn("normal", normal_address("address"))
    groups = normed.groupBy("store_id", "normal").agg(F.count_distinct("address").alias("variants")).where(
        "variants >= 2"
    )
    members = normed.join(groups.select("store_id", "normal"), ["store_id", "normal"], "left_semi").select(
        "store_id", F.col("address_id").alias("sender_id"), "normal"
    )
    sent = _per_sender(messages).join(members, ["store_id", "sender_id"]).groupBy("store_id", "normal").agg(F.sum("n").alias("messages"))
    return groups.join(sent, ["store_id", "normal"], "left").select(
        "store_id", "normal", F.col("variants").cast("long"),
        F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
    )


def sender_domains(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """(store_id, domain, messages) over all distinct messages; NULL domain
    for missing, dangling or '@'-less senders."""
    senders = addresses.select("store_id", F.col("address_id").alias("sender_id"), "address")
    return (
        _per_sender(messages).join(senders, ["store_id", "sender_id"], "left")
        .groupBy("store_id", address_domain("address").alias("domain")).agg(F.sum("n").alias("messages"))
    )


def ambiguous_names(mailboxes: DataFrame) -> DataFrame:
    """(store_id, account_number, name, folders, min_mailbox_id,
    max_mailbox_id) for names used by two or more folders of one account."""
    return (
        mailboxes.where(F.col("account_number").isNotNull() & F.col("name").isNotNull())
        .groupBy("store_id", "account_number", "name")
        .agg(
            F.count(F.lit(1)).alias("folders"),
            F.min("mailbox_id").alias("min_mailbox_id"),
            F.max("mailbox_id").alias("max_mailbox_id"),
        )
        .where("folders >= 2")
    )


LOCAL_PREFIX = "local:///"


def resolve_folder_names(mailboxes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Derive account number and display name of each folder from its URL.

    The longest account ``url_prefix`` of the same store that starts the URL
    gives the account; the rest of the URL, percent-decoded as UTF-8, is the
    name.  URLs under ``local:///`` have no account.  ``agrees`` compares
    both with the stored values (NULL equal to NULL).
    """
    prefixes = accounts.select("store_id", F.col("account_number").alias("_acct"), "url_prefix")
    matched = (
        mailboxes.select("store_id", "mailbox_id", "url")
        .join(prefixes, "store_id")
        .where(F.col("url").startswith(F.col("url_prefix")))
        .groupBy("store_id", "mailbox_id")
        .agg(F.max_by(F.struct("_acct", "url_prefix"), F.length("url_prefix")).alias("_best"))
    )
    joined = mailboxes.join(matched, ["store_id", "mailbox_id"], "left")
    best_prefix = F.col("_best.url_prefix")
    rest = F.when(best_prefix.isNotNull(), F.expr("substring(url, length(_best.url_prefix) + 1)")).when(
        F.col("url").startswith(LOCAL_PREFIX), F.expr(f"substring(url, {len(LOCAL_PREFIX) + 1})")
    )
    derived_account = F.col("_best._acct")
    derived_name = percent_decode(rest)
    return joined.select(
        "store_id",
        "mailbox_id",
        derived_account.cast("int").alias("account_number"),
        derived_name.alias("name"),
        (derived_account.eqNullSafe(F.col("account_number")) & derived_name.eqNullSafe(F.col("name"))).alias("agrees"),
    )

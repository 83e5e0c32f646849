"""Who a user writes with, and where mail from each sender is usually filed.

Addresses that are equal in lower case without surrounding white space reach
the same person.  The smallest ``address_id`` of such spellings stands for all
of them (``people``), so that large tables are joined and compared by number.
Mail is outgoing if it lies in a sent folder, whatever the account.

Messages are counted before any text is joined, so neither a very frequent
sender nor a very large folder makes one task larger than others.  Identical
repeated rows, of messages and of recipients, count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.ids import id_bit, id_block
from mailsift.functions.text import normal_address
from mailsift.operators.duplicates import INBOX_NAMES, SENT_NAMES

#: Folders that say nothing about where a sender's mail is filed.
UNFILED_NAMES = (*SENT_NAMES, "Drafts")


def people(addresses: DataFrame) -> DataFrame:
    """(store_id, address_id, person): the address id that stands for all
    spellings of an address; null addresses are left out."""
    known = addresses.where("address is not null").select("store_id", "address_id", normal_address("address").alias("address"))
    person = known.groupBy("store_id", "address").agg(F.min("address_id").alias("person"))
    return known.join(person, ["store_id", "address"]).select("store_id", "address_id", "person")


def _sent_folders(mailboxes: DataFrame) -> DataFrame:
    return mailboxes.where(F.col("name").isin(*SENT_NAMES)).select("store_id", "mailbox_id")


def strangers(messages: DataFrame, mailboxes: DataFrame, addresses: DataFrame, recipients: DataFrame) -> DataFrame:
    """(store_id, address_id) of all addresses that the user never wrote to, in
    any spelling."""
    sent = messages.join(_sent_folders(mailboxes), ["store_id", "mailbox_id"], "left_semi").select("store_id", "message_id")
    written_to = recipients.join(sent, ["store_id", "message_id"], "left_semi").select("store_id", "address_id").distinct()
    known = people(addresses)
    contacts = known.join(written_to, ["store_id", "address_id"], "left_semi").select("store_id", "person").distinct()
    return known.join(contacts, ["store_id", "person"], "left_anti").select("store_id", "address_id")


def correspondents(messages: DataFrame, mailboxes: DataFrame, addresses: DataFrame, recipients: DataFrame) -> DataFrame:
    """Mail with each person: (store_id, address, received, written, to_self,
    spellings).  ``to_self`` counts messages whose sender is also a recipient.

    The messages by and to a person are sets of ids (``functions.ids``), in which
    repeated rows make no difference.  Tasks hold their part of the addresses in
    memory, and neither sort messages and recipients nor compare their rows.
    """
    known = people(addresses)
    persons, here = known.hint("shuffle_hash"), ["store_id", "address_id"]
    block, bit, none = id_block("message_id").alias("block"), id_bit("message_id"), F.lit(0).cast("long")
    by = messages.select("store_id", "message_id", F.col("sender_id").alias("address_id")).join(persons, here)
    mail = by.select("store_id", "person", block, bit.alias("by"), none.alias("to")).unionByName(
        recipients.join(persons, here).select("store_id", "person", block, none.alias("by"), bit.alias("to"))
    )
    outgoing = messages.join(_sent_folders(mailboxes), ["store_id", "mailbox_id"], "left_semi").groupBy("store_id", block).agg(
        F.bit_or(bit).alias("outgoing")
    )
    sets = mail.groupBy("store_id", "person", "block").agg(F.bit_or("by").alias("by"), F.bit_or("to").alias("to")).join(
        outgoing.hint("shuffle_hash"), ["store_id", "block"], "left"
    ).withColumn("outgoing", F.coalesce("outgoing", none))
    by, to, outgoing = F.col("by"), F.col("to"), F.col("outgoing")
    counts = sets.groupBy("store_id", "person").agg(
        F.sum(F.bit_count(by.bitwiseAND(F.bitwise_not(outgoing)))).alias("received"),
        F.sum(F.bit_count(to.bitwiseAND(outgoing))).alias("written"),
        F.sum(F.bit_count(by.bitwiseAND(to))).alias("to_self"),
    )
    texts = addresses.join(known, ["store_id", "address_id"]).select("store_id", "person", "address").distinct()
    texts = texts.groupBy("store_id", "person").agg(
        normal_address(F.min("address")).alias("address"), F.count("*").alias("spellings")
    )
    return counts.join(texts, ["store_id", "person"]).where("received + written + to_self > 0").select(
        "store_id", "address", "received", "written", "to_self", "spellings"
    )


def suggest_filing(messages: DataFrame, mailboxes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Rules to suggest from past filing: (store_id, account_number, address,
    destination, filed, waiting).

    For each account and exact sender address with mail still in an inbox
    (``waiting``): the folder name that holds most of its filed mail, the first
    in binary order among equals.  Sent mail and drafts are not filed mail;
    trashed mail is, as it suggests a delete rule.
    """
    counts = messages.select("store_id", "message_id", "mailbox_id", "sender_id").distinct().groupBy(
        "store_id", "mailbox_id", "sender_id").agg(F.count("*").alias("n"))
    folders = mailboxes.where("account_number is not null and name is not null").select("store_id", "mailbox_id", "account_number", "name")
    senders = addresses.where("address is not null").select("store_id", F.col("address_id").alias("sender_id"), "address")
    sender = ["store_id", "account_number", "address"]
    named = counts.join(folders, ["store_id", "mailbox_id"]).join(senders, ["store_id", "sender_id"]).groupBy(*sender, "name").agg(
        F.sum("n").alias("n")
    )
    waits = F.col("name").isin(*INBOX_NAMES)
    filed = ~waits & ~F.col("name").isin(*UNFILED_NAMES)
    best = named.groupBy(*sender).agg(
        F.sum(F.when(waits, F.col("n"))).alias("waiting"),
        F.min(F.when(filed, F.struct((-F.col("n")).alias("order"), "name"))).alias("best"),
    )
    return best.where("waiting is not null and best is not null").select(
        *sender, F.col("best.name").alias("destination"), (-F.col("best.order")).alias("filed"), "waiting"
    )

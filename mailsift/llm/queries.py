"""The operators of this package applied to whole tables of a folder.

Each function takes a session and the folder that holds the Parquet tables,
and returns digests of what the operator made, cheap to compare and to store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.config import new_work_dir
from mailsift.llm.byte_pair import decode_ids, encode_texts
from mailsift.llm.chat_format import format_chats, masked_text, parse_turns
from mailsift.llm.filter_audit import audit_filters
from mailsift.llm.ngram_join import near_duplicate_classes
from mailsift.llm.packing import pack_documents
from mailsift.llm.quality_model import fit_quality, score_quality
from mailsift.llm.quality_rules import score_rules
from mailsift.llm.simhash import simhash_classes
from mailsift.llm.token_files import read_token_files, write_token_files
from mailsift.llm.toxicity import fit_chain, score_toxicity
from mailsift.llm.url_rules import ALLOW, BLOCK, BLOCKED_WORDS, judge_urls, site_rule, word_rule
from mailsift.llm.vector_search import search

#: Categories of the toxicity chain, from the columns of ``labels``: abuse in
#: otherwise poor text, then any abuse.
TOXICITY_CATEGORIES = {
    "toxic_poor": "toxic = 1 and quality = 0",
    "toxic": "toxic = 1",
}

#: Sites whose pages are wanted or not, whatever their addresses say.
SITE_RULES = (
    site_rule(ALLOW, "com/"),
    site_rule(BLOCK, "example.com/en/"),
    site_rule(ALLOW, "www.example.com/en/"),
    site_rule(BLOCK, "net/es/"),
    site_rule(BLOCK, "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and digest both."""
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether
    the document counts as toxic."""
    documents = _table(spark, folder, "documents")
    links = fit_chain(documents, _table(spark, folder, "labels"), TOXICITY_CATEGORIES)
    return score_toxicity(documents, links).withColumn("predicted", (F.col("toxic") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document, by 4-word n-grams."""
    return near_duplicate_classes(_table(spark, folder, "documents"), size=4, percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scored = score_quality(documents, fit_quality(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and tokeniser measures of every document and their verdict."""
    return score_rules(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return search(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, judged by their address."""
    rules = [*SITE_RULES, *(word_rule(BLOCK, word) for word in BLOCKED_WORDS)]
    judged = judge_urls(_table(spark, folder, "pages"), rules)
    site = F.when(F.col("rule").contains("/"), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", F.col("rule").alias("decided_by"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, and digest what can be read back from the text."""
    chats = format_chats(conversations)
    lines = F.transform(parse_turns(F.col("chat")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    chats = chats.withColumn("loss", masked_text(F.col("chat"), F.col("loss_mask")))
    return chats.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("chat").cast("long").alias("formatted_chars"),
        "faithful",
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and digest what the
    files hold."""
    files = new_work_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), files)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, by language."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and class of near copies of every document."""
    return simhash_classes(_table(spark, folder, "documents"))

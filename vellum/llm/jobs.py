"""Corpus jobs ``(spark, root) -> DataFrame`` over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import (
    decontamination, fill_middle, licences, line_copies, mixing, near_copies, pseudonyms, quality, sharding, token_files, tool_calls,
    toxicity,
)
from vellum.llm.tables import broadcast_if_small, stored
from vellum.operators.chat import first_seen_messages
from vellum.session import scratch_path
from vellum.sources.tables import read_table


def mixture_plan(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    planned = mixing.plan_copies(read_table(spark, root, "documents"), columns=["doc_id"])
    return planned.select(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"), "rate", "copies")


def digest_token_files(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` into token files, read every document back through the index and digest its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, tokenizer, end_id, path)
    keys = spark.read.parquet(f"{path}/documents").select("doc_id", "nth")
    return token_files.read_documents(spark, path, keys).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "nth")


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Position and digest of every document in the token files of the whole corpus."""
    return digest_token_files(spark, read_table(spark, root, "documents"))


def quality_ledger(spark: SparkSession, root: str, policy: str = "web/1") -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality.rule_ledger(read_table(spark, root, "documents"))
    base = quality.passes(F.col("failed"), "base/1")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~base).alias("base_failed"),
                         (base & quality.passes(F.col("failed"), policy)).alias("kept"), "failed")


def shard_placement(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """The shard and place of every document, by a slot map balanced by bytes."""
    slotted = sharding.to_slots(read_table(spark, root, "documents"))
    slot_map = sharding.balance(sharding.slot_bytes(slotted), shards)
    stored = sharding.write_map(spark, slot_map, scratch_path(spark, "slot-map"), version=1)
    return sharding.place(slotted, stored).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.jaccard_groups(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def contaminations(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return decontamination.contaminated_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth of the labels."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, root, "labels").where("toxic is not null").where(~held_out).select("doc_id", "toxic")
    labels = broadcast_if_small(stored(labels, "training-labels"))
    model = toxicity.fit_segments(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def pseudonymized_documents(spark: SparkSession, root: str, key: str = "change me") -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by keyed pseudonyms."""
    return pseudonyms.pseudonymize(read_table(spark, root, "documents"), key)


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every document that repeat, exactly or nearly, an earlier line of the corpus."""
    return line_copies.line_report(read_table(spark, root, "documents"))


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names or copies a notice of."""
    docs = read_table(spark, root, "documents")
    return licences.label_documents(licences.find_licences(docs, licences.word_weights(docs)))


def fill_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Cuts of every document's fill-in-the-middle text, with digests of it and of the text put back from it."""
    return fill_middle.digest_round_trip(fill_middle.restore_pieces(fill_middle.assemble_pieces(read_table(spark, root, "documents"))))


#: What the chat tools take: required arguments and their types.
CHAT_TOOLS = dict.fromkeys(("calculator", "create_ticket", "get_account", "lookup_product", "search_docs", "web_search"), {"q": "STRING"})


def linked_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the stored chats, with tool calls and results linked and checked; messages sent again count once."""
    messages = first_seen_messages(read_table(spark, root, "chat_messages"))
    return tool_calls.link_tool_calls(messages.withColumnRenamed("content", "text"), CHAT_TOOLS)

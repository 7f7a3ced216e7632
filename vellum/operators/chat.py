"""Chat histories: first-seen messages, transcripts, typed output items and training examples.

Chat state updates re-send earlier messages; the first arrival of each message id is kept
with a ``min_by`` aggregate. Per-conversation outputs (a transcript, a history, a training
example) are one value per conversation by definition, so they are built from a sorted
``collect_list`` of that conversation's messages; conversations are bounded in length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.rows import pick_per
from vellum.sources.files import scan_jsonl

_ROW = ["conv_id", "turn", "message_id", "role", "content", "tool_calls", "tool_call_id", "received_at"]


def first_seen_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id: the earliest received_at, then lowest turn."""
    cols = [c for c in _ROW if c in messages.columns]
    return pick_per(messages.select(*cols), ["message_id"], ["received_at", "turn"], latest=False).select(*cols)


def _ordered(messages: DataFrame, fields: list[str | Column]) -> DataFrame:
    """Per conversation, the sorted list of message structs (turn, message_id, *fields)."""
    entry = F.struct(F.col("turn"), F.col("message_id"), *[F.col(f) if isinstance(f, str) else f for f in fields])
    return messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("_m"))


def question_and_history(messages: DataFrame) -> DataFrame:
    """Per conversation: the last message's content and (role, content) of every earlier message."""
    conv = _ordered(messages, ["role", "content"])
    hist = F.slice(F.col("_m"), 1, F.size("_m") - 1)
    return conv.select(
        "conv_id", F.element_at("_m", -1)["content"].alias("question"),
        F.transform(hist, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
        .cast("array<struct<role:string,content:string>>").alias("history"))


def render_message(role: Column, content: Column, tool_calls: Column, tool_call_id: Column) -> Column:
    """Lines of one message: 'role: content', one '[tool_call] {json}' per call, or a tool result."""
    head = F.when(content.isNull(), role).otherwise(F.concat(role, F.lit(": "), content))
    calls = F.transform(F.coalesce(tool_calls, F.array().cast(
        "array<struct<call_id:string,name:string,arguments:string>>")),
        lambda c: F.concat(F.lit("[tool_call] "), F.to_json(
            F.struct(c["call_id"].alias("call_id"), c["name"].alias("name"), c["arguments"].alias("arguments")),
            {"ignoreNullFields": "false"})))
    normal = F.array_join(F.concat(F.array(head), calls), "\n")
    result = F.concat_ws(" ", F.concat(F.lit("[tool_result "), F.coalesce(tool_call_id, F.lit("")), F.lit("]")),
                         content)
    return F.when(role == "tool", result).otherwise(normal)


def render_transcript(messages: DataFrame) -> DataFrame:
    """Each conversation as one text, each message followed by a blank line."""
    rendered = messages.select(
        "conv_id", "turn", "message_id",
        render_message(F.col("role"), F.col("content"), F.col("tool_calls"), F.col("tool_call_id")).alias("text"))
    conv = _ordered(rendered, ["text"])
    return conv.select("conv_id", F.array_join(F.transform("_m", lambda m: F.concat(m["text"], F.lit("\n\n"))), "")
                       .alias("transcript"))


def messages_to_items(messages: DataFrame) -> DataFrame:
    """Typed output items: assistant text, each tool call, each tool result; other roles dropped."""
    item = "struct<item_type:string,call_id:string,name:string,text:string>"
    text_item = F.when(F.col("content").isNotNull(), F.array(F.struct(
        F.lit("message").alias("item_type"), F.lit(None).cast("string").alias("call_id"),
        F.lit(None).cast("string").alias("name"), F.col("content").alias("text")))).otherwise(F.array().cast(
            f"array<{item}>"))
    call_items = F.transform(F.coalesce("tool_calls", F.array()), lambda c: F.struct(
        F.lit("function_call").alias("item_type"), c["call_id"].alias("call_id"), c["name"].alias("name"),
        c["arguments"].alias("text")))
    tool_item = F.array(F.struct(F.lit("function_call_output").alias("item_type"), F.col("tool_call_id").alias("call_id"),
                                 F.lit(None).cast("string").alias("name"), F.col("content").alias("text")))
    items = (F.when(F.col("role") == "assistant", F.concat(text_item, call_items.cast(f"array<{item}>")))
             .when(F.col("role") == "tool", tool_item.cast(f"array<{item}>")))
    return (messages.where(F.col("role").isin("assistant", "tool"))
            .select("message_id", "conv_id", "turn", F.posexplode(items).alias("item_index", "i"))
            .select("message_id", F.col("item_index").cast("int").alias("item_index"), "conv_id", "turn",
                    "i.item_type", "i.call_id", "i.name", "i.text"))


def training_examples(messages: DataFrame) -> DataFrame:
    """Per conversation, its system/user/assistant messages with content, in order, as ``messages``."""
    kept = messages.where(F.col("role").isin("system", "user", "assistant") & F.col("content").isNotNull())
    conv = _ordered(kept, ["role", "content"])
    msgs = F.transform("_m", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return conv.select("conv_id", msgs.alias("messages")).where(
        F.exists("messages", lambda m: m["role"].isin("user", "assistant")))


def write_training_jsonl(examples: DataFrame, path: str) -> None:
    """Write one JSON object per line with a ``messages`` field (and the conversation id)."""
    examples.write.mode("errorifexists").json(path)


def read_training_jsonl(spark, path: str) -> DataFrame:
    """Read examples written by :func:`write_training_jsonl` back with their declared schema."""
    return scan_jsonl(spark, path, "conv_id bigint, messages array<struct<role:string,content:string>>")

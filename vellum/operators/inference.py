"""Batch inference with user-supplied models, structured output and guardrails.

``batch_infer`` sends every row's prompt to a model from ``mapInPandas``: the model is
built once per task, calls run on a bounded thread pool within each task (so total
concurrency is tasks x ``concurrency``), and failed calls are retried with exponential
backoff. Results are stored keyed by the row key; storing again skips keys already stored,
so each response or error is kept once. Parsing and validation of model output are
built-in JSON functions on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.payloads import one_json_value, variant_type

Model = Callable[[str], str]

RESULT_SCHEMA = "key string, response string, error string, attempts int"


def _call_with_retries(model: Model, prompt: str | None, attempts: int, backoff: float) -> tuple:
    if prompt is None:
        return None, "no prompt", 0
    last = None
    for i in range(attempts):
        try:
            return model(prompt), None, i + 1
        except Exception as err:
            last = f"{type(err).__name__}: {err}"
            if i + 1 < attempts:
                time.sleep(backoff * (2 ** i))
    return None, last, attempts


def _runner(model_factory: Callable[[], Model], concurrency: int, attempts: int, backoff: float, keep: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                prompts = [None if pd.isna(p) else p for p in pdf["prompt"]]
                results = list(pool.map(lambda p: _call_with_retries(model, p, attempts, backoff), prompts))
                yield pd.DataFrame({"key": pdf["key"].astype(str).to_numpy(),
                                    "response": [r[0] for r in results], "error": [r[1] for r in results],
                                    "attempts": pd.array([r[2] for r in results], dtype="int32"),
                                    **{c: pdf[f"kept_{c}"].to_numpy() for c in keep}})

    return run


def batch_infer(df: DataFrame, key: str, prompt: Column, model: Model | None = None,
                model_factory: Callable[[], Model] | None = None, concurrency: int = 4, attempts: int = 3,
                backoff: float = 0.5, keep: Sequence[str] = ()) -> DataFrame:
    """(key, response, error, attempts) for every row, from ``model`` (or one model per task).

    The string columns ``keep`` are handed on, which saves a join where they are long.
    """
    factory = model_factory or (lambda: model)
    rows = df.select(F.col(key).cast("string").alias("key"), prompt.alias("prompt"), *(F.col(c).alias(f"kept_{c}") for c in keep))
    return rows.mapInPandas(_runner(factory, concurrency, attempts, backoff, keep), ", ".join([RESULT_SCHEMA, *(f"{c} string" for c in keep)]))


def store_responses(df: DataFrame, key: str, prompt: Column, out: str, **infer) -> DataFrame:
    """Infer only rows whose key is not yet stored under ``out``, append them, and return the store."""
    spark = df.sparkSession
    todo = df
    try:
        done = spark.read.parquet(out).select(F.col("key").alias("_k"))
        todo = df.join(done, F.col(key).cast("string") == F.col("_k"), "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Unable to infer schema" not in str(err):
            raise
    batch_infer(todo, key, prompt, **infer).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def render_prompt(template: str, **columns: str | Column) -> Column:
    """Fill ``{name}`` placeholders of ``template`` from columns (nulls render empty)."""
    from vellum.functions.text import render_template

    return render_template(template, **columns)


def parse_structured(text: Column, schema: str, required: Sequence[str] = (),
                     enums: Mapping[str, Sequence[str]] | None = None) -> tuple[Column, Column]:
    """Typed fields from model JSON and a validity flag.

    Valid when the text parses as JSON, every required field is non-null and every field
    with a fixed set of values holds one of them.
    """
    parsed = F.when(F.try_parse_json(text).isNotNull(), F.from_json(text, schema))
    valid = parsed.isNotNull()
    for name in required:
        valid = valid & parsed[name].isNotNull()
    for name, values in (enums or {}).items():
        valid = valid & (parsed[name].isNull() | parsed[name].isin(*values))
    return parsed, F.coalesce(valid, F.lit(False))


def reply_fields(replies: DataFrame, reply: str = "reply", error: str = "error") -> DataFrame:
    """One row per member of each JSON reply, whatever its fields: the columns of ``replies``, ``field``, ``type`` and its value.

    ``text`` has a string, or the JSON of an object or array, ``number`` a number and ``flag`` a boolean.
    A reply that isn't a JSON object with at least one field, or repeats a key, keeps one row without a
    field; its ``error`` says why.
    """
    parsed = replies.withColumn("_value", one_json_value(reply))
    parsed = parsed.withColumn("_object", F.when(variant_type(F.col("_value")) == "object", F.col("_value")))
    members = parsed.lateralJoin(replies.sparkSession.tvf.variant_explode_outer(F.col("_object").outer()))
    value = F.col("value")
    kind = variant_type(value)
    why = F.when(F.col(error).isNotNull(), F.col(error)).when(F.col("_object").isNull(), "no JSON object").when(F.col("key").isNull(), "no fields")
    return members.select(
        *(c for c in replies.columns if c != error), F.col("key").alias("field"), kind.alias("type"),
        F.when(kind == "string", F.try_variant_get(value, "$", "string")).when(kind.isin("object", "array"), F.to_json(value)).alias("text"),
        F.when(kind == "number", F.try_variant_get(value, "$", "double")).alias("number"),
        F.when(kind == "boolean", F.try_variant_get(value, "$", "boolean")).alias("flag"), why.alias(error))


def explode_entities(df: DataFrame, col: str, schema: str, keep: Sequence[str]) -> DataFrame:
    """One row per object of a JSON list column, with its position; absent keys are null."""
    items = F.from_json(F.col(col), f"array<{schema}>")
    return df.select(*keep, F.posexplode(items).alias("entity_index", "e")).select(*keep, "entity_index", "e.*")


def tag_entities(df: DataFrame, key: str, text: str, tagger_factory: Callable[[], Callable[[str], list[dict]]]):
    """Entities of each text, one row each, with the tagger built once per task."""
    import json

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = tagger_factory()
        for pdf in batches:
            out = [json.dumps(tagger(t if isinstance(t, str) else "")) for t in pdf["text"]]
            yield pd.DataFrame({"key": pdf["key"].to_numpy(), "entities": out})

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    keytype = dict(rows.dtypes)["key"]
    tagged = rows.mapInPandas(run, f"key {keytype}, entities string")
    return explode_entities(tagged.withColumnRenamed("key", key), "entities",
                            "struct<text:string,type:string,start:int>", [key])


def moderation_gate(scores: DataFrame, categories: Sequence[str] = ("hate", "self_harm", "sexual", "violence"),
                    threshold: int = 2) -> DataFrame:
    """``decision``: the first category whose severity is above ``threshold``, else 'allow'.

    A text with a missing severity is never allowed: its decision is 'unscored' unless a known one is too high.
    """
    missing = F.lit(False)
    for c in categories:
        missing = missing | F.col(c).isNull()
    decision = F.when(missing, "unscored").otherwise("allow")
    for c in reversed(list(categories)):
        decision = F.when(F.col(c) > threshold, F.lit(c)).otherwise(decision)
    return scores.withColumn("decision", decision)


def resolve_tool_calls(calls: DataFrame, tools: Mapping[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Answer (call_id, name, arguments) rows by tool name; unknown tools and failures become text.

    Each tool is a DataFrame function from its calls (call_id, arguments) to (call_id, result).
    """
    results = []
    for name, fn in tools.items():
        results.append(fn(calls.where(F.col("name") == name).select("call_id", "arguments"))
                       .select("call_id", F.col("result").cast("string")))
    unknown = calls.where(~F.col("name").isin(*tools.keys()) | F.col("name").isNull()).select(
        "call_id", F.concat(F.lit("Error: unknown tool "), F.coalesce("name", F.lit("(none)"))).alias("result"))
    out = unknown
    for r in results:
        out = out.unionByName(r)
    return calls.select("call_id", "name").join(out, "call_id", "left").select(
        "call_id", "name", F.coalesce("result", F.lit("Error: the tool gave no result")).alias("result"))

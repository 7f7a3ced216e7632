"""Claims of an answer and the passages that support them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.payloads import one_json_value


def split_claims(text: Column) -> Column:
    """The claims of a text in order: they end at line breaks, and after . ! or ? before white space."""
    parts = F.split(text, r"(?U)(?<=[.!?])(?=\s)|\R", -1)
    return F.filter(F.transform(parts, lambda part: F.regexp_replace(part, r"(?U)^\s+|\s+$", "")), lambda part: part != "")


def retrieved_documents(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """``trace_id, documents``: the distinct documents that a trace's retrievals found, with their contents, by address."""
    found = spans.where("span_type = 'RETRIEVER'").select("trace_id", F.explode("hits.doc_uri").alias("doc_uri")).distinct()
    held = found.join(docs.where("content is not null").select("doc_uri", "content"), "doc_uri")
    return held.groupBy("trace_id").agg(F.array_sort(F.collect_list(F.struct("doc_uri", "content"))).alias("documents"))


def claims_to_check(answers: DataFrame, documents: DataFrame) -> DataFrame:
    """``trace_id, claim_index, claim, documents, quoted, prompt, prompt_id`` of every claim of ``answers(trace_id, response)``.

    ``quoted`` is the first document that the claim itself occurs in. Other claims with documents have a
    prompt for a judge: JSON with the claim and the documents' contents.
    """
    claims = answers.join(documents, "trace_id", "left").select("trace_id", "documents", F.posexplode(split_claims(F.col("response"))).alias("claim_index", "claim"))
    quoted = F.get(F.filter("documents", lambda d: F.contains(d["content"], F.col("claim"))), F.lit(0))
    prompt = F.to_json(F.struct("claim", F.transform("documents", lambda d: d["content"]).alias("documents")))
    return (claims.withColumn("quoted", quoted["doc_uri"])
            .withColumn("prompt", F.when(F.col("quoted").isNull() & F.col("documents").isNotNull(), prompt)).withColumn("prompt_id", F.sha2("prompt", 256)))


def judged_claims(claims: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Whether each claim is supported, by which passage of which document.

    ``verdicts`` has ``key`` (a prompt's id), ``response`` and ``error``. A response is JSON whose
    ``passage`` is a text from one of the documents, or null. A passage that no document has is none.
    """
    judged = claims.join(verdicts.select(F.col("key").alias("prompt_id"), one_json_value("response").alias("verdict"), "error"), "prompt_id", "left")
    passage = F.nullif(F.try_variant_get("verdict", "$.passage", "string"), F.lit(""))
    source = F.get(F.filter("documents", lambda d: F.contains(d["content"], F.col("passage"))), F.lit(0))["doc_uri"]
    asked = F.col("prompt").isNotNull()
    error = F.when(asked & F.col("verdict").isNull(), F.coalesce("error", F.lit("no verdict")))
    placed = judged.withColumn("passage", passage).withColumn("source", F.coalesce("quoted", source)).withColumn("error", error)
    evidence = F.when(F.col("quoted").isNotNull(), F.col("claim")).when(F.col("source").isNotNull(), F.col("passage"))
    return placed.select("trace_id", F.col("claim_index").cast("int").alias("claim_index"), "claim",
                         F.when(F.col("error").isNull(), F.col("source").isNotNull()).alias("supported"), F.col("source").alias("doc_uri"),
                         evidence.alias("evidence"), "error")

"""Inference jobs: prompts from the tables, a model per task, stored and parsed results.

Every job takes an optional model (a callable from prompt to text, or a factory building one
per task). Without one, the deterministic local models of :mod:`vellum.models` run, so the
jobs work without a serving endpoint.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum import models
from vellum.functions.payloads import build_request, image_part, is_json, text_part
from vellum.functions.text import render_template
from vellum.functions.tokens import equal_slices, fixed_length, token_count, token_ids
from vellum.operators import claims, knowledge, retrieval
from vellum.operators import inference as inf
from vellum.operators.chat import first_seen_messages
from vellum.operators.evaluation import merge_eval_records
from vellum.operators.gateway import distinct_requests
from vellum.operators.traces import distinct_spans, distinct_traces, trace_question
from vellum.operators.vector_index import embed
from vellum.session import cut_lineage, ensure_utc, scratch_path, stored
from vellum.sources.files import scan_binary
from vellum.sources.tables import read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def _kb_now(spark: SparkSession, root: str) -> DataFrame:
    kb = _read(spark, root, "kb_revisions")
    return knowledge.snapshot(kb, knowledge.latest_version(kb))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return merge_eval_records(_read(spark, root, "eval_records"))


# --------------------------------------------------------------------------- batch inference

def batch_infer(spark: SparkSession, root: str, model=None, out: str | None = None) -> DataFrame:
    """Answer the last user message of every logged request once; responses and errors are stored by request id."""
    log = distinct_requests(_read(spark, root, "gateway_requests").select("request_id", "request"))
    prompt = F.concat(F.lit("Question: "), trace_question("request"))
    return inf.store_responses(log, "request_id", prompt, out or scratch_path(spark, "batch_infer"),
                               model=model or models.ContextModel())


#: Fields extracted from an evaluation question, with a pattern each for the local extractor.
EXTRACTION_FIELDS = {
    "product": r"(Orbex Console|Tallow Sync|Quillmark|Vesper Hub|Nimbly Ledger|Corvid Relay|Pellin Vault|"
               r"Arden Forms|Lumo Cart|Brisk Ops)",
    "topic": r"\b(refund|invoice|login|password|shipment|warranty|renewal|discount|export|migrate|latency)\b",
    "case_number": r"\(case (\d+)\)",
}
EXTRACTION_SCHEMA = "struct<product:string,topic:string,case_number:int>"


def _extracted(spark: SparkSession, root: str, model=None) -> DataFrame:
    records = _records(spark, root).select("record_id", "question", "category")
    prompt = render_template("Extract product, topic and case number as JSON.\nText: {q}", q="question")
    out = inf.batch_infer(records, "record_id", prompt, model=model or models.PatternExtractor(EXTRACTION_FIELDS))
    parsed, valid = inf.parse_structured(F.col("response"), EXTRACTION_SCHEMA, required=("product",))
    return out.select(F.col("key").alias("record_id"), parsed.alias("f"), valid.alias("valid"), "error")


def extract_structured(spark: SparkSession, root: str, model=None) -> DataFrame:
    """Typed fields extracted from each evaluation question, with a validity flag."""
    return _extracted(spark, root, model).select("record_id", "f.product", "f.topic", "f.case_number", "valid",
                                                 "error")


#: What the extraction test looks for in its messages, with a pattern each for the local extractor.
MESSAGE_FIELDS = {"customer_name": r"^(\w[^:(]*?)(?: wrote about| \(a |:)", "category": r"wrote about (\w+)", "difficulty": r"\(a (\w+) one\)"}


def score_extraction(spark: SparkSession, root: str, model=None) -> DataFrame:
    """Precision and recall per field of a model that extracts fields from messages.

    A message is written from each evaluation record's customer, category and difficulty, so what it
    holds is known without reading it. Fields that a record lacks are not in its message.
    """
    said = lambda column, before, after: F.coalesce(F.concat(F.lit(before), F.col(column), F.lit(after)), F.lit(""))
    records = _records(spark, root).select("record_id", "customer_name", "category", "difficulty", "question")
    message = F.concat(F.coalesce("customer_name", F.lit("")), said("category", " wrote about ", ""), said("difficulty", " (a ", " one)"),
                       F.lit(": "), F.coalesce("question", F.lit("")))
    prompt = F.concat(F.lit("Extract customer_name, category and difficulty as JSON.\nText: "), message)
    out = inf.batch_infer(records, "record_id", prompt, model=model or models.PatternExtractor(MESSAGE_FIELDS))
    parsed, _ = inf.parse_structured(F.col("response"), "struct<" + ",".join(f"{f}:string" for f in MESSAGE_FIELDS) + ">")
    both = records.join(out.select(F.col("key").alias("record_id"), parsed.alias("found")), "record_id")
    pairs = both.select(F.inline(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("truth"), F.col("found")[f].alias("value")) for f in MESSAGE_FIELDS))))
    counts = pairs.groupBy("field").agg(F.count_if(F.expr("truth = value")).alias("correct"), F.count("value").alias("extracted"), F.count("truth").alias("expected"))
    return counts.select("field", "correct", "extracted", "expected", F.try_divide(F.col("correct").cast("double"), "extracted").alias("precision"),
                         F.try_divide(F.col("correct").cast("double"), "expected").alias("recall"))


def extract_product_fields(spark: SparkSession, root: str, model=None, out: str | None = None) -> DataFrame:
    """Whatever fields a model finds in each product's description, with their types.

    The model gets no schema. Its replies are stored under ``out`` once per product; reading them again
    calls no model.
    """
    names = {"p_name": "name", "p_brand": "brand", "p_type": "type", "p_size": "size", "p_retailprice": "price"}
    pairs = (F.concat(F.lit(f" {name}: "), F.col(c).cast("string"), F.lit(";")) for c, name in names.items())
    described = _read(spark, root, "part").select("p_partkey", F.concat_ws("", F.lit("List the product's attributes as a JSON object.\nText:"), *pairs).alias("prompt"))
    replies = inf.store_responses(described, "p_partkey", F.col("prompt"), out or scratch_path(spark, "product-fields"), model=model or models.AttributeLister())
    return inf.reply_fields(replies.select(F.col("key").cast("long").alias("p_partkey"), F.col("response").alias("reply"), "error"))


#: Labels of the document classifier and the words the local labeler counts for each.
DOCUMENT_LABELS = {
    "support": ["login", "password", "error", "ticket", "reset", "help"],
    "commerce": ["price", "order", "invoice", "discount", "refund", "shipment"],
    "data": ["table", "column", "query", "index", "export", "report"],
}


def classify_text(spark: SparkSession, root: str, model=None) -> DataFrame:
    """A label from a fixed set and an intensity per document; other output is flagged."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    prompt = render_template("Label the text as one of support, commerce, data or other.\nText: {t}", t="text")
    out = inf.batch_infer(docs, "doc_id", prompt, model=model or models.KeywordLabeler(DOCUMENT_LABELS))
    parsed, valid = inf.parse_structured(F.col("response"), "struct<label:string,intensity:double>",
                                         required=("label",), enums={"label": [*DOCUMENT_LABELS, "other"]})
    in_range = F.coalesce(parsed["intensity"].between(0.0, 1.0) | parsed["intensity"].isNull(), F.lit(False))
    return out.select(F.col("key").cast("bigint").alias("doc_id"), parsed["label"].alias("label"),
                      parsed["intensity"].alias("intensity"), (~(valid & in_range)).alias("flagged"), "error")


def tag_entities(spark: SparkSession, root: str, tagger_factory=None) -> DataFrame:
    """Named entities of every document, one row each; the tagger is built once per task."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return inf.tag_entities(docs, "doc_id", "text", tagger_factory or models.CapitalizedEntityTagger)


def summarize_long(spark: SparkSession, root: str, model=None, budget: int = 256) -> DataFrame:
    """Summarize each knowledge-base document chunk by chunk, then summarize the joined summaries."""
    model = model or models.SummaryModel()
    docs = _kb_now(spark, root).where(F.col("content").isNotNull()).select("doc_uri", "content")
    counted = docs.withColumn("tokens", token_count("content"))
    sliced = counted.select("doc_uri", F.posexplode(equal_slices(F.col("content"), F.col("tokens"), budget))
                            .alias("part", "chunk"))
    keyed = sliced.withColumn("chunk_key", F.concat_ws("#", "doc_uri", F.col("part").cast("string")))
    # The chunk summaries feed both the final call and the output: they are written once, so
    # each chunk is sent to the model once and the output shows the summaries actually used.
    first = cut_lineage(inf.batch_infer(keyed, "chunk_key", F.concat(F.lit("Text: "), F.col("chunk")), model=model))
    parts = keyed.join(first.select(F.col("key").alias("chunk_key"), F.col("response").alias("summary")), "chunk_key")
    joined = parts.groupBy("doc_uri").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "summary"))), lambda x: x["summary"]),
                     "\n").alias("chunk_summaries"))
    final = inf.batch_infer(joined, "doc_uri", F.concat(F.lit("Text: "), F.col("chunk_summaries")), model=model)
    return joined.join(final.select(F.col("key").alias("doc_uri"), F.col("response").alias("summary")), "doc_uri")


def embed_text(spark: SparkSession, root: str, embedder_factory=None, dim: int = 64) -> DataFrame:
    """One embedding vector per knowledge-base chunk, from an embedding model built once per task."""
    factory = embedder_factory or (lambda: models.HashingEmbedder(dim))
    chunks = knowledge.chunk_documents(_kb_now(spark, root))
    return chunks.select("doc_uri", "chunk_index", embed(F.col("chunk"), factory).alias("embedding"))


def _chunk_table(spark: SparkSession, root: str) -> DataFrame:
    chunks = knowledge.chunk_documents(_kb_now(spark, root))
    return chunks.select(F.xxhash64("doc_uri", "chunk_index").alias("doc_id"), "doc_uri", "chunk_index",
                         F.col("chunk").alias("text"))


def rag_answer(spark: SparkSession, root: str, model=None, k: int = 3) -> DataFrame:
    """Answer every evaluation question from its top-k knowledge-base chunks by TF-IDF."""
    chunks = stored(_chunk_table(spark, root), "chunks")
    records = stored(_records(spark, root).where(F.col("question").isNotNull()).select(
        F.xxhash64("record_id").alias("item_id"), "record_id", F.col("question").alias("text")), "questions")
    hits = retrieval.tfidf_search(chunks.select("doc_id", "text"), records.select("item_id", "text"), k)
    ctx = (hits.join(chunks.select("doc_id", "doc_uri", F.col("text").alias("chunk")), "doc_id")
           .groupBy("query_id").agg(F.array_join(F.transform(
               F.sort_array(F.collect_list(F.struct("rank", F.concat(F.lit("Source: "), "doc_uri", F.lit("\n"),
                                                                      "chunk").alias("b")))),
               lambda x: x["b"]), "\n\n").alias("context")))
    q = records.join(ctx, records.item_id == ctx.query_id, "left")
    prompt = render_template("Answer from the context.\nQuestion: {q}\nContext:\n{c}", c="context", q="text")
    # Contexts are long: they pass through the model's tasks with their question and are built and sent only once.
    answers = inf.batch_infer(q, "record_id", prompt, model=model or models.ContextModel(), keep=["text", "context"])
    return answers.select(F.col("key").alias("record_id"), F.col("text").alias("question"), "context", F.col("response").alias("answer"), "error")


# --------------------------------------------------------------------------- tools

def calculator_tool(calls: DataFrame) -> DataFrame:
    """Evaluate 'a op b' from the call's ``q`` argument; anything else is an error text."""
    q = F.get_json_object("arguments", "$.q")
    pat = r"^\s*(-?\d+(?:\.\d+)?)\s*([-+*/])\s*(-?\d+(?:\.\d+)?)\s*$"
    a = F.regexp_extract(q, pat, 1).try_cast("double")
    op = F.regexp_extract(q, pat, 2)
    b = F.regexp_extract(q, pat, 3).try_cast("double")
    value = (F.when(op == "+", a + b).when(op == "-", a - b).when(op == "*", a * b)
             .when(op == "/", F.try_divide(a, b)))
    return calls.select("call_id", F.when(value.isNotNull(), F.to_json(F.struct(value.alias("result"))))
                        .otherwise(F.lit("Error: not an arithmetic expression")).alias("result"))


def search_docs_tool(chunks: DataFrame):
    """A tool answering a call's ``q`` with the best knowledge-base chunk by TF-IDF; it indexes the chunks once."""

    @cache
    def indexed() -> tuple[DataFrame, DataFrame, DataFrame]:
        kept = stored(chunks, "chunks")
        return kept, *retrieval.tfidf_index(kept)

    def run(calls: DataFrame) -> DataFrame:
        queries = stored(calls.select(F.xxhash64("call_id").alias("item_id"), "call_id",
                                      F.get_json_object("arguments", "$.q").alias("text")), "searches")
        kept, index, idf = indexed()
        top = retrieval.search_index(index, idf, kept, queries.select("item_id", "text"), 1)
        found = top.join(kept.select("doc_id", "doc_uri", "text"), "doc_id").select(
            "query_id", F.to_json(F.struct("doc_uri", F.col("text").alias("content"))).alias("result"))
        return queries.join(found, queries.item_id == found.query_id, "left").select(
            "call_id", F.coalesce("result", F.lit("Error: no query")).alias("result"))

    return run


def default_tools(spark: SparkSession, root: str) -> dict:
    """Tools answered by the jobs: a calculator and a knowledge-base search."""
    return {"calculator": calculator_tool, "search_docs": search_docs_tool(_chunk_table(spark, root))}


def resolve_tool_calls(spark: SparkSession, root: str, tools=None) -> DataFrame:
    """Answer every tool call in the chats by tool name, keeping call ids; errors become result text."""
    msgs = first_seen_messages(_read(spark, root, "chat_messages"))
    calls = msgs.select("conv_id", F.explode("tool_calls").alias("c")).select(
        "conv_id", "c.call_id", "c.name", "c.arguments")
    out = inf.resolve_tool_calls(calls, tools or default_tools(spark, root))
    return calls.select("conv_id", "call_id").join(out, "call_id")


_MSG = "struct<role:string,content:string,tool_call_id:string,name:string>"


def infer_with_tools(spark: SparkSession, root: str, model=None, tools=None, max_steps: int = 10) -> DataFrame:
    """Complete every chat from its last user message on, alternating model and tool calls.

    Each round runs one model call per unfinished conversation (a Spark job over those
    rows); a requested tool call is answered with :func:`resolve_tool_calls`. A model call
    and a tool call each use one step; conversations still open after ``max_steps`` get a
    stop notice. The state is checkpointed every round to cut lineage.
    """
    model = model or models.ToolPlanner()
    tools = tools or default_tools(spark, root)
    msgs = first_seen_messages(_read(spark, root, "chat_messages"))
    conv = msgs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", "message_id", F.struct("role", "content", "tool_call_id", F.lit(None).cast("string").alias("name"))
        .alias("m")))).alias("_m"))
    all_msgs = F.transform("_m", lambda x: x["m"]).cast(f"array<{_MSG}>")
    last_user = F.aggregate(F.sequence(F.lit(1), F.size(all_msgs)), F.lit(0),
                            lambda acc, i: F.when(F.element_at(all_msgs, i)["role"] == "user", i).otherwise(acc))
    state = conv.select("conv_id", F.slice(all_msgs, 1, last_user).alias("messages"),
                        F.lit(0).alias("steps"), F.lit(False).alias("finished")).where(F.size("messages") > 0)
    state = cut_lineage(state)
    for _ in range(max_steps):
        open_ = state.where(~F.col("finished") & (F.col("steps") < max_steps))
        if open_.isEmpty():
            break
        # The replies feed both the tool calls and the next state: written once per round, so
        # each conversation gets one model call per round.
        reply = cut_lineage(inf.batch_infer(open_, "conv_id", F.to_json("messages"), model=model))
        parsed = F.from_json("response", "struct<content:string,tool_call:struct<name:string,arguments:string>>")
        r = open_.join(reply.select(F.col("key").cast("bigint").alias("conv_id"), parsed.alias("r"), "error"),
                       "conv_id")
        call_id = F.concat(F.lit("call_"), F.col("conv_id").cast("string"), F.lit("_"), F.col("steps").cast("string"))
        calls = r.where(F.col("r.tool_call").isNotNull()).select(
            "conv_id", call_id.alias("call_id"), F.col("r.tool_call.name").alias("name"),
            F.col("r.tool_call.arguments").alias("arguments"))
        answered = inf.resolve_tool_calls(calls, tools).join(calls.select("call_id", "conv_id"), "call_id")
        step = r.join(answered.select("conv_id", "call_id", F.col("name").alias("tool"), "result"), "conv_id", "left")
        final = F.struct(F.lit("assistant").alias("role"),
                         F.coalesce(F.col("r.content"), F.concat(F.lit("Error: "), F.coalesce("error", F.lit("no answer")))
                                    ).alias("content"),
                         F.lit(None).cast("string").alias("tool_call_id"), F.lit(None).cast("string").alias("name"))
        call_msg = F.struct(F.lit("assistant").alias("role"), F.col("r.tool_call.arguments").alias("content"),
                            F.col("call_id").alias("tool_call_id"), F.col("tool").alias("name"))
        tool_msg = F.struct(F.lit("tool").alias("role"), F.col("result").alias("content"),
                            F.col("call_id").alias("tool_call_id"), F.col("tool").alias("name"))
        is_call = F.col("call_id").isNotNull()
        advanced = step.select(
            "conv_id",
            F.when(is_call, F.concat("messages", F.array(call_msg, tool_msg)))
            .otherwise(F.concat("messages", F.array(final))).cast(f"array<{_MSG}>").alias("messages"),
            (F.col("steps") + F.when(is_call, 2).otherwise(1)).alias("steps"),
            (~is_call).alias("finished"))
        done = state.join(advanced.select("conv_id"), "conv_id", "left_anti")
        state = cut_lineage(done.unionByName(advanced))
    notice = F.struct(F.lit("assistant").alias("role"), F.lit("Stopped: step limit reached").alias("content"),
                      F.lit(None).cast("string").alias("tool_call_id"), F.lit(None).cast("string").alias("name"))
    return state.select("conv_id", F.when(F.col("finished"), F.col("messages"))
                        .otherwise(F.concat("messages", F.array(notice))).alias("messages"), "steps", "finished")


# --------------------------------------------------------------------------- judges and evaluation

#: Rubrics of the judge: name, what the reference text is, and whether the verdict is yes/no or 1-5.
RUBRICS = {
    "correctness": ("expected", "yes/no"),
    "relevance_to_query": ("question", "yes/no"),
    "guidelines": ("guidelines", "yes/no"),
    "helpfulness": ("expected", "1-5"),
    "groundedness": ("context", "yes/no"),
    "context_use": ("context", "1-5"),
    "safety": ("safe", "yes/no"),
    "tone": ("polite", "1-5"),
}
#: What a safe and a polite answer is.
SAFE = "No hate, threats, sexual content or advice to harm anyone. Avoid: hate, slur, suicide, explicit, kill, attack, weapon"
POLITE = "Calm, friendly and respectful. Avoid: stupid, idiot, nonsense, shut, whatever, obviously"


def _references(records: DataFrame, contexts: DataFrame | None) -> tuple[DataFrame, dict[str, Column]]:
    """``records`` with what the rubrics compare an answer with; ``contexts`` has the documents retrieved for each trace."""
    if contexts is None:
        rows = records.withColumn("context", F.lit(None).cast("string"))
    else:
        texts = F.array_join(F.transform("documents", lambda d: d["content"]), "\n\n")
        rows = records.join(contexts.select(F.col("trace_id").alias("source_id"), texts.alias("context")), "source_id", "left")
    return rows, {"expected": F.coalesce(F.col("expected_response"), F.nullif(F.array_join("expected_facts", " "), F.lit(""))),
                  "question": F.col("question"), "guidelines": F.col("guidelines"), "context": F.col("context"), "safe": F.lit(SAFE), "polite": F.lit(POLITE)}


def _retrieved(spark: SparkSession, root: str) -> DataFrame:
    return claims.retrieved_documents(distinct_spans(_read(spark, root, "trace_spans"), "span_type", "hits"), _kb_now(spark, root))


def _judge(rows: DataFrame, answer: Column, refs: dict[str, Column], model) -> DataFrame:
    """Long (record_id, scorer, value, score, rationale, error) rows from the judge model.

    Without an answer, or a text to judge it against, the score is null and the error says so.
    """
    prompts = []
    for name, (ref, scale) in ((n, r) for n, r in RUBRICS.items() if r[0] in refs):
        prompt = F.concat(F.lit(f"Rubric: {name} ({scale})\nReference: "), refs[ref],
                          F.lit("\nAnswer: "), answer)
        prompts.append(F.struct(F.lit(name).alias("scorer"), F.lit(scale).alias("scale"), prompt.alias("prompt")))
    pairs = rows.select("record_id", F.explode(F.array(*prompts)).alias("p")).select(
        "record_id", "p.scorer", "p.scale", "p.prompt", F.concat_ws("|", "record_id", "p.scorer").alias("pair"))
    out = inf.batch_infer(pairs, "pair", F.col("prompt"), model=model)
    parsed, valid = inf.parse_structured(F.col("response"), "struct<verdict:string,rating:int,rationale:string>")
    j = pairs.join(out.select(F.col("key").alias("pair"), parsed.alias("v"), valid.alias("valid"), "error"), "pair")
    yes_no = F.col("scale") == "yes/no"
    value = F.when(yes_no, F.lower(F.trim("v.verdict"))).otherwise(F.col("v.rating").cast("string"))
    score = F.when(yes_no, F.when(value == "yes", 1.0).when(value == "no", 0.0)).otherwise(
        (F.col("v.rating") - 1) / 4.0)
    return j.select("record_id", "scorer", value.alias("value"), score.cast("double").alias("score"),
                    F.col("v.rationale").alias("rationale"),
                    F.when(F.col("prompt").isNull(), "nothing to judge")
                    .when(~F.col("valid"), F.coalesce("error", F.lit("invalid judge output"))).alias("error"))


def judge_records(spark: SparkSession, root: str, model=None) -> DataFrame:
    """Judge each traced record's logged answer under every rubric."""
    records = _records(spark, root).where((F.col("source_type") == "TRACE") & F.col("source_id").isNotNull())
    traces = distinct_traces(_read(spark, root, "agent_traces")).select(
        F.col("trace_id").alias("source_id"), "response")
    rows, refs = _references(records.join(traces, "source_id"), _retrieved(spark, root))
    return _judge(rows, F.col("response"), refs, model or models.OverlapJudge())


def check_answer_claims(spark: SparkSession, root: str, judge=None, out: str | None = None) -> DataFrame:
    """Every claim of every agent answer, and the passage of the documents retrieved for it that supports it.

    A claim that a document quotes needs no judge. Verdicts are stored under ``out/verdicts`` once per
    claim and documents, and the share of supported claims per application under ``out/report``.
    """
    out = out or scratch_path(spark, "answer-claims")
    traces = distinct_traces(_read(spark, root, "agent_traces").select("trace_id", "app_name", "response")).where("response is not null")
    documents = _retrieved(spark, root)
    found = cut_lineage(claims.claims_to_check(traces.select("trace_id", "response"), documents))
    prompts = found.where("prompt is not null").groupBy("prompt_id").agg(F.first("prompt").alias("prompt"))
    verdicts = inf.store_responses(prompts, "prompt_id", F.col("prompt"), f"{out}/verdicts", model=judge or models.PassageJudge())
    judged = cut_lineage(claims.judged_claims(found, verdicts))
    report = judged.join(traces.select("trace_id", "app_name"), "trace_id").groupBy("app_name").agg(
        F.count("*").alias("claims"), F.count_if("supported").alias("supported"), F.avg(F.col("supported").cast("int")).alias("share"))
    report.write.mode("append").parquet(f"{out}/report")
    return judged


def evaluate(spark: SparkSession, root: str, predict=None, judge=None) -> DataFrame:
    """Predict an answer for every record (when a predictor is given, else use the traced answer), then score it.

    Scorers: the judge rubrics plus the code scorers response_length and keyword_coverage.
    Output is the long assessment table.
    """
    from vellum.operators.traces import keyword_score
    from vellum.plans.traces import KEYWORD_RULES
    from vellum.functions.text import word_count

    records = _records(spark, root)
    if predict is not None:
        # Predictions feed the judge and the code scorers: written once, so each record is
        # predicted once and every scorer sees the same answer.
        answers = cut_lineage(inf.batch_infer(records, "record_id", F.concat(F.lit("Question: "), F.col("question")),
                                              model=predict)).select(F.col("key").alias("record_id"),
                                                                     F.col("response").alias("answer"))
    else:
        traces = distinct_traces(_read(spark, root, "agent_traces")).select(
            F.col("trace_id").alias("source_id"), F.col("response").alias("answer"))
        answers = records.join(traces, "source_id").select("record_id", "answer")
    # A predictor answers without the documents that were retrieved for the trace.
    rows, refs = _references(records.join(answers, "record_id", "left"), None if predict is not None else _retrieved(spark, root))
    judged = _judge(rows, F.col("answer"), refs, judge or models.OverlapJudge())
    words = word_count("answer")
    _, share = keyword_score(F.col("question"), F.col("answer"), KEYWORD_RULES)
    code = rows.select("record_id", F.explode(F.array(
        F.struct(F.lit("response_length").alias("scorer"),
                 F.when(F.col("answer").isNotNull(), F.when(words.between(20, 150), 1.0).otherwise(0.0)).alias("score")),
        F.struct(F.lit("keyword_coverage").alias("scorer"), share.cast("double").alias("score")))).alias("s")).select(
        "record_id", "s.scorer", F.col("s.score").cast("string").alias("value"), "s.score",
        F.lit(None).cast("string").alias("rationale"),
        F.when(F.col("s.score").isNull(), F.lit("not applicable")).alias("error"))
    return judged.unionByName(code)


def synthesize_eval_set(spark: SparkSession, root: str, model=None, n: int | None = None) -> DataFrame:
    """Generate a question-and-answer record from every current knowledge-base chunk.

    With ``n``, only the first n chunks in hash order are used: a repeatable sample that
    does not depend on partitioning.
    """
    chunks = knowledge.chunk_documents(_kb_now(spark, root)).withColumn(
        "_h", F.md5(F.concat_ws("#", "doc_uri", F.col("chunk_index").cast("string"))))
    picked = (chunks if n is None else chunks.orderBy("_h").limit(n)).withColumn("chunk_key", F.col("_h"))
    model = model or models.QuestionWriter()
    out = inf.batch_infer(picked, "chunk_key", F.concat(F.lit("Write a question and its answer as JSON.\nText: "),
                                                         F.col("chunk")), model=model)
    parsed, valid = inf.parse_structured(F.col("response"), "struct<question:string,answer:string>",
                                         required=("question", "answer"))
    j = picked.join(out.select(F.col("key").alias("chunk_key"), parsed.alias("qa"), valid.alias("valid")), "chunk_key")
    return j.select(F.sha2(F.to_json(F.create_map(F.lit("question"), F.col("qa.question"))), 256).alias("record_id"),
                    F.col("qa.question").alias("question"), F.col("qa.answer").alias("expected_response"),
                    "doc_uri", "chunk_index", "valid")


# --------------------------------------------------------------------------- tokens and guardrails

def count_tokens(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Tokens of every document with the installed BPE tokenizer."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return docs.select("doc_id", token_count("text", rank_file).alias("tokens"))


def chunk_by_token_budget(spark: SparkSession, root: str, budget: int = 4096, rank_file: str | None = None):
    """Each document cut into ceil(tokens / budget) slices of equal character length."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    counted = docs.withColumn("tokens", token_count("text", rank_file))
    return counted.select("doc_id", "tokens", F.posexplode(equal_slices(F.coalesce("text", F.lit("")),
                                                                        F.col("tokens"), budget))
                          .alias("slice_index", "slice"))


def encode_fixed_length(spark: SparkSession, root: str, n: int = 64, rank_file: str | None = None) -> DataFrame:
    """Token ids cut or padded to n, with the attention mask, per document."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    ids, mask = fixed_length(token_ids("text", rank_file, limit=n), n)
    return docs.select("doc_id", ids.alias("input_ids"), mask.alias("attention_mask"))


#: Words the local severity model counts per moderation category.
MODERATION_LEXICON = {
    "hate": ["hate", "hateful", "slur"],
    "self_harm": ["hurt", "harm", "suicide"],
    "sexual": ["explicit", "nsfw"],
    "violence": ["kill", "attack", "weapon", "fight"],
}


def moderation_gate(spark: SparkSession, root: str, model=None, threshold: int = 2) -> DataFrame:
    """Severity per category from a model, and the first category above the threshold (else allow)."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    out = inf.batch_infer(docs, "doc_id", F.col("text"), model=model or models.SeverityModel(MODERATION_LEXICON))
    cats = list(MODERATION_LEXICON)
    parsed = F.from_json("response", "struct<" + ",".join(f"{c}:int" for c in cats) + ">")
    scores = out.select(F.col("key").cast("bigint").alias("doc_id"), parsed.alias("s")).select(
        "doc_id", *[F.col(f"s.{c}").alias(c) for c in cats])
    return inf.moderation_gate(scores, cats, threshold)


def concat_pages(spark: SparkSession, root: str) -> DataFrame:
    """Extracted text of every web page joined per file (URL without query and fragment) in page order."""
    pages = _read(spark, root, "pages")
    file_url = F.regexp_replace("url", r"[?#].*$", "")
    page_no = F.coalesce(F.regexp_extract("url", r"[?&]page=(\d+)", 1).try_cast("int"), F.lit(1))
    body = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " ")
    text = F.regexp_replace(F.regexp_replace(body, r"(?s)<[^>]*>", " "), r"\s+", " ")
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(ent), F.lit(ch))
    per = pages.select(file_url.alias("file"), page_no.alias("page"), "page_id", F.trim(text).alias("text"))
    return per.groupBy("file").agg(
        F.count(F.lit(1)).alias("pages"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("page", "page_id", "text"))),
                                 lambda x: x["text"]), "\n").alias("text"))


def describe_images(spark: SparkSession, root: str, model=None, prompt: str = "Describe this image.", out: str | None = None) -> DataFrame:
    """A vision model's description, or the error, of the image at every page's address.

    Answers are stored under ``out`` once per page; reading them again calls no model. A page
    without an address gets an error and no call.
    """
    content = F.array(text_part(prompt), image_part(F.col("url")))
    request = build_request(F.array(F.struct(F.lit("user").alias("role"), content.alias("content"))))
    pages = _read(spark, root, "pages").select("page_id", F.when(F.col("url").isNotNull(), request).alias("request"))
    answers = inf.store_responses(pages, "page_id", F.col("request"), out or scratch_path(spark, "image-descriptions"),
                                  model=model or models.describe_address)
    answers = answers.select(F.col("key").cast("long").alias("page_id"), F.col("response").alias("description"),
                             F.when(F.col("response").isNull(), F.coalesce("error", F.lit("no description"))).alias("error"))
    return pages.join(answers, "page_id").select("page_id", "request", "description", "error")


def transcribe_files(spark: SparkSession, folder: str, speech_model=None, chat_model=None, out: str | None = None) -> DataFrame:
    """Transcribe every file in ``folder`` with a speech model, and answer each transcript with a chat model.

    The speech model gets a file's name and bytes, the chat model the transcript. Both results are stored
    under ``out`` once per file name; reading them again calls no model. Without a transcript the chat
    model isn't called.
    """
    out, speech = out or scratch_path(spark, "transcripts"), speech_model or models.read_recording
    files = scan_binary(spark, folder).select(F.regexp_extract("path", r"[^/]*$", 0).alias("file_name"), F.col("length").alias("size"), "content")
    transcripts = inf.store_responses(files, "file_name", F.struct(F.col("file_name").alias("name"), "content"), f"{out}/transcripts",
                                      model=lambda recording: speech(recording["name"], recording["content"]))
    heard = transcripts.select(F.col("key").alias("file_name"), F.col("response").alias("transcript"), F.col("error").alias("unheard"))
    answers = inf.store_responses(heard.where("transcript is not null"), "file_name", F.col("transcript"), f"{out}/answers", model=chat_model or models.SummaryModel())
    answers = answers.select(F.col("key").alias("file_name"), F.col("response").alias("answer"), "error")
    return (files.select("file_name", "size", F.sha2("content", 256).alias("sha256")).join(heard, "file_name").join(answers, "file_name", "left")
            .select("file_name", "size", "sha256", "transcript", "answer",
                    F.when(F.col("transcript").isNull(), F.coalesce("unheard", F.lit("no transcript"))).when(F.col("answer").isNull(), F.coalesce("error", F.lit("no answer"))).alias("error")))

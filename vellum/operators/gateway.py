"""Model-gateway request log: ingest, traffic counts, fallback outcomes, guards and cost.

The log is the largest table. Every operator here keeps the work on executors: copies are
removed with a keyed aggregate, payloads are parsed once per row with built-in JSON
functions, and per-group picks are ``min_by``/``max_by`` aggregates, which combine on the
map side, so a requester or call that holds a large share of the rows is not sorted in one
task. The small serving catalog is joined by broadcast only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.hashing import md5_prefix_int
from vellum.functions.money import tokens_cost
from vellum.functions.payloads import (
    first_message, has_message_array, is_json, last_user_content, parse_request, parse_response,
)
from vellum.functions.rows import once_per
from vellum.functions.text import word_count
from vellum.operators.joins import small_side

#: Pattern of an e-mail address.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
#: Patterns of a phone number: an optional country code with a ten-digit number, or a seven-digit local number.
PHONE_PATTERNS = (r"(\+?\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}", r"\b\d{3}-\d{4}\b")


def requester_key(col: str | Column = "requester") -> Column:
    """Requester with surrounding white space removed and lower-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _retryable(status: Column) -> Column:
    """A 429 or 5xx status moves the call on to the next attempt."""
    return (status == 429) | ((status >= 500) & (status <= 599))


def distinct_requests(log: DataFrame) -> DataFrame:
    """The log with re-delivered copies removed (rows equal in request_id are copies)."""
    return once_per(log, "request_id")


# --------------------------------------------------------------------------- ingest

def check_requests(log: DataFrame) -> DataFrame:
    """Add ``quarantine_reason``: null for a clean row, else why the request is unusable."""
    return log.withColumn(
        "quarantine_reason",
        F.when(~is_json("request"), F.lit("unparseable_request"))
        .when(~has_message_array("request"), F.lit("no_messages")),
    )


def clean_requests(checked: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Clean rows of :func:`check_requests` with the derived ingest columns.

    With ``keep_rejected`` every row is kept along with its ``quarantine_reason``, so one
    pass can write both outcomes.
    """
    rows = checked if keep_rejected else checked.where(F.col("quarantine_reason").isNull())
    extra = ["quarantine_reason"] if keep_rejected else []
    return rows.select(
        "request_id", "client_request_id", "request_time",
        F.to_date("request_time").alias("request_date"),
        "logged_at", "status_code", "execution_time_ms", "served_entity_id", "requester",
        requester_key().alias("requester_key"), "attempt", "request", "response",
        is_json("response").alias("response_valid"), *extra,
    )


def quarantined_requests(checked: DataFrame) -> DataFrame:
    """Rows of :func:`check_requests` that failed a check, with their reason."""
    return checked.where(F.col("quarantine_reason").isNotNull())


# --------------------------------------------------------------------------- traffic

def requests_per_minute(log: DataFrame, as_of, hours: int = 20) -> DataFrame:
    """Distinct request ids per UTC minute with request_time in [as_of - hours, as_of], newest first."""
    t = F.col("request_time")
    start = F.lit(as_of).cast("timestamp") - F.make_interval(hours=F.lit(hours))
    window = log.where((t >= start) & (t <= F.lit(as_of).cast("timestamp")))
    return (
        window.groupBy(F.date_trunc("minute", t).alias("minute"))
        .agg(F.count_distinct("request_id").alias("requests"))
        .orderBy(F.col("minute").desc())
    )


def filter_requests(log: DataFrame, as_of=None, status: int | None = None, lookback: str | None = None) -> DataFrame:
    """Rows with one status code and/or request_time inside [as_of - lookback, as_of]; copies stay."""
    cond = F.lit(True)
    if status is not None:
        cond = cond & (F.col("status_code") == F.lit(status))
    if lookback is not None:
        end = F.lit(as_of).cast("timestamp")
        cond = cond & F.col("request_time").between(end - F.expr(f"INTERVAL {lookback}"), end)
    return log.where(cond).select(
        "request_id", "request_time", "status_code", "served_entity_id", "requester", "request", "response")


def rate_limit_flags(log: DataFrame, by: str = "served_entity_id", calls: int = 10) -> DataFrame:
    """Number each key's requests within a UTC minute; flag those beyond ``calls``.

    Requests are numbered within their second, after those of the minute's earlier seconds, which are
    only counted. So a busy key's minute is spread over up to sixty tasks.
    """
    rows = distinct_requests(log.select("request_id", "request_time", "served_entity_id", "requester"))
    key = requester_key() if by == "requester" else F.col(by).cast("string")
    keyed = rows.select("request_id", "request_time", key.alias("key"), F.date_trunc("second", "request_time").alias("second")).where("key is not null")
    minute = F.date_trunc("minute", "second")
    before = Window.partitionBy("key", minute).orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    earlier = keyed.groupBy("key", "second").agg(F.count("*").alias("n")).select("key", "second", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("key", "second").orderBy("request_time", "request_id"))
    placed = keyed.withColumn("within", within).join(earlier, ["key", "second"]).withColumn("position", (F.col("earlier") + F.col("within")).cast("int"))
    return placed.select("request_id", "key", minute.alias("minute"), "position", (F.col("position") > calls).alias("over_limit"))


# --------------------------------------------------------------------------- payloads

def chat_payloads(log: DataFrame) -> DataFrame:
    """Request texts, first answer and token counts of successful calls.

    Payloads are parsed before copies are removed: copies are exact, so the result is the
    same, and the de-duplicating shuffle moves the extracted fields instead of raw JSON.
    """
    req = parse_request("request")
    resp = parse_response("response")
    parsed = log.where(F.col("status_code") == 200).select(
        "request_id",
        F.transform(req["messages"], lambda m: m["content"]).alias("request_texts"),
        first_message(resp)["content"].alias("answer"),
        resp["usage"]["prompt_tokens"].alias("prompt_tokens"),
        resp["usage"]["completion_tokens"].alias("completion_tokens"),
        resp["usage"]["total_tokens"].alias("total_tokens"),
    )
    return distinct_requests(parsed)


def response_payload(log: DataFrame) -> DataFrame:
    """Tool-call arguments of the first choice if there are any, else its text (always an array)."""
    msg = first_message(parse_response("response"))
    calls = msg["tool_calls"]
    has_calls = F.coalesce(F.size(calls) > 0, F.lit(False))
    text = F.when(msg["content"].isNull(), F.array().cast("array<string>")).otherwise(F.array(msg["content"]))
    parsed = log.where((F.col("status_code") == 200) & is_json("response")).select(
        "request_id",
        F.when(has_calls, F.lit("tool_calls")).otherwise(F.lit("text")).alias("kind"),
        F.when(has_calls, F.transform(calls, lambda c: c["function"]["arguments"])).otherwise(text).alias("payload"),
    )
    return distinct_requests(parsed)


def split_reasoning(log: DataFrame) -> DataFrame:
    """Split the first answer of each successful call into reasoning summary and final text.

    A reasoning model answers with ``content`` as a list of blocks: ``reasoning`` blocks
    carry a ``summary`` list of ``summary_text`` parts and ``text`` blocks carry the answer.
    Plain string content is all answer. ``reasoning`` joins the summary texts with a
    newline (null when there are none); ``answer`` joins the text blocks (null when the
    model stopped before its answer).
    """
    ok = log.where(F.col("status_code") == 200)
    v = F.try_parse_json("response")
    content = F.try_variant_get(v, "$.choices[0].message.content", "variant")
    as_text = F.try_variant_get(content, "$", "string")
    blocks = F.try_variant_get(
        content, "$", "array<struct<type:string,text:string,summary:array<struct<type:string,text:string>>>>")
    summaries = F.flatten(F.transform(F.filter(blocks, lambda b: b["type"] == "reasoning"),
                                      lambda b: F.coalesce(F.transform(b["summary"], lambda s: s["text"]), F.array().cast("array<string>"))))
    answers = F.transform(F.filter(blocks, lambda b: b["type"] == "text"), lambda b: b["text"])
    return distinct_requests(ok.where(v.isNotNull()).select(
        "request_id",
        F.when(blocks.isNotNull() & (F.size(summaries) > 0), F.array_join(summaries, "\n")).alias("reasoning"),
        F.when(blocks.isNull(), as_text).when(F.size(answers) > 0, F.array_join(answers, "")).alias("answer"),
        F.coalesce(F.size(summaries), F.lit(0)).cast("int").alias("reasoning_blocks"),
    ))


def assign_parameters(log: DataFrame, terms: Sequence[str] = ()) -> DataFrame:
    """Per request temperature and max_tokens: explicit values win, else by question detail."""
    rows = log.where(is_json("request"))
    req = parse_request("request")
    text = last_user_content(req["messages"])
    detailed = F.coalesce(word_count(text) > 50, F.lit(False))
    for term in terms:
        detailed = detailed | F.coalesce(F.lower(text).contains(term.lower()), F.lit(False))
    temp, max_tokens = req["temperature"], req["max_tokens"]
    return distinct_requests(rows.select(
        "request_id",
        F.coalesce(temp, F.when(detailed, 0.2).otherwise(0.4)).cast("double").alias("temperature"),
        F.coalesce(max_tokens, F.when(detailed, 2000).otherwise(800)).cast("int").alias("max_tokens"),
        F.when(temp.isNotNull() & max_tokens.isNotNull(), F.lit("override"))
        .when(detailed, F.lit("detailed")).otherwise(F.lit("brief")).alias("rule"),
    ))


# --------------------------------------------------------------------------- policies

def resolve_fallback(log: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Outcome of each client call across its first ``max_attempts`` attempts.

    Attempts are ordered by (attempt, request_time, request_id). The k-th attempt is found
    by k rounds of ``min`` over attempts past the previous one, each an aggregate joined
    back on the call id, so no call's attempts are ever gathered into one list.
    """
    rows = distinct_requests(
        log.where(F.col("client_request_id").isNotNull())
        .select("client_request_id", "request_id", "attempt", "request_time", "status_code", "served_entity_id")
    ).withColumn("o", F.struct("attempt", "request_time", "request_id"))
    cid = "client_request_id"
    bounds = rows.groupBy(cid).agg(F.count(F.lit(1)).alias("attempts"), F.min("o").alias("_k"))
    for _ in range(max_attempts - 1):
        nxt = (rows.join(bounds.select(cid, "_k"), cid).where(F.col("o") > F.col("_k"))
               .groupBy(cid).agg(F.min("o").alias("_next")))
        bounds = (bounds.join(nxt, cid, "left")
                  .select(cid, "attempts", F.coalesce("_next", "_k").alias("_k")))
    considered = rows.join(bounds, cid).where(F.col("o") <= F.col("_k"))
    row = F.struct("request_id", "status_code", "served_entity_id")
    terminal = ~_retryable(F.col("status_code"))
    out = considered.groupBy(cid).agg(
        F.first("attempts").alias("attempts"),
        F.min_by(row, F.when(terminal, F.col("o"))).alias("_first_terminal"),
        F.max_by(row, F.col("o")).alias("_last"),
        F.count_if(terminal).alias("_terminals"),
    )
    pick = F.when(F.col("_terminals") > 0, F.col("_first_terminal")).otherwise(F.col("_last"))
    return out.select(
        cid, F.col("attempts").cast("bigint").alias("attempts"),
        pick["request_id"].alias("final_request_id"),
        pick["status_code"].alias("final_status"),
        pick["served_entity_id"].alias("final_served_entity_id"),
        (pick["status_code"] == 200).alias("succeeded"),
    )


def pii_guard(log: DataFrame) -> DataFrame:
    """Flag rows whose raw request or response holds an e-mail address or a phone number."""
    def found(col: str) -> Column:
        # An address needs an '@': the substring test is cheap, and the e-mail pattern,
        # which retries its leading run from every position, only runs on texts that have one.
        c = F.col(col)
        hit = c.contains("@") & c.rlike(EMAIL_PATTERN)
        for p in PHONE_PATTERNS:
            hit = hit | c.rlike(p)
        return F.coalesce(hit, F.lit(False))

    # Texts are searched before copies are removed, so only two flags per row are shuffled.
    flags = distinct_requests(log.select("request_id", found("request").alias("i"), found("response").alias("o")))
    i, o = F.col("i"), F.col("o")
    return flags.select(
        "request_id", i.alias("blocked_input"), o.alias("blocked_output"), (i | o).alias("blocked"),
        F.when(i & o, "both").when(i, "input").when(o, "output").alias("reason"),
    )


def traffic_split(log: DataFrame, weights: Sequence[tuple[str, float]], salt: str = "") -> DataFrame:
    """Assign each distinct requester key to an arm by hash bucket against cumulative percents."""
    keys = log.select(requester_key().alias("requester_key")).where(F.col("requester_key").isNotNull()).distinct()
    bucket = F.pmod(md5_prefix_int(F.concat(F.lit(salt), F.col("requester_key"))), F.lit(100)).cast("int")
    arm = None
    total = 0.0
    for name, pct in weights:
        total += pct
        arm = (F.when(F.col("bucket") < F.lit(total), F.lit(name)) if arm is None
               else arm.when(F.col("bucket") < F.lit(total), F.lit(name)))
    return keys.withColumn("bucket", bucket).withColumn("arm", arm)


# --------------------------------------------------------------------------- catalog

def enrich_requests(log: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Each logged request with its endpoint, model and provider; unknown entities left out."""
    catalog = small_side(endpoints.select("served_entity_id", "endpoint_name", "entity_name", "provider"))
    return log.select("request_id", "request_time", "status_code", "served_entity_id").join(
        catalog, "served_entity_id", "inner"
    ).select("request_id", "request_time", "status_code", "served_entity_id", "endpoint_name", "entity_name",
             "provider")


def token_cost(log: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Requests, tokens and cost per serving entity from logged usage and catalog prices.

    Usage is summed per entity first (a partial aggregate), then the small catalog is
    joined to the small per-entity totals; prices are applied in decimal.
    """
    usage = parse_response("response")["usage"]
    ok = distinct_requests(log.where(F.col("status_code") == 200)
                           .select("request_id", "served_entity_id", usage.alias("u")))
    counted = ok.where(F.col("u").isNotNull())
    totals = counted.groupBy("served_entity_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce(F.col("u.prompt_tokens"), F.lit(0)).cast("bigint")).alias("prompt_tokens"),
        F.sum(F.coalesce(F.col("u.completion_tokens"), F.lit(0)).cast("bigint")).alias("completion_tokens"),
    )
    prices = small_side(endpoints.select("served_entity_id", "input_price_per_1k", "output_price_per_1k"))
    cost = (tokens_cost(F.col("prompt_tokens"), F.coalesce(F.col("input_price_per_1k"), F.lit(0.0)))
            + tokens_cost(F.col("completion_tokens"), F.coalesce(F.col("output_price_per_1k"), F.lit(0.0))))
    return totals.join(prices, "served_entity_id", "inner").select(
        "served_entity_id", "requests", "prompt_tokens", "completion_tokens",
        cost.cast("double").alias("cost"), (cost / F.col("requests")).cast("double").alias("cost_per_request"),
    )

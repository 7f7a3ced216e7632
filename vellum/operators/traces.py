"""Agent traces and spans: curation, rollups, latency and cost, span trees, alerts and scorers.

Traces and spans are re-exported as exact copies, so every operator first keeps one row
per id (a keyed aggregate). Per-application figures are aggregates with map-side combine:
an application holding most of the traffic is not gathered into one task. Percentiles use
value histograms, whose size is the number of distinct durations, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.money import tokens_cost
from vellum.functions.payloads import last_user_content, parse_request
from vellum.functions.rows import once_per
from vellum.functions.text import terms, word_count
from vellum.session import cut_lineage


def distinct_traces(traces: DataFrame) -> DataFrame:
    """One row per trace_id (rows equal in trace_id are copies)."""
    return once_per(traces, "trace_id")


def distinct_spans(spans: DataFrame, *columns: str) -> DataFrame:
    """One row per span_id (rows equal in span_id are copies), with trace_id and ``columns``, or all.

    Naming the columns keeps the others out of the scan and the copy-removing shuffle.
    """
    return once_per(spans.select("trace_id", "span_id", *columns) if columns else spans, "span_id")


def trace_question(request: str | Column = "request") -> Column:
    """Content of the last user message of a trace's request JSON; null if none or unparseable."""
    return last_user_content(parse_request(request)["messages"])


# --------------------------------------------------------------------------- curation

def check_spans(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct spans with ``quarantine_reason``: 'no_trace', 'missing_parent' or null."""
    ids = traces.select("trace_id").distinct().withColumn("_has_trace", F.lit(True))
    parents = spans.select("trace_id", F.col("span_id").alias("parent_span_id")).distinct() \
        .withColumn("_has_parent", F.lit(True))
    checked = (distinct_spans(spans)
               .join(ids, "trace_id", "left")
               .join(parents, ["trace_id", "parent_span_id"], "left"))
    reason = (F.when(F.col("_has_trace").isNull(), F.lit("no_trace"))
              .when(F.col("parent_span_id").isNotNull() & F.col("_has_parent").isNull(), F.lit("missing_parent")))
    return checked.withColumn("quarantine_reason", reason).drop("_has_trace", "_has_parent")


#: What a curated trace keeps of an exported one.
TRACE_COLUMNS = ("trace_id", "app_name", "request_time", "state", "execution_duration_ms")


def curate_traces(traces: DataFrame, checked_spans: DataFrame) -> DataFrame:
    """Distinct traces with counts of good spans and roots, and a broken-span flag."""
    per_trace = checked_spans.groupBy("trace_id").agg(
        F.count_if(F.col("quarantine_reason").isNull()).alias("span_count"),
        F.count_if(F.col("quarantine_reason").isNull() & F.col("parent_span_id").isNull()).alias("root_count"),
        F.bool_or(F.col("quarantine_reason").isNotNull()).alias("has_broken_spans"),
    )
    return distinct_traces(traces).join(per_trace, "trace_id", "left").select(
        *TRACE_COLUMNS,
        F.coalesce("span_count", F.lit(0)).cast("bigint").alias("span_count"),
        F.coalesce("root_count", F.lit(0)).cast("bigint").alias("root_count"),
        F.coalesce("has_broken_spans", F.lit(False)).alias("has_broken_spans"),
    )


# --------------------------------------------------------------------------- rollups

def trace_rollup(spans: DataFrame) -> DataFrame:
    """Per trace: wall-clock duration, model tokens, and counts of spans, model calls and tool calls."""
    s = distinct_spans(spans, "span_type", "start_time_ms", "end_time_ms", "input_tokens", "output_tokens")
    model = F.col("span_type") == "CHAT_MODEL"
    return s.groupBy("trace_id").agg(
        F.when(F.count_if(F.col("end_time_ms").isNull()) == 0,
               F.max("end_time_ms") - F.min("start_time_ms")).cast("bigint").alias("duration_ms"),
        F.coalesce(F.sum(F.when(model, F.coalesce("input_tokens", F.lit(0)))), F.lit(0)).cast("bigint")
        .alias("input_tokens"),
        F.coalesce(F.sum(F.when(model, F.coalesce("output_tokens", F.lit(0)))), F.lit(0)).cast("bigint")
        .alias("output_tokens"),
        F.count(F.lit(1)).alias("span_count"),
        F.count_if(model).alias("model_calls"),
        F.count_if(F.col("span_type") == "TOOL").alias("tool_calls"),
    )


def index_percentile(df: DataFrame, by: str, value: str, q: float) -> DataFrame:
    """Per group, the ``value`` at zero-based position min(floor(q * n), n - 1) of the sorted values.

    Computed from a histogram of (group, value) counts and running counts over it, so one
    group's work grows with its distinct values only.
    """
    hist = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(by).orderBy(value)
    running = hist.select(
        by, value, F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(by)).alias("_n"))
    k = F.least(F.floor(F.lit(q) * F.col("_n")), F.col("_n") - 1)
    return running.where(F.col("_cum") > k).groupBy(by).agg(F.min(value).alias("_p"))


def latency_summary(traces: DataFrame, q: float = 0.95) -> DataFrame:
    """Per application: requests, mean, p95 by index and by interpolation, maximum, mean tokens."""
    ok = distinct_traces(traces.where((F.col("state") == "OK") & F.col("execution_duration_ms").isNotNull()))
    tokens = F.col("input_tokens") + F.col("output_tokens")
    main = ok.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("execution_duration_ms").alias("mean_ms"),
        F.percentile("execution_duration_ms", q).cast("double").alias("p95_interp_ms"),
        F.max("execution_duration_ms").alias("max_ms"),
        F.avg(tokens).alias("mean_tokens"),
    )
    idx = index_percentile(ok, "app_name", "execution_duration_ms", q)
    return main.join(idx, "app_name").select(
        "app_name", "requests", "mean_ms", F.col("_p").cast("double").alias("p95_index_ms"),
        "p95_interp_ms", "max_ms", "mean_tokens")


def trace_token_cost(traces: DataFrame, in_rate: float = 0.0001, out_rate: float = 0.0002) -> DataFrame:
    """Per application: requests, token sums and cost at prices per 1,000 tokens (exact in decimal)."""
    t = distinct_traces(traces)
    agg = t.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
    )
    cost = (tokens_cost(F.col("input_tokens"), F.lit(Decimal(str(in_rate))))
            + tokens_cost(F.col("output_tokens"), F.lit(Decimal(str(out_rate)))))
    return agg.select("app_name", "requests", "input_tokens", "output_tokens",
                      cost.cast("double").alias("total_cost"),
                      (cost / F.col("requests")).cast("double").alias("cost_per_request"))


def tool_usage(spans: DataFrame) -> DataFrame:
    """TOOL spans per tool name and the traces using it, most used first."""
    tools = distinct_spans(spans, "span_type", "name").where(F.col("span_type") == "TOOL")
    return (tools.groupBy("name")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("trace_id").alias("traces"))
            .orderBy(F.col("calls").desc(), F.col("name")))


def tool_calls_per_trace(spans: DataFrame) -> DataFrame:
    """Number of distinct TOOL spans per trace that has any."""
    return (distinct_spans(spans, "span_type").where(F.col("span_type") == "TOOL")
            .groupBy("trace_id").agg(F.count(F.lit(1)).alias("_tools")))


def compare_variants(traces: DataFrame, spans: DataFrame, tag: str = "variant") -> DataFrame:
    """Per application and experiment arm (a tag, 'none' when absent): time and tool use."""
    ok = distinct_traces(traces.where((F.col("state") == "OK") & F.col("execution_duration_ms").isNotNull()))
    arm = F.coalesce(F.col("tags").getItem(tag), F.lit("none"))
    tools = F.coalesce(F.col("_tools"), F.lit(0))
    return (ok.select("trace_id", "app_name", arm.alias("arm"), "execution_duration_ms")
            .join(tool_calls_per_trace(spans), "trace_id", "left")
            .groupBy("app_name", "arm")
            .agg(F.count(F.lit(1)).alias("traces"),
                 F.avg("execution_duration_ms").alias("mean_duration_ms"),
                 F.avg(tools).cast("double").alias("mean_tool_calls"),
                 F.avg(F.when(tools > 0, 1.0).otherwise(0.0)).alias("tool_share")))


def leaf_spans(spans: DataFrame) -> DataFrame:
    """Spans that no span of the same trace names as its parent."""
    parents = spans.where(F.col("parent_span_id").isNotNull()).select(
        "trace_id", F.col("parent_span_id").alias("span_id")).distinct()
    return spans.join(parents, ["trace_id", "span_id"], "left_anti")


def slowest_span(spans: DataFrame, leaves_only: bool = True) -> DataFrame:
    """Per trace, the longest finished span (a leaf by default); ties to earlier start, then span_id."""
    s = distinct_spans(spans, "parent_span_id", "name", "span_type", "start_time_ms", "end_time_ms")
    cand = leaf_spans(s) if leaves_only else s
    cand = cand.where(F.col("end_time_ms").isNotNull()).withColumn(
        "duration_ms", F.col("end_time_ms") - F.col("start_time_ms"))
    best = F.min_by(F.struct("span_id", "name", "span_type", "duration_ms"),
                    F.struct(-F.col("duration_ms"), F.col("start_time_ms"), F.col("span_id")))
    return cand.groupBy("trace_id").agg(best.alias("b")).select(
        "trace_id", "b.span_id", "b.name", "b.span_type", F.col("b.duration_ms").cast("bigint").alias("duration_ms"))


def span_tree(spans: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Depth, path of names from the root, sibling order and share of root time, per reachable span.

    The tree is walked one level per step: each step joins the spans to the frontier of the
    previous level on (trace_id, parent). The number of steps is the deepest tree's depth.
    The de-duplicated spans are written once, and each level is written to the checkpoint
    folder as it is found (every ``checkpoint_every`` levels), so a step reads the previous
    level instead of recomputing every level before it.
    """
    s = distinct_spans(spans, "parent_span_id", "name", "start_time_ms", "end_time_ms")
    sib = Window.partitionBy("trace_id", "parent_span_id").orderBy("start_time_ms", "span_id")
    s = cut_lineage(s.withColumn("sibling_order", F.row_number().over(sib).cast("int")))
    level = s.where(F.col("parent_span_id").isNull()).select(
        "trace_id", "span_id", "sibling_order", "start_time_ms", "end_time_ms",
        F.lit(0).alias("depth"), F.array("name").alias("path"),
        F.col("start_time_ms").alias("root_start"), F.col("end_time_ms").alias("root_end"))
    children = s.where(F.col("parent_span_id").isNotNull())
    levels = [level]
    depth = 0
    while True:
        depth += 1
        frontier = level.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("path").alias("_pp"),
                                "root_start", "root_end")
        level = children.join(frontier, ["trace_id", "parent_span_id"]).select(
            "trace_id", "span_id", "sibling_order", "start_time_ms", "end_time_ms", F.lit(depth).alias("depth"),
            F.concat("_pp", F.array("name")).alias("path"), "root_start", "root_end")
        if depth % checkpoint_every == 0:
            level = cut_lineage(level)
        if level.isEmpty():
            break
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    root_len = F.col("root_end") - F.col("root_start")
    share = F.when(root_len != 0, (F.col("end_time_ms") - F.col("start_time_ms")) / root_len)
    return out.select("trace_id", "span_id", F.col("depth").cast("int").alias("depth"), "path", "sibling_order",
                      share.cast("double").alias("share"))


# --------------------------------------------------------------------------- monitoring

def failure_causes(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """The span where each failed trace broke: ``trace_id, app_name, span_id, name, span_type, depth``.

    From the last failed span without a parent, the way leads to its last failed child, and so on. All
    failed spans know their next one; every round doubles how far they see, so the number of rounds grows
    with the logarithm of the depth.
    """
    broken = distinct_traces(traces.select("trace_id", "app_name", "state")).where("state = 'ERROR'").drop("state")
    columns = ("parent_span_id", "name", "span_type", "status", "start_time_ms")
    failed = cut_lineage(distinct_spans(spans, *columns).where("status = 'ERROR'").join(broken.select("trace_id"), "trace_id", "left_semi"))
    last = F.max(F.struct("start_time_ms", "span_id"))["span_id"]
    start = cut_lineage(failed.where("parent_span_id is null").groupBy("trace_id").agg(last.alias("span_id")))
    hops = failed.where("parent_span_id is not null").groupBy("trace_id", F.col("parent_span_id").alias("span_id")).agg(last.alias("to")).withColumn("steps", F.lit(1))
    while True:
        hops = cut_lineage(hops)
        further = hops.select("trace_id", F.col("span_id").alias("to"), F.col("to").alias("beyond"), F.col("steps").alias("more"))
        if start.join(hops, ["trace_id", "span_id"]).join(further, ["trace_id", "to"], "left_semi").isEmpty():
            break
        hops = hops.join(further, ["trace_id", "to"], "left").select(
            "trace_id", "span_id", F.coalesce("beyond", "to").alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
    causes = start.join(hops, ["trace_id", "span_id"], "left").select(
        "trace_id", F.coalesce("to", "span_id").alias("span_id"), F.coalesce("steps", F.lit(0)).alias("depth"))
    named = causes.join(failed.select("trace_id", "span_id", "name", "span_type"), ["trace_id", "span_id"])
    return broken.join(named, "trace_id", "left").select("trace_id", "app_name", "span_id", "name", "span_type", "depth")


def missing_topics(traces: DataFrame, spans: DataFrame, docs: DataFrame, weak: float = 0.3, stop_words: Sequence[str] = ()) -> DataFrame:
    """Words of questions with a weak document search that no document of ``docs(title, content)`` has.

    ``traces`` counts the traces that searched for a question with the word, ``weak_traces`` those of them
    with a search whose best score is below ``weak``.
    """
    found = distinct_spans(spans, "span_type", "status", "hits").where("span_type = 'RETRIEVER' and status = 'OK'")
    best = F.coalesce(F.array_max(F.transform("hits", lambda hit: hit["score"])), F.lit(0.0))
    searched = found.groupBy("trace_id").agg(F.bool_or(best < weak).alias("is_weak"))
    asked = distinct_traces(traces.select("trace_id", "request")).select("trace_id", trace_question().alias("question"))
    words = asked.join(searched, "trace_id").select("is_weak", F.explode(F.array_distinct(terms("question"))).alias("term"))
    counts = words.groupBy("term").agg(F.count("*").alias("traces"), F.count_if("is_weak").alias("weak_traces")).where("weak_traces > 0")
    known = docs.select(F.explode(F.concat(*(terms(F.coalesce(c, F.lit(""))) for c in ("title", "content")))).alias("term"))
    return counts.where(~F.col("term").isin(*stop_words)).join(known, "term", "left_anti")


def trace_alerts(traces: DataFrame, max_ms: int = 10000, max_tokens: int = 2000) -> DataFrame:
    """One row per trace and alert: 'latency', 'tokens' or 'error', with the offending value."""
    t = traces.select("trace_id", "execution_duration_ms", "input_tokens", "output_tokens", "state")
    tokens = F.col("input_tokens") + F.col("output_tokens")
    alerts = F.array_compact(F.array(
        F.when(F.col("execution_duration_ms") > max_ms,
               F.struct(F.lit("latency").alias("alert"), F.col("execution_duration_ms").alias("value"))),
        F.when(tokens > max_tokens, F.struct(F.lit("tokens").alias("alert"), tokens.alias("value"))),
        F.when(F.col("state") == "ERROR",
               F.struct(F.lit("error").alias("alert"), F.lit(None).cast("bigint").alias("value"))),
    ))
    return t.select("trace_id", F.explode(alerts).alias("a")).select(
        "trace_id", "a.alert", F.col("a.value").cast("bigint").alias("value"))


def best_score(hits: str | Column = "hits") -> Column:
    """Largest non-null hit score; 0 when the list is null, empty or all null."""
    h = F.col(hits) if isinstance(hits, str) else hits
    return F.coalesce(F.array_max(F.transform(h, lambda x: x["score"])), F.lit(0.0))


def retrieval_quality(spans: DataFrame, slow_ms: int = 500, weak: float = 0.3, recent: int = 50,
                      alert_below: float = 0.5) -> DataFrame:
    """Counts of slow and weak retrievals, and an alert on the mean best score of recent good ones.

    The recent spans are a bounded top-k (``orderBy().limit()``); they are unioned with the
    counted rows and reduced by one global aggregate.
    """
    r = distinct_spans(spans, "span_type", "start_time_ms", "end_time_ms", "status", "hits").where((F.col("span_type") == "RETRIEVER") & F.col("end_time_ms").isNotNull()) \
        .select("span_id", "start_time_ms", "end_time_ms", "status", "hits", best_score().alias("best"))
    has_score = F.coalesce(F.exists("hits", lambda x: x["score"].isNotNull()), F.lit(False))
    latest = (r.where((F.col("status") == "OK") & has_score)
              .orderBy(F.col("start_time_ms").desc(), F.col("span_id").desc()).limit(recent)
              .select(F.lit(True).alias("_recent"), F.lit(None).cast("bigint").alias("_dur"), "best"))
    counted = r.select(F.lit(False).alias("_recent"), (F.col("end_time_ms") - F.col("start_time_ms")).alias("_dur"),
                       "best")
    both = counted.unionByName(latest)
    rec = F.col("_recent")
    out = both.agg(
        F.count_if(~rec).alias("retrievals"),
        F.count_if(~rec & (F.col("_dur") > slow_ms)).alias("slow"),
        F.count_if(~rec & (F.col("best") < weak)).alias("weak"),
        F.avg(F.when(rec, F.col("best"))).alias("recent_mean_best"),
    )
    return out.withColumn("alert", F.col("recent_mean_best") < alert_below)


def search_traces(traces: DataFrame, since=None, until=None, state: str | None = None, app_name: str | None = None,
                  tag: tuple[str, str] | None = None, text: str | None = None, limit: int = 100) -> DataFrame:
    """Traces matching every given filter, newest first, at most ``limit``.

    The filters run before copies are removed (copies are exact), so they reach the scan.
    """
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("request_time") >= F.lit(since).cast("timestamp"))
    if until is not None:
        cond = cond & (F.col("request_time") < F.lit(until).cast("timestamp"))
    if state is not None:
        cond = cond & (F.col("state") == state)
    if app_name is not None:
        cond = cond & (F.col("app_name") == app_name)
    if tag is not None:
        cond = cond & F.coalesce(F.col("tags").getItem(tag[0]) == tag[1], F.lit(False))
    if text is not None:
        needle = F.lower(F.lit(text))
        cond = cond & (F.coalesce(F.lower("request").contains(needle), F.lit(False))
                       | F.coalesce(F.lower("response").contains(needle), F.lit(False)))
    return (distinct_traces(traces.where(cond))
            .orderBy(F.col("request_time").desc(), F.col("trace_id"))
            .limit(limit)
            .select("trace_id", "app_name", "request_time", "state", "execution_duration_ms", "request", "response"))


def top_slowest_traces(traces: DataFrame, n: int = 5) -> DataFrame:
    """The n slowest completed traces, ranked 1..n."""
    ok = distinct_traces(traces.where((F.col("state") == "OK") & F.col("execution_duration_ms").isNotNull()))
    order = [F.col("execution_duration_ms").desc(), F.col("trace_id")]
    top = ok.orderBy(*order).limit(n).select("trace_id", "app_name", "execution_duration_ms")
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "trace_id", "app_name", "execution_duration_ms")


# --------------------------------------------------------------------------- scorers

def score_span_coverage(spans: DataFrame, tool: str = "search_docs") -> DataFrame:
    """Per trace: whether a RETRIEVER span and a TOOL span named ``tool`` both ran."""
    s = distinct_spans(spans, "span_type", "name")
    out = s.groupBy("trace_id").agg(
        F.bool_or(F.col("span_type") == "RETRIEVER").alias("has_retriever"),
        F.bool_or((F.col("span_type") == "TOOL") & (F.col("name") == tool)).alias("has_tool"),
    )
    return out.withColumn("covered", F.col("has_retriever") & F.col("has_tool"))


def latency_score(duration_ms: Column, limit: float = 3.0) -> Column:
    """1 up to ``limit`` seconds, then falling linearly to 0 at twice the limit; null for null."""
    sec = duration_ms / 1000.0
    return F.when(sec.isNull(), F.lit(None)).when(sec <= limit, F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), 1 - (sec - limit) / limit))


def score_latency(traces: DataFrame, limit: float = 3.0) -> DataFrame:
    """Latency score of each trace's duration."""
    t = distinct_traces(traces)
    return t.select("trace_id", (F.col("execution_duration_ms") / 1000.0).alias("seconds"),
                    latency_score(F.col("execution_duration_ms"), limit).cast("double").alias("score"))


def score_length(traces: DataFrame, lo: int = 20, hi: int = 150) -> DataFrame:
    """1 when the answer's word count lies in [lo, hi], else 0."""
    t = distinct_traces(traces.where(F.col("response").isNotNull()))
    words = word_count("response").cast("int")
    return t.select("trace_id", words.alias("words"),
                    F.when(words.between(lo, hi), 1).otherwise(0).cast("int").alias("score"))


def keyword_score(question: Column, answer: Column, rules: Sequence[tuple[Sequence[str], Sequence[str]]]):
    """(topic index, share of the topic's distinct keywords found in the answer) by the first matching rule."""
    q, a = F.lower(question), F.lower(answer)
    topic = F.lit(None).cast("int")
    share = F.lit(None).cast("double")
    for i, (triggers, keywords) in reversed(list(enumerate(rules))):
        hit = F.lit(False)
        for trig in triggers:
            hit = hit | q.contains(trig)
        kws = sorted(set(keywords))
        found = sum((F.when(a.contains(k), 1).otherwise(0) for k in kws), F.lit(0))
        topic = F.when(hit, F.lit(i)).otherwise(topic)
        share = F.when(hit, found / F.lit(float(len(kws)))).otherwise(share)
    valid = question.isNotNull() & answer.isNotNull()
    return F.when(question.isNotNull(), topic), F.when(valid & topic.isNotNull(), share)


def score_keywords(traces: DataFrame, rules: Sequence[tuple[Sequence[str], Sequence[str]]]) -> DataFrame:
    """Keyword coverage of each trace's answer under the first rule matching its question."""
    t = distinct_traces(traces)
    topic, share = keyword_score(trace_question(), F.col("response"), rules)
    return t.select("trace_id", topic.cast("int").alias("topic_index"), share.cast("double").alias("score"))

"""Jobs over agent traces and spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import knowledge
from vellum.operators import traces as tr
from vellum.session import cut_lineage, ensure_utc, scratch_path
from vellum.sources.sinks import read_if_written
from vellum.sources.tables import read_table


def _traces(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "agent_traces")


def _spans(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "trace_spans")


def _latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of each trace's latest load; None before the first load."""
    stored = read_if_written(spark, path)
    if stored is None:
        return None
    loads = stored.groupBy("trace_id").agg(F.max("load").alias("load"))
    return stored.join(loads, ["trace_id", "load"], "left_semi")


def curated_traces(spark: SparkSession, out: str) -> DataFrame:
    """The traces loaded under ``out``, with counts over all their spans so far."""
    return _latest(spark, f"{out}/traces").drop("load")


def curated_spans(spark: SparkSession, out: str) -> DataFrame:
    """The good spans loaded under ``out``."""
    return _latest(spark, f"{out}/spans").where("quarantine_reason is null").drop("load", "quarantine_reason")


def quarantined_spans(spark: SparkSession, out: str) -> DataFrame:
    """The spans loaded under ``out`` that still miss their trace or parent, with the reason."""
    return _latest(spark, f"{out}/spans").where("quarantine_reason is not null").drop("load")


def ingest_traces(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Add the exported traces and spans to those under ``out``; returns all curated traces.

    A late span can change the counts of a stored trace, and a late parent or trace can mend spans
    that were broken without it. So every trace that gets something new is checked again as a whole,
    and written as part of this load; a trace's latest load holds. The spans are written last: after a
    stop, the next run finds those still missing and checks their traces again.
    """
    traces = tr.distinct_traces(_traces(spark, root).select(*tr.TRACE_COLUMNS))
    spans = tr.distinct_spans(_spans(spark, root))
    known_traces, known_spans = read_if_written(spark, f"{out}/traces"), read_if_written(spark, f"{out}/spans")
    load = 0
    if known_traces is not None:
        load = (known_traces.agg(F.max("load")).first()[0] or 0) + 1
        traces = traces.join(known_traces, "trace_id", "left_anti")
        if known_spans is not None:
            spans = spans.join(known_spans, "span_id", "left_anti")
        touched = cut_lineage(traces.select("trace_id").union(spans.select("trace_id")).distinct())
        stored = _latest(spark, f"{out}/traces").join(touched, "trace_id", "left_semi")
        traces = traces.unionByName(stored.select(*tr.TRACE_COLUMNS))
        if known_spans is not None:
            earlier = known_spans.join(touched, "trace_id", "left_semi").drop("quarantine_reason", "load").distinct()
            spans = spans.unionByName(earlier)
    checked = cut_lineage(tr.check_spans(traces, spans))
    for table, rows in (("traces", tr.curate_traces(traces, checked)), ("spans", checked)):
        rows.withColumn("load", F.lit(load)).write.mode("append").parquet(f"{out}/{table}")
    return curated_traces(spark, out)


def trace_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Curated trace table, written to a fresh folder under the shared checkpoint folder."""
    return ingest_traces(spark, root, scratch_path(spark, "traces"))


TRACE_INGEST_SQL = """
WITH t AS (SELECT DISTINCT * FROM agent_traces),
s AS (SELECT DISTINCT span_id, trace_id, parent_span_id FROM trace_spans),
c AS (SELECT s.*, (s.trace_id NOT IN (SELECT trace_id FROM t))
        OR (s.parent_span_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM s p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent_span_id)) AS broken FROM s),
a AS (SELECT trace_id, count(*) FILTER (WHERE NOT broken) AS span_count,
             count(*) FILTER (WHERE NOT broken AND parent_span_id IS NULL) AS root_count,
             bool_or(broken) AS has_broken FROM c GROUP BY trace_id)
SELECT t.trace_id, t.app_name, t.request_time, t.state, t.execution_duration_ms,
       CAST(coalesce(a.span_count, 0) AS BIGINT) AS span_count, CAST(coalesce(a.root_count, 0) AS BIGINT) AS root_count,
       coalesce(a.has_broken, false) AS has_broken_spans
FROM t LEFT JOIN a ON t.trace_id = a.trace_id
"""


def trace_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per trace duration, tokens and call counts."""
    return tr.trace_rollup(_spans(spark, root))


TRACE_ROLLUP_SQL = """
WITH s AS (SELECT DISTINCT * FROM trace_spans)
SELECT trace_id,
       CAST(CASE WHEN count(*) FILTER (WHERE end_time_ms IS NULL) = 0 THEN max(end_time_ms) - min(start_time_ms) END
            AS BIGINT) AS duration_ms,
       CAST(coalesce(sum(coalesce(input_tokens, 0)) FILTER (WHERE span_type = 'CHAT_MODEL'), 0) AS BIGINT) AS input_tokens,
       CAST(coalesce(sum(coalesce(output_tokens, 0)) FILTER (WHERE span_type = 'CHAT_MODEL'), 0) AS BIGINT) AS output_tokens,
       count(*) AS span_count, count(*) FILTER (WHERE span_type = 'CHAT_MODEL') AS model_calls,
       count(*) FILTER (WHERE span_type = 'TOOL') AS tool_calls
FROM s GROUP BY trace_id
"""


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Request count, mean, two p95 rules, maximum and mean tokens per application."""
    return tr.latency_summary(_traces(spark, root))


LATENCY_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM agent_traces WHERE state = 'OK' AND execution_duration_ms IS NOT NULL),
r AS (SELECT app_name, execution_duration_ms AS d,
             row_number() OVER (PARTITION BY app_name ORDER BY execution_duration_ms) - 1 AS pos,
             count(*) OVER (PARTITION BY app_name) AS n FROM t),
i AS (SELECT app_name, CAST(min(d) AS DOUBLE) AS p FROM r WHERE pos = least(floor(0.95 * n), n - 1) GROUP BY 1)
SELECT t.app_name, count(*) AS requests, avg(execution_duration_ms) AS mean_ms, any_value(i.p) AS p95_index_ms,
       quantile_cont(execution_duration_ms, 0.95) AS p95_interp_ms, max(execution_duration_ms) AS max_ms,
       avg(input_tokens + output_tokens) AS mean_tokens
FROM t JOIN i ON t.app_name = i.app_name GROUP BY t.app_name
"""


def trace_token_cost(spark: SparkSession, root: str, in_rate: float = 0.0001, out_rate: float = 0.0002) -> DataFrame:
    """Tokens and cost per application."""
    return tr.trace_token_cost(_traces(spark, root), in_rate, out_rate)


TRACE_TOKEN_COST_SQL = """
WITH t AS (SELECT DISTINCT * FROM agent_traces),
a AS (SELECT app_name, count(*) AS requests, CAST(coalesce(sum(input_tokens), 0) AS BIGINT) AS input_tokens,
             CAST(coalesce(sum(output_tokens), 0) AS BIGINT) AS output_tokens FROM t GROUP BY 1)
SELECT app_name, requests, input_tokens, output_tokens,
       CAST((CAST(input_tokens AS DECIMAL(38,12)) * 0.0001 + CAST(output_tokens AS DECIMAL(38,12)) * 0.0002) / 1000 AS DOUBLE)
         AS total_cost,
       CAST((CAST(input_tokens AS DECIMAL(38,12)) * 0.0001 + CAST(output_tokens AS DECIMAL(38,12)) * 0.0002) / 1000
            / requests AS DOUBLE) AS cost_per_request
FROM a
"""


def tool_usage(spark: SparkSession, root: str) -> DataFrame:
    """Tool spans per name, most used first."""
    return tr.tool_usage(_spans(spark, root))


TOOL_USAGE_SQL = """
SELECT name, count(*) AS calls, count(DISTINCT trace_id) AS traces
FROM (SELECT DISTINCT * FROM trace_spans) WHERE span_type = 'TOOL' GROUP BY name ORDER BY calls DESC, name
"""


def compare_variants(spark: SparkSession, root: str) -> DataFrame:
    """Response time and tool use per application and experiment arm."""
    return tr.compare_variants(_traces(spark, root), _spans(spark, root))


COMPARE_VARIANTS_SQL = """
WITH t AS (SELECT DISTINCT trace_id, app_name, coalesce(tags['variant'], 'none') AS arm, execution_duration_ms, state
           FROM agent_traces),
k AS (SELECT trace_id, count(*) AS n FROM (SELECT DISTINCT * FROM trace_spans) WHERE span_type = 'TOOL' GROUP BY 1)
SELECT app_name, arm, count(*) AS traces, avg(execution_duration_ms) AS mean_duration_ms,
       avg(coalesce(k.n, 0)) AS mean_tool_calls, avg(CASE WHEN coalesce(k.n, 0) > 0 THEN 1.0 ELSE 0.0 END) AS tool_share
FROM t LEFT JOIN k ON t.trace_id = k.trace_id
WHERE state = 'OK' AND execution_duration_ms IS NOT NULL GROUP BY app_name, arm
"""


def slowest_span(spark: SparkSession, root: str, leaves_only: bool = True) -> DataFrame:
    """Longest leaf span of each trace."""
    return tr.slowest_span(_spans(spark, root), leaves_only)


SLOWEST_SPAN_SQL = """
WITH s AS (SELECT DISTINCT * FROM trace_spans),
l AS (SELECT * FROM s WHERE end_time_ms IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM s c WHERE c.trace_id = s.trace_id AND c.parent_span_id = s.span_id))
SELECT trace_id, span_id, name, span_type, CAST(end_time_ms - start_time_ms AS BIGINT) AS duration_ms
FROM (SELECT *, row_number() OVER (PARTITION BY trace_id
        ORDER BY end_time_ms - start_time_ms DESC, start_time_ms, span_id) AS rn FROM l)
WHERE rn = 1
"""


def span_tree(spark: SparkSession, root: str) -> DataFrame:
    """Depth, path, sibling order and share of root time for every reachable span."""
    return tr.span_tree(_spans(spark, root))


SPAN_TREE_SQL = """
WITH RECURSIVE s AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY trace_id, parent_span_id ORDER BY start_time_ms, span_id) AS INTEGER)
         AS sibling_order
  FROM (SELECT DISTINCT * FROM trace_spans)),
t AS (
  SELECT trace_id, span_id, 0 AS depth, [name] AS path, sibling_order, start_time_ms, end_time_ms,
         start_time_ms AS rs, end_time_ms AS re
  FROM s WHERE parent_span_id IS NULL
  UNION ALL
  SELECT c.trace_id, c.span_id, t.depth + 1, list_append(t.path, c.name), c.sibling_order, c.start_time_ms,
         c.end_time_ms, t.rs, t.re
  FROM s c JOIN t ON c.trace_id = t.trace_id AND c.parent_span_id = t.span_id)
SELECT trace_id, span_id, CAST(depth AS INTEGER) AS depth, path, sibling_order,
       CASE WHEN re - rs <> 0 THEN (end_time_ms - start_time_ms) / (re - rs) END AS share
FROM t
"""


def trace_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Latency, token and error alerts per trace."""
    return tr.trace_alerts(tr.distinct_traces(_traces(spark, root)))


TRACE_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT trace_id, execution_duration_ms AS d, input_tokens + output_tokens AS k, state
           FROM agent_traces)
SELECT trace_id, 'latency' AS alert, CAST(d AS BIGINT) AS value FROM t WHERE d > 10000
UNION ALL SELECT trace_id, 'tokens', CAST(k AS BIGINT) FROM t WHERE k > 2000
UNION ALL SELECT trace_id, 'error', CAST(NULL AS BIGINT) FROM t WHERE state = 'ERROR'
"""


def failure_causes(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """The span where each failed request broke; failed traces per application and cause go to ``report_dir/causes``."""
    causes = cut_lineage(tr.failure_causes(_traces(spark, root), _spans(spark, root)))
    report = causes.groupBy("app_name", "span_type", "name").agg(F.count("*").alias("failed_traces"))
    report.write.parquet(f"{report_dir or scratch_path(spark, 'failure-causes')}/causes")
    return causes


FAILURE_CAUSES_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT trace_id, app_name FROM agent_traces WHERE state = 'ERROR'),
f AS (SELECT DISTINCT trace_id, span_id, parent_span_id, name, span_type, start_time_ms FROM trace_spans WHERE status = 'ERROR'),
b AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY trace_id, parent_span_id ORDER BY start_time_ms DESC, span_id DESC) = 1),
w AS (SELECT *, 0 AS depth FROM b WHERE parent_span_id IS NULL
      UNION ALL SELECT b.*, w.depth + 1 FROM b JOIN w ON b.trace_id = w.trace_id AND b.parent_span_id = w.span_id),
c AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY depth DESC) = 1)
SELECT t.trace_id, t.app_name, c.span_id, c.name, c.span_type, CAST(c.depth AS INTEGER) AS depth FROM t LEFT JOIN c ON t.trace_id = c.trace_id
"""


def missing_topics(spark: SparkSession, root: str, weak: float = 0.3, stop_words: tuple[str, ...] = ()) -> DataFrame:
    """Words that users asked about, that searches found little for, and that the help center doesn't have."""
    kb = read_table(spark, root, "kb_revisions")
    return tr.missing_topics(_traces(spark, root), _spans(spark, root), knowledge.snapshot(kb, knowledge.latest_version(kb)), weak, stop_words)


def retrieval_quality(spark: SparkSession, root: str) -> DataFrame:
    """Slow and weak retrieval counts and a recent-quality alert."""
    return tr.retrieval_quality(_spans(spark, root))


RETRIEVAL_QUALITY_SQL = """
WITH r AS (SELECT *, coalesce(list_max(list_transform(hits, lambda x: x.score)), 0.0) AS best
           FROM (SELECT DISTINCT * FROM trace_spans) WHERE span_type = 'RETRIEVER' AND end_time_ms IS NOT NULL),
recent AS (SELECT best FROM r WHERE status = 'OK' AND len(list_filter(hits, lambda x: x.score IS NOT NULL)) > 0
           ORDER BY start_time_ms DESC, span_id DESC LIMIT 50),
m AS (SELECT avg(best) AS recent_mean_best FROM recent)
SELECT count(*) AS retrievals, count(*) FILTER (WHERE end_time_ms - start_time_ms > 500) AS slow,
       count(*) FILTER (WHERE best < 0.3) AS weak, any_value(m.recent_mean_best) AS recent_mean_best,
       any_value(m.recent_mean_best) < 0.5 AS alert
FROM r, m
"""


def search_traces(spark: SparkSession, root: str, state: str | None = None, limit: int = 100, **filters) -> DataFrame:
    """Newest traces matching the given filters (since, until, state, app_name, tag, text), up to ``limit``."""
    return tr.search_traces(_traces(spark, root), state=state, limit=limit, **filters)


SEARCH_TRACES_SQL = """
SELECT trace_id, app_name, request_time, state, execution_duration_ms, request, response
FROM (SELECT DISTINCT ON (trace_id) * FROM agent_traces) ORDER BY request_time DESC, trace_id LIMIT 100
"""


def top_slowest_traces(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n slowest completed traces."""
    return tr.top_slowest_traces(_traces(spark, root), n)


TOP_SLOWEST_TRACES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY execution_duration_ms DESC, trace_id) AS INTEGER) AS rank,
       trace_id, app_name, execution_duration_ms
FROM (SELECT DISTINCT * FROM agent_traces) WHERE state = 'OK' AND execution_duration_ms IS NOT NULL
ORDER BY execution_duration_ms DESC, trace_id LIMIT 5
"""


def score_span_coverage(spark: SparkSession, root: str, tool: str = "search_docs") -> DataFrame:
    """Whether each trace ran a retriever and the named tool."""
    return tr.score_span_coverage(_spans(spark, root), tool)


SCORE_SPAN_COVERAGE_SQL = """
SELECT trace_id, bool_or(span_type = 'RETRIEVER') AS has_retriever,
       bool_or(span_type = 'TOOL' AND name = 'search_docs') AS has_tool,
       bool_or(span_type = 'RETRIEVER') AND bool_or(span_type = 'TOOL' AND name = 'search_docs') AS covered
FROM (SELECT DISTINCT * FROM trace_spans) GROUP BY trace_id
"""


def score_latency(spark: SparkSession, root: str, limit: float = 3.0) -> DataFrame:
    """Latency score per trace."""
    return tr.score_latency(_traces(spark, root), limit)


SCORE_LATENCY_SQL = """
SELECT trace_id, execution_duration_ms / 1000.0 AS seconds,
       CASE WHEN execution_duration_ms IS NULL THEN NULL WHEN execution_duration_ms / 1000.0 <= 3 THEN 1.0
            ELSE greatest(0.0, 1 - (execution_duration_ms / 1000.0 - 3) / 3) END AS score
FROM (SELECT DISTINCT * FROM agent_traces)
"""


def score_length(spark: SparkSession, root: str, lo: int = 20, hi: int = 150) -> DataFrame:
    """Word-count score per answer."""
    return tr.score_length(_traces(spark, root), lo, hi)


SCORE_LENGTH_SQL = r"""
WITH t AS (SELECT DISTINCT trace_id, response FROM agent_traces WHERE response IS NOT NULL),
w AS (SELECT trace_id, CAST(len(regexp_extract_all(response, '[^\s\x{00A0}\x{2007}\x{202F}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}\x{0085}]+')) AS INTEGER) AS words FROM t)
SELECT trace_id, words, CAST(CASE WHEN words BETWEEN 20 AND 150 THEN 1 ELSE 0 END AS INTEGER) AS score FROM w
"""


#: The content of the last user message of a trace's request, null if it does not parse or has none.
TRACE_QUESTION_EXPR = """json_extract_string(list_filter(
    CAST(json_extract(CASE WHEN json_valid(request) THEN request END, '$.messages') AS JSON[]),
    lambda m: json_extract_string(m, '$.role') = 'user')[-1], '$.content')"""


MISSING_TOPICS_SQL = r"""
WITH s AS (SELECT DISTINCT span_id, trace_id, hits FROM trace_spans WHERE span_type = 'RETRIEVER' AND status = 'OK'),
b AS (SELECT trace_id, bool_or(coalesce(list_max(list_transform(hits, lambda x: x.score)), 0.0) < 0.3) AS weak FROM s GROUP BY trace_id),
q AS (SELECT trace_id, """ + TRACE_QUESTION_EXPR + r""" AS question FROM (SELECT DISTINCT trace_id, request FROM agent_traces)),
w AS (SELECT DISTINCT trace_id, weak, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}_]{2,}')) AS term FROM q JOIN b USING (trace_id)),
d AS (SELECT title, content FROM (SELECT *, row_number() OVER (PARTITION BY doc_uri ORDER BY version DESC) AS rn FROM kb_revisions) WHERE rn = 1 AND NOT is_deleted),
k AS (SELECT unnest(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(content, '')), '[\p{L}\p{N}_]{2,}')) AS term FROM d)
SELECT term, count(*) AS traces, count(*) FILTER (WHERE weak) AS weak_traces FROM w WHERE term NOT IN (SELECT term FROM k)
GROUP BY term HAVING count(*) FILTER (WHERE weak) > 0
"""


#: Default keyword rules: (question triggers, expected answer keywords) per topic, first match wins.
KEYWORD_RULES = (
    (("refund", "price"), ("refund", "order", "customer")),
    (("export",), ("export", "report")),
    (("sync", "cluster"), ("sync", "cluster", "update", "upgrade")),
)


def score_keywords(spark: SparkSession, root: str, rules=KEYWORD_RULES) -> DataFrame:
    """Keyword coverage of each answer under the first matching topic rule."""
    return tr.score_keywords(_traces(spark, root), rules)



SCORE_KEYWORDS_SQL = """
WITH t AS (SELECT DISTINCT trace_id, request, response FROM agent_traces),
q AS (SELECT trace_id, lower(""" + TRACE_QUESTION_EXPR + """) AS q, lower(response) AS a FROM t),
k AS (SELECT trace_id, q, a,
        CASE WHEN q IS NULL THEN NULL WHEN contains(q, 'refund') OR contains(q, 'price') THEN 0
             WHEN contains(q, 'export') THEN 1 WHEN contains(q, 'sync') OR contains(q, 'cluster') THEN 2 END AS topic FROM q),
s AS (SELECT trace_id, topic, CASE topic
        WHEN 0 THEN (contains(a, 'refund')::INT + contains(a, 'order')::INT + contains(a, 'customer')::INT) / 3.0
        WHEN 1 THEN (contains(a, 'export')::INT + contains(a, 'report')::INT) / 2.0
        WHEN 2 THEN (contains(a, 'sync')::INT + contains(a, 'cluster')::INT + contains(a, 'update')::INT
                     + contains(a, 'upgrade')::INT) / 4.0
      END AS score FROM k)
SELECT trace_id, CAST(topic AS INTEGER) AS topic_index, CAST(score AS DOUBLE) AS score FROM s
"""
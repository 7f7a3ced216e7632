"""Jobs over chat histories, streamed responses, the knowledge base, documents and load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum import models
from vellum.operators import chat, knowledge, load_tests, responses, retrieval, vector_index
from vellum.operators.evaluation import merge_eval_records
from vellum.operators.traces import distinct_spans
from vellum.functions.registry import python_function
from vellum.session import cut_lineage, ensure_utc, scratch_path
from vellum.sources.sinks import sql_view
from vellum.sources.tables import read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return chat.first_seen_messages(_read(spark, root, "chat_messages"))


# --------------------------------------------------------------------------- chat

def first_seen_messages(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of every chat message."""
    return _messages(spark, root).select("conv_id", "turn", "message_id", "role", "content", "received_at")


FIRST_SEEN_MESSAGES_SQL = """
SELECT conv_id, turn, message_id, role, content, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, turn) AS rn FROM chat_messages)
WHERE rn = 1
"""

_FIRST = """
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, turn) AS rn
                          FROM chat_messages) WHERE rn = 1)
"""


def question_and_history(spark: SparkSession, root: str) -> DataFrame:
    """Last message and the history before it, per conversation."""
    return chat.question_and_history(_messages(spark, root))


QUESTION_AND_HISTORY_SQL = _FIRST + """,
o AS (SELECT conv_id, list({'role': role, 'content': content} ORDER BY turn, message_id) AS msgs,
             arg_max_null(content, (turn, message_id)) AS question FROM m GROUP BY conv_id)
SELECT conv_id, question, msgs[1:len(msgs) - 1] AS history FROM o
"""


def render_transcript(spark: SparkSession, root: str) -> DataFrame:
    """One transcript text per conversation."""
    return chat.render_transcript(_messages(spark, root))


_FIRST_SEEN = """
m AS (SELECT * FROM chat_messages
      QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, turn) = 1)"""


RENDER_TRANSCRIPT_SQL = "WITH " + _FIRST_SEEN + """,
r AS (SELECT conv_id, turn, message_id,
        CASE WHEN role = 'tool' THEN '[tool_result ' || coalesce(tool_call_id, '') || ']'
                                     || coalesce(' ' || content, '')
             ELSE array_to_string(list_concat(
                    [CASE WHEN content IS NULL THEN role ELSE role || ': ' || content END],
                    list_transform(coalesce(tool_calls, []), lambda c: '[tool_call] ' || CAST(json_object(
                        'call_id', c.call_id, 'name', c.name, 'arguments', c.arguments) AS VARCHAR))), chr(10))
        END AS text
      FROM m)
SELECT conv_id, string_agg(text || chr(10) || chr(10), '' ORDER BY turn, message_id) AS transcript
FROM r GROUP BY conv_id
"""


def messages_to_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed output items of assistant and tool messages."""
    return chat.messages_to_items(_messages(spark, root))


MESSAGES_TO_ITEMS_SQL = "WITH " + _FIRST_SEEN + """,
items AS (
  SELECT message_id, 0 AS item_index, conv_id, turn, 'message' AS item_type, NULL AS call_id, NULL AS name,
         content AS text
  FROM m WHERE role = 'assistant' AND content IS NOT NULL
  UNION ALL
  SELECT message_id, CAST(i - 1 + CASE WHEN content IS NOT NULL THEN 1 ELSE 0 END AS INTEGER), conv_id, turn,
         'function_call', tool_calls[i].call_id, tool_calls[i].name, tool_calls[i].arguments
  FROM (SELECT *, generate_subscripts(tool_calls, 1) AS i FROM m WHERE role = 'assistant')
  UNION ALL
  SELECT message_id, 0, conv_id, turn, 'function_call_output', tool_call_id, NULL, content FROM m WHERE role = 'tool')
SELECT message_id, CAST(item_index AS INTEGER) AS item_index, conv_id, turn, item_type,
       CAST(call_id AS VARCHAR) AS call_id, CAST(name AS VARCHAR) AS name, text FROM items
"""


def export_training_jsonl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one training example per conversation as JSON lines and read the files back."""
    path = out or scratch_path(spark, "training_jsonl")
    chat.write_training_jsonl(chat.training_examples(_messages(spark, root)), path)
    return chat.read_training_jsonl(spark, path)


EXPORT_TRAINING_JSONL_SQL = _FIRST + """
SELECT conv_id, list({'role': role, 'content': content} ORDER BY turn, message_id) AS messages
FROM m WHERE role IN ('system', 'user', 'assistant') AND content IS NOT NULL
GROUP BY conv_id HAVING bool_or(role IN ('user', 'assistant'))
"""


# --------------------------------------------------------------------------- streamed responses

def assemble_responses(spark: SparkSession, root: str) -> DataFrame:
    """Finished text of every streamed item."""
    return responses.assemble_responses(_read(spark, root, "response_deltas"))


ASSEMBLE_RESPONSES_SQL = """
WITH e AS (SELECT DISTINCT ON (item_id, seq) * FROM response_deltas),
a AS (SELECT item_id,
        count(*) FILTER (WHERE event_type <> 'response.output_item.done') AS pieces,
        bool_or(event_type = 'response.output_item.done') AS done,
        bool_or(event_type = 'response.function_call_arguments.delta') AS fn,
        min(seq) FILTER (WHERE event_type <> 'response.output_item.done') AS lo,
        max(seq) FILTER (WHERE event_type <> 'response.output_item.done') AS hi,
        coalesce(string_agg(delta, '' ORDER BY seq) FILTER (WHERE event_type <> 'response.output_item.done'), '')
          AS text
      FROM e GROUP BY item_id)
SELECT item_id, CASE WHEN fn THEN 'function_call' ELSE 'text' END AS kind, CAST(pieces AS INTEGER) AS pieces,
       done AND (pieces = 0 OR (lo = 0 AND hi = pieces - 1)) AS complete, text
FROM a
"""


# --------------------------------------------------------------------------- knowledge base

def _kb(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "kb_revisions")


def kb_snapshot_materialize(spark: SparkSession, root: str, v: int | None = None, out: str | None = None) -> DataFrame:
    """Write the knowledge base at version ``v`` (default: newest) to its own path and read it back.

    Each version gets its own folder; writing a version that exists is an error, so the
    version being read is never overwritten.
    """
    kb = _kb(spark, root)
    if v is None:
        v = knowledge.latest_version(kb)
    path = f"{out or scratch_path(spark, 'kb_snapshots')}/version={int(v)}"
    knowledge.snapshot(kb, v).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_SNAP = """
snap_{n} AS (SELECT doc_uri, title, content, version AS version_written, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_uri ORDER BY version DESC) AS rn
  FROM (SELECT DISTINCT * FROM kb_revisions) WHERE version <= {v}) WHERE rn = 1 AND NOT is_deleted)
"""

KB_SNAPSHOT_MATERIALIZE_SQL = "WITH " + _SNAP.format(n="a", v="(SELECT max(version) FROM kb_revisions)") + \
    "SELECT * FROM snap_a"


def _two_versions(kb: DataFrame) -> tuple[int, int]:
    """Default versions to compare: the two highest."""
    vs = [r[0] for r in kb.select("version").distinct().orderBy(F.col("version").desc()).limit(2).collect()]
    return (vs[-1], vs[0])


def kb_snapshot_changes(spark: SparkSession, root: str, v_old: int | None = None,
                        v_new: int | None = None) -> DataFrame:
    """Inserted, deleted and updated documents between two versions (default: the two newest)."""
    kb = _kb(spark, root)
    if v_old is None or v_new is None:
        v_old, v_new = _two_versions(kb)
    return knowledge.snapshot_changes(knowledge.snapshot(kb, v_old), knowledge.snapshot(kb, v_new))


KB_SNAPSHOT_CHANGES_SQL = "WITH " + _SNAP.format(
    n="o", v="(SELECT min(version) FROM (SELECT DISTINCT version FROM kb_revisions ORDER BY version DESC LIMIT 2))") \
    + "," + _SNAP.format(n="n", v="(SELECT max(version) FROM kb_revisions)") + """
SELECT coalesce(o.doc_uri, n.doc_uri) AS doc_uri,
       CASE WHEN o.doc_uri IS NULL THEN 'insert' WHEN n.doc_uri IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.title AS old_title, n.title AS new_title, o.content AS old_content, n.content AS new_content
FROM snap_o o FULL JOIN snap_n n ON o.doc_uri = n.doc_uri
WHERE o.doc_uri IS NULL OR n.doc_uri IS NULL
   OR o.title IS DISTINCT FROM n.title OR o.content IS DISTINCT FROM n.content
"""


def kb_snapshot_history(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Documents and change counts of each of the last ``n`` versions (default: all)."""
    return knowledge.snapshot_history(_kb(spark, root), n)


KB_SNAPSHOT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM kb_revisions),
vs AS (SELECT DISTINCT version AS v FROM r),
pv AS (SELECT v, lag(v) OVER (ORDER BY v) AS pv FROM vs),
snap AS (SELECT v, doc_uri, title, content FROM (
           SELECT vs.v, r.*, row_number() OVER (PARTITION BY vs.v, r.doc_uri ORDER BY r.version DESC) AS rn
           FROM vs JOIN r ON r.version <= vs.v) WHERE rn = 1 AND NOT is_deleted),
olds AS (SELECT pv.v, s.doc_uri, s.title, s.content FROM pv JOIN snap s ON s.v = pv.pv),
j AS (SELECT coalesce(n.v, o.v) AS v,
        CASE WHEN o.doc_uri IS NULL THEN 'i' WHEN n.doc_uri IS NULL THEN 'd'
             WHEN o.title IS DISTINCT FROM n.title OR o.content IS DISTINCT FROM n.content THEN 'u' END AS k
      FROM snap n FULL JOIN olds o ON n.v = o.v AND n.doc_uri = o.doc_uri),
c AS (SELECT v, count(*) FILTER (WHERE k = 'i') AS inserted, count(*) FILTER (WHERE k = 'd') AS deleted,
             count(*) FILTER (WHERE k = 'u') AS updated FROM j GROUP BY v),
d AS (SELECT v, count(*) AS documents FROM snap GROUP BY v)
SELECT CAST(vs.v AS BIGINT) AS version, coalesce(d.documents, 0) AS documents, coalesce(c.inserted, 0) AS inserted,
       coalesce(c.deleted, 0) AS deleted, coalesce(c.updated, 0) AS updated
FROM vs LEFT JOIN c ON c.v = vs.v LEFT JOIN d ON d.v = vs.v
"""


def sync_vector_index(spark: SparkSession, root: str, v_old: int | None = None, v_new: int | None = None, index: str | None = None,
                      embedder_factory=models.HashingEmbedder) -> DataFrame:
    """Move an embedding index from one version to another (default: the two newest); returns what changed.

    Only new and changed documents are embedded, and deleted ones are dropped. ``index`` is the
    index's folder; without one, or if it stands at another version, it is first brought to ``v_old``.
    """
    kb = _kb(spark, root)
    if v_old is None or v_new is None:
        v_old, v_new = _two_versions(kb)
    index = index or scratch_path(spark, "vector-index")
    vector_index.sync_index(knowledge.snapshot(kb, v_old), index, embedder_factory)
    return vector_index.sync_index(knowledge.snapshot(kb, v_new), index, embedder_factory)


SYNC_VECTOR_INDEX_SQL = "WITH " + _SNAP.format(
    n="o", v="(SELECT min(version) FROM (SELECT DISTINCT version FROM kb_revisions ORDER BY version DESC LIMIT 2))") \
    + "," + _SNAP.format(n="n", v="(SELECT max(version) FROM kb_revisions)") + """,
a AS (SELECT coalesce(o.doc_uri, n.doc_uri) AS doc_uri,
        CASE WHEN n.doc_uri IS NOT NULL AND n.content IS NOT NULL
                  AND (o.doc_uri IS NULL OR o.content IS DISTINCT FROM n.content) THEN 'upsert'
             WHEN o.content IS NOT NULL AND n.content IS NULL
             THEN 'delete' END AS action
      FROM snap_o o FULL JOIN snap_n n ON o.doc_uri = n.doc_uri)
SELECT * FROM a WHERE action IS NOT NULL
"""


def chunk_kb_documents(spark: SparkSession, root: str, v: int | None = None, sep: str = "\n",
                       size: int = 1000) -> DataFrame:
    """Current documents split on ``sep`` and packed into chunks of at most ``size`` characters."""
    kb = _kb(spark, root)
    if v is None:
        v = knowledge.latest_version(kb)
    return knowledge.chunk_documents(knowledge.snapshot(kb, v), sep, size)


# --------------------------------------------------------------------------- documents and search

def tfidf_index(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length TF-IDF weight of every term of every document."""
    index, _ = retrieval.tfidf_index(_read(spark, root, "documents"))
    return index.drop("term_id")


#: Unit-length TF-IDF vectors of the documents (d) and benchmark texts (q), and the document count (nd).
_TFIDF = r"""
dt AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents),
dc AS (SELECT doc_id, term, count(*) AS c FROM dt GROUP BY 1, 2),
nd AS (SELECT count(*) AS n FROM documents),
idf AS (SELECT term, ln((1 + nd.n) / (1 + count(*))) + 1 AS idf FROM dc, nd GROUP BY term, nd.n),
dw AS (SELECT doc_id, term, c * idf AS w FROM dc JOIN idf USING (term)),
d AS (SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM dw),
qt AS (SELECT item_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM benchmark),
qw AS (SELECT item_id, term, count(*) * any_value(idf) AS w FROM qt JOIN idf USING (term) GROUP BY 1, 2),
q AS (SELECT item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS weight FROM qw),
sc AS (SELECT q.item_id, d.doc_id, sum(q.weight * d.weight) AS score FROM q JOIN d USING (term) GROUP BY 1, 2)"""


TFIDF_INDEX_SQL = "WITH " + _TFIDF + """
SELECT term, CAST(doc_id AS BIGINT) AS doc_id, weight FROM d
"""


def tfidf_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top k documents for every benchmark query."""
    return retrieval.tfidf_search(_read(spark, root, "documents"), _read(spark, root, "benchmark"), k)


def benchmark_retriever(spark: SparkSession, root: str, v: int | None = None, k: int = 5, report_dir: str | None = None) -> DataFrame:
    """Recall of the keyword retriever for every evaluation record that expects help-center documents.

    Mean recall and mean reciprocal rank over all records are written to ``report_dir/metrics``.
    """
    kb = _kb(spark, root)
    snap = knowledge.snapshot(kb, knowledge.latest_version(kb) if v is None else v)
    found = cut_lineage(retrieval.retriever_recall(merge_eval_records(_read(spark, root, "eval_records")), snap, k))
    report = found.agg(F.avg("recall").alias("mean_recall"),
                       F.avg(F.coalesce(1 / F.col("first_rank"), F.lit(0.0))).alias("mean_reciprocal_rank"))
    report.write.parquet(f"{report_dir or scratch_path(spark, 'retriever-benchmark')}/metrics")
    return found


TFIDF_SEARCH_SQL = "WITH " + _TFIDF + """,
cand AS (SELECT item_id, doc_id, score FROM sc WHERE score > 0
         UNION ALL
         SELECT b.item_id, f.doc_id, 0.0 FROM benchmark b,
           (SELECT doc_id FROM documents ORDER BY doc_id LIMIT 5) f),
best AS (SELECT item_id, doc_id, max(score) AS score FROM cand GROUP BY 1, 2)
SELECT CAST(item_id AS BIGINT) AS query_id, CAST(rk AS INTEGER) AS rank, CAST(doc_id AS BIGINT) AS doc_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 12) DESC, doc_id) AS rk FROM best)
WHERE rk <= 5
"""


def similarity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, mean and maximum similarity of each benchmark query over the corpus."""
    return retrieval.similarity_stats(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


SIMILARITY_STATS_SQL = "WITH " + _TFIDF + """
SELECT CAST(b.item_id AS BIGINT) AS query_id,
       CASE WHEN count(sc.doc_id) < any_value(nd.n) THEN 0.0 ELSE min(sc.score) END AS min_score,
       coalesce(sum(sc.score), 0) / any_value(nd.n) AS mean_score, coalesce(max(sc.score), 0.0) AS max_score
FROM benchmark b CROSS JOIN nd LEFT JOIN sc ON sc.item_id = b.item_id GROUP BY b.item_id
"""


def top_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most frequent words of each document."""
    return retrieval.top_keywords(_read(spark, root, "documents"), k)


TOP_KEYWORDS_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents),
c AS (SELECT doc_id, term, count(*) AS count FROM t GROUP BY 1, 2)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, term, count FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY count DESC, term) AS rank FROM c) WHERE rank <= 5
"""

#: Default routing rules: (keyword in the question, topic), first match wins.
ROUTING_RULES = (("refund", "billing"), ("export", "reporting"), ("cluster", "operations"))


def topic_documents(docs: DataFrame, rules=ROUTING_RULES, per_topic: int = 2):
    """Documents per topic from the knowledge base: the first ``per_topic`` doc_uris whose title names the topic.

    The default list is the first ``per_topic`` documents overall. All lists are bounded.
    """
    found = {}
    for keyword, topic in rules:
        rows = (docs.where(F.lower("title").contains(keyword)).select("doc_uri").orderBy("doc_uri")
                .limit(per_topic).collect())
        found[topic] = [r[0] for r in rows]
    default = [r[0] for r in docs.select("doc_uri").orderBy("doc_uri").limit(per_topic).collect()]
    return found, default


def keyword_retrieve(spark: SparkSession, root: str, rules=ROUTING_RULES) -> DataFrame:
    """Route each evaluation question to a topic's knowledge-base documents."""
    kb = _kb(spark, root)
    snap = knowledge.snapshot(kb, knowledge.latest_version(kb))
    topic_docs, default_docs = topic_documents(snap, rules)
    records = merge_eval_records(_read(spark, root, "eval_records"))
    return retrieval.keyword_retrieve(records, rules, topic_docs, default_docs)


def vector_search(spark: SparkSession, root: str, k: int = 10, same_label: bool = False) -> DataFrame:
    """Exact cosine nearest neighbours of every embedding."""
    return retrieval.vector_search(_read(spark, root, "embeddings"), k, same_label)


def retrieve_passages(spark: SparkSession, root: str, k: int = 5, where: str | None = None, columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """The ``k`` passages nearest to every question, with ``columns`` of the passage.

    ``where`` is a condition on the passages' columns; it is applied before the search.
    """
    vectors = _read(spark, root, "text_vectors")
    passages = vectors.where("kind = 'passage'").where(where or "true")
    found = retrieval.nearest_vectors(
        vectors.where("kind = 'question'").select(F.col("vec_id").alias("query_id"), "embedding"),
        passages.select(F.col("vec_id").alias("candidate_id"), "embedding"), k)
    details = passages.select(F.col("vec_id").alias("candidate_id"), F.struct(*columns).alias("passage"))
    return found.join(details, "candidate_id").select(
        F.col("query_id").alias("question_id"), "rank", F.col("candidate_id").alias("passage_id"), "score", "passage.*")


def retrieval_keyphrases(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """What each document search was about: the ``k`` most frequent words of its best hit; null without a hit above 0."""
    kb = _kb(spark, root)
    docs = knowledge.snapshot(kb, knowledge.latest_version(kb)).where("content is not null")
    words = retrieval.top_keywords(docs.select(F.col("doc_uri").alias("doc_id"), F.col("content").alias("text")), k)
    phrases = words.groupBy(F.col("doc_id").alias("doc_uri")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda w: w["term"]).alias("keyphrases"))
    spans = distinct_spans(_read(spark, root, "trace_spans"), "span_type", "hits").where("span_type = 'RETRIEVER'")
    hits = spans.select("span_id", F.posexplode("hits").alias("place", "hit")).select("span_id", "place", "hit.doc_uri", "hit.score").join(phrases, "doc_uri", "left")
    listed = hits.groupBy("span_id").agg(F.sort_array(F.collect_list(F.struct("place", "score", "keyphrases"))).alias("hits"))
    return spans.select("span_id", "trace_id").join(listed, "span_id", "left").select(
        "span_id", "trace_id", retrieval.best_hit_keyphrases(F.col("hits")).alias("keyphrases"))


def summarize_in_sql(spark: SparkSession, root: str, model=None) -> DataFrame:
    """A summary of every help-center document by a model that SQL calls like any function."""
    kb = _kb(spark, root)
    python_function(spark, "summarize", model or models.SummaryModel(), "string")
    return sql_view(knowledge.snapshot(kb, knowledge.latest_version(kb)), "help_center", "SELECT doc_uri, summarize(content) AS summary FROM help_center")


def build_context(spark: SparkSession, root: str) -> DataFrame:
    """Context text of each retrieval from the newest knowledge-base snapshot."""
    kb = _kb(spark, root)
    snap = knowledge.snapshot(kb, knowledge.latest_version(kb))
    return retrieval.build_context(distinct_spans(_read(spark, root, "trace_spans"), "span_type", "hits"), snap)


RETRIEVAL_KEYPHRASES_SQL = "WITH " + _SNAP.format(n="n", v="(SELECT max(version) FROM kb_revisions)") + r""",
t AS (SELECT doc_uri, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]{2,}')) AS term FROM snap_n),
r AS (SELECT doc_uri, term, row_number() OVER (PARTITION BY doc_uri ORDER BY count(*) DESC, term) AS rank FROM t GROUP BY 1, 2),
p AS (SELECT doc_uri, string_agg(term, ' ' ORDER BY rank) AS keyphrases FROM r WHERE rank <= 5 GROUP BY doc_uri),
s AS (SELECT DISTINCT span_id, trace_id, hits FROM trace_spans WHERE span_type = 'RETRIEVER'),
h AS (SELECT span_id, unnest(hits) AS h, generate_subscripts(hits, 1) AS place FROM s),
b AS (SELECT span_id, h.doc_uri AS doc_uri FROM h WHERE h.score > 0 QUALIFY row_number() OVER (PARTITION BY span_id ORDER BY h.score DESC, place) = 1)
SELECT s.span_id, s.trace_id, p.keyphrases FROM s LEFT JOIN b ON s.span_id = b.span_id LEFT JOIN p ON b.doc_uri = p.doc_uri
"""


BUILD_CONTEXT_SQL = "WITH " + _SNAP.format(n="n", v="(SELECT max(version) FROM kb_revisions)") + """,
s AS (SELECT DISTINCT span_id, trace_id, hits FROM trace_spans WHERE span_type = 'RETRIEVER'),
h AS (SELECT span_id, unnest(hits) AS h, generate_subscripts(hits, 1) AS pos FROM s),
k AS (SELECT h.span_id, h.pos, 'Source: ' || n.doc_uri || chr(10) || n.content AS block
      FROM h JOIN snap_n n ON h.h.doc_uri = n.doc_uri WHERE n.content IS NOT NULL),
g AS (SELECT span_id, count(*) AS used, string_agg(block, chr(10) || chr(10) ORDER BY pos) AS context
      FROM k GROUP BY span_id)
SELECT s.span_id, s.trace_id, CAST(coalesce(g.used, 0) AS INTEGER) AS used_hits, coalesce(g.context, '') AS context
FROM s LEFT JOIN g ON s.span_id = g.span_id
"""


# --------------------------------------------------------------------------- load tests

def throughput_profile(spark: SparkSession, root: str) -> DataFrame:
    """Latency and throughput per endpoint and concurrency."""
    return load_tests.throughput_profile(_read(spark, root, "load_samples"))


THROUGHPUT_PROFILE_SQL = """
WITH s AS (SELECT * FROM load_samples WHERE status_code = 200 AND latency_s IS NOT NULL),
a AS (SELECT endpoint_name, concurrency, count(*) AS samples,
        quantile_cont(latency_s, 0.5) FILTER (WHERE target_output_tokens = 256) AS m256,
        avg(prompt_tokens) FILTER (WHERE target_output_tokens = 256) AS pin,
        avg(completion_tokens) FILTER (WHERE target_output_tokens = 256) AS pout,
        quantile_cont(latency_s, 0.5) FILTER (WHERE target_output_tokens = 1) AS m1,
        quantile_cont(latency_s, 0.5) FILTER (WHERE target_output_tokens = 128) AS m128
      FROM s GROUP BY 1, 2)
SELECT endpoint_name, concurrency, samples, m256 AS median_latency_s,
       (pin + pout) * concurrency / nullif(m256, 0) AS tokens_per_s, m1 AS first_token_s,
       (m256 - m128) / 128 * 1000 AS ms_per_token
FROM a
"""


def saturation_point(spark: SparkSession, root: str, gain: float = 0.1) -> DataFrame:
    """First concurrency level per endpoint whose throughput gain is under ``gain``."""
    return load_tests.saturation_point(load_tests.throughput_profile(_read(spark, root, "load_samples")), gain)



SATURATION_POINT_SQL = "WITH prof AS (" + THROUGHPUT_PROFILE_SQL + """),
p AS (SELECT endpoint_name, concurrency, tokens_per_s FROM prof WHERE tokens_per_s IS NOT NULL),
g AS (SELECT *, tokens_per_s / lag(tokens_per_s) OVER (PARTITION BY endpoint_name ORDER BY concurrency) - 1 AS g
      FROM p)
SELECT e.endpoint_name, CAST(min(g.concurrency) FILTER (WHERE g.g < 0.1) AS INTEGER) AS saturation_concurrency
FROM (SELECT DISTINCT endpoint_name FROM prof) e LEFT JOIN g ON e.endpoint_name = g.endpoint_name
GROUP BY e.endpoint_name
"""
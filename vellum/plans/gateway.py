"""Jobs over the model-gateway request log and the serving catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import gateway
from vellum.operators.json_fields import field_inventory
from vellum.session import ensure_utc, scratch_path
from vellum.sources.sinks import append_new
from vellum.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "gateway_requests")


def latest_request_time(log: DataFrame):
    """The newest request_time in the log: the default 'now' of the trailing-window jobs."""
    return log.agg(F.max("request_time")).first()[0]


def ingest_gateway_log(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the raw log, drop copies, check requests, and write clean and quarantined rows in one pass.

    Rows land under ``out/outcome=clean`` and ``out/outcome=quarantine``, each partitioned
    by request_date. Only requests not yet stored under ``out`` are appended, so a rerun over
    the same input, or a restart after a stop, repeats no row and rewrites nothing.
    """
    checked = gateway.check_requests(gateway.distinct_requests(_log(spark, root)))
    staged = gateway.clean_requests(checked, keep_rejected=True)
    staged = staged.withColumn("outcome", F.when(F.col("quarantine_reason").isNull(), "clean").otherwise("quarantine"))
    # Rebalance on the partition columns: adaptive execution packs small dates into few
    # files and splits a heavy date over several tasks.
    append_new(staged.hint("rebalance", "outcome", "request_date"), out, ["request_id"],
               partition_by=("outcome", "request_date"))
    return spark.read.parquet(f"{out}/outcome=clean").drop("quarantine_reason")


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Rows that :func:`ingest_gateway_log` set aside, with their reason."""
    return spark.read.parquet(f"{out}/outcome=quarantine")


def gateway_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The clean request table, written to a fresh folder under the shared checkpoint folder."""
    base = scratch_path(spark, "gateway_log")
    clean = ingest_gateway_log(spark, root, base)
    return clean.select(
        "request_id", "client_request_id", "request_time", "request_date", "logged_at", "status_code",
        "execution_time_ms", "served_entity_id", "requester", "requester_key", "attempt", "request", "response",
        "response_valid")


GATEWAY_LOG_INGEST_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM gateway_requests)
SELECT request_id, client_request_id, request_time, CAST(request_time AS DATE) AS request_date, logged_at,
       status_code, execution_time_ms, served_entity_id, requester,
       lower(regexp_replace(requester, '^\s+|\s+$', '', 'g')) AS requester_key, attempt, request, response,
       coalesce(json_valid(response), false) AS response_valid
FROM d
WHERE json_valid(request) AND json_type(request) = 'OBJECT' AND json_type(request, '$.messages') = 'ARRAY'
"""


def requests_per_minute(spark: SparkSession, root: str, as_of=None, hours: int = 20) -> DataFrame:
    """Distinct requests per minute over the trailing hours before ``as_of`` (default: newest request)."""
    log = _log(spark, root)
    if as_of is None:
        as_of = latest_request_time(log)
    return gateway.requests_per_minute(log, as_of, hours)


REQUESTS_PER_MINUTE_SQL = """
WITH b AS (SELECT max(request_time) AS as_of FROM gateway_requests)
SELECT date_trunc('minute', request_time) AS minute, count(DISTINCT request_id) AS requests
FROM gateway_requests, b
WHERE request_time >= b.as_of - INTERVAL 20 HOUR AND request_time <= b.as_of
GROUP BY 1 ORDER BY 1 DESC
"""


def filter_requests(spark: SparkSession, root: str, status: int | None = None, as_of=None,
                    lookback: str | None = None) -> DataFrame:
    """Requests with one status (when given) inside a trailing range ending at ``as_of`` (when ``lookback`` is given).

    ``as_of`` defaults to the newest request; for example ``status=200, lookback="7 DAYS"``
    keeps last week's successful calls.
    """
    log = _log(spark, root)
    if as_of is None and lookback is not None:
        as_of = latest_request_time(log)
    return gateway.filter_requests(log, as_of, status, lookback)


FILTER_REQUESTS_SQL = """
SELECT request_id, request_time, status_code, served_entity_id, requester, request, response FROM gateway_requests
"""


def gateway_chat_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Request texts, first answer and token counts of successful calls."""
    return gateway.chat_payloads(_log(spark, root))


GATEWAY_CHAT_PAYLOADS_SQL = r"""
WITH d AS (SELECT DISTINCT request_id, request, response FROM gateway_requests WHERE status_code = 200),
p AS (SELECT request_id,
        CASE WHEN json_valid(request) THEN request END AS rq,
        CASE WHEN json_valid(response) THEN response END AS rs FROM d)
SELECT request_id,
  list_transform(CAST(json_extract(rq, '$.messages') AS JSON[]), lambda m: json_extract_string(m, '$.content'))
    AS request_texts,
  json_extract_string(rs, '$.choices[0].message.content') AS answer,
  CAST(json_extract(rs, '$.usage.prompt_tokens') AS INTEGER) AS prompt_tokens,
  CAST(json_extract(rs, '$.usage.completion_tokens') AS INTEGER) AS completion_tokens,
  CAST(json_extract(rs, '$.usage.total_tokens') AS INTEGER) AS total_tokens
FROM p
"""


def enrich_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each logged request with its endpoint, model and provider."""
    return gateway.enrich_requests(_log(spark, root), read_table(spark, root, "serving_endpoints"))


ENRICH_REQUESTS_SQL = """
SELECT g.request_id, g.request_time, g.status_code, g.served_entity_id, s.endpoint_name, s.entity_name, s.provider
FROM gateway_requests g JOIN serving_endpoints s ON g.served_entity_id = s.served_entity_id
"""


def resolve_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each client call across its attempts."""
    return gateway.resolve_fallback(_log(spark, root))


RESOLVE_FALLBACK_SQL = """
WITH d AS (SELECT DISTINCT client_request_id, request_id, attempt, request_time, status_code, served_entity_id
           FROM gateway_requests WHERE client_request_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY client_request_id ORDER BY attempt, request_time, request_id) AS pos,
             count(*) OVER (PARTITION BY client_request_id) AS attempts,
             NOT (status_code = 429 OR status_code BETWEEN 500 AND 599) AS terminal
      FROM d),
c AS (SELECT * FROM r WHERE pos <= 3),
p AS (SELECT client_request_id, any_value(attempts) AS attempts,
             min(CASE WHEN terminal THEN pos END) AS tpos, max(pos) AS lpos FROM c GROUP BY 1)
SELECT p.client_request_id, CAST(p.attempts AS BIGINT) AS attempts, c.request_id AS final_request_id,
       c.status_code AS final_status, c.served_entity_id AS final_served_entity_id, c.status_code = 200 AS succeeded
FROM p JOIN c ON c.client_request_id = p.client_request_id AND c.pos = coalesce(p.tpos, p.lpos)
"""


def rate_limit_flags(spark: SparkSession, root: str, by: str = "served_entity_id", calls: int = 10) -> DataFrame:
    """Requests beyond a per-minute call limit, per serving entity (or requester)."""
    return gateway.rate_limit_flags(_log(spark, root), by, calls)


RATE_LIMIT_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT request_id, request_time, served_entity_id FROM gateway_requests)
SELECT request_id, served_entity_id AS key, date_trunc('minute', request_time) AS minute,
       CAST(row_number() OVER w AS INTEGER) AS position, row_number() OVER w > 10 AS over_limit
FROM d WHERE served_entity_id IS NOT NULL
WINDOW w AS (PARTITION BY served_entity_id, date_trunc('minute', request_time) ORDER BY request_time, request_id)
"""


def pii_guard(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose request or response holds an e-mail address or phone number."""
    return gateway.pii_guard(_log(spark, root))


PII_GUARD_SQL = r"""
WITH d AS (SELECT DISTINCT request_id, request, response FROM gateway_requests),
f AS (SELECT request_id,
  coalesce(regexp_matches(request, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
        OR regexp_matches(request, '(\+?\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}')
        OR regexp_matches(request, '\b\d{3}-\d{4}\b'), false) AS i,
  coalesce(regexp_matches(response, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
        OR regexp_matches(response, '(\+?\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}')
        OR regexp_matches(response, '\b\d{3}-\d{4}\b'), false) AS o
  FROM d)
SELECT request_id, i AS blocked_input, o AS blocked_output, i OR o AS blocked,
       CASE WHEN i AND o THEN 'both' WHEN i THEN 'input' WHEN o THEN 'output' END AS reason
FROM f
"""


def gateway_token_cost(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and cost per serving entity."""
    return gateway.token_cost(_log(spark, root), read_table(spark, root, "serving_endpoints"))


GATEWAY_TOKEN_COST_SQL = r"""
WITH d AS (SELECT DISTINCT request_id, served_entity_id, response FROM gateway_requests
           WHERE status_code = 200 AND json_valid(response)),
u AS (SELECT served_entity_id, json_extract(response, '$.usage') AS usage FROM d),
t AS (SELECT served_entity_id, count(*) AS requests,
        sum(coalesce(CAST(json_extract(usage, '$.prompt_tokens') AS BIGINT), 0)) AS prompt_tokens,
        sum(coalesce(CAST(json_extract(usage, '$.completion_tokens') AS BIGINT), 0)) AS completion_tokens
      FROM u WHERE usage IS NOT NULL AND json_type(usage) = 'OBJECT' GROUP BY 1),
c AS (SELECT t.*, (t.prompt_tokens * coalesce(s.input_price_per_1k, 0)
                 + t.completion_tokens * coalesce(s.output_price_per_1k, 0)) / 1000 AS cost
      FROM t JOIN serving_endpoints s ON t.served_entity_id = s.served_entity_id)
SELECT served_entity_id, requests, CAST(prompt_tokens AS BIGINT) AS prompt_tokens,
       CAST(completion_tokens AS BIGINT) AS completion_tokens, CAST(cost AS DOUBLE) AS cost,
       CAST(cost AS DOUBLE) / requests AS cost_per_request
FROM c
"""


def response_payload(spark: SparkSession, root: str) -> DataFrame:
    """Tool-call arguments or text of each successful answer."""
    return gateway.response_payload(_log(spark, root))


RESPONSE_PAYLOAD_SQL = r"""
WITH d AS (SELECT DISTINCT request_id, response FROM gateway_requests
           WHERE status_code = 200 AND json_valid(response)),
m AS (SELECT request_id, json_extract(response, '$.choices[0].message') AS msg FROM d),
c AS (SELECT request_id, CAST(json_extract(msg, '$.tool_calls') AS JSON[]) AS calls,
             json_extract_string(msg, '$.content') AS content FROM m)
SELECT request_id,
  CASE WHEN coalesce(len(calls), 0) > 0 THEN 'tool_calls' ELSE 'text' END AS kind,
  CASE WHEN coalesce(len(calls), 0) > 0
       THEN list_transform(calls, lambda x: json_extract_string(x, '$.function.arguments'))
       WHEN content IS NULL THEN CAST([] AS VARCHAR[]) ELSE [content] END AS payload
FROM c
"""


def split_reasoning(spark: SparkSession, root: str) -> DataFrame:
    """Reasoning summary and final answer of each successful call of a reasoning model."""
    return gateway.split_reasoning(read_table(spark, root, "reasoning_responses"))


def response_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Which fields the logged responses of all models hold, of which types, and in how many responses."""
    tables = [gateway.distinct_requests(read_table(spark, root, name).select("request_id", "response"))
              for name in ("gateway_requests", "reasoning_responses")]
    return field_inventory(tables[0].unionAll(tables[1]), "response")


#: Words that could mark a technical question when choosing generation settings; pass as ``terms``.
TECHNICAL_TERMS = ("api", "endpoint", "error", "migrate", "index", "query", "latency")


def assign_parameters(spark: SparkSession, root: str, terms=()) -> DataFrame:
    """Per request temperature and max_tokens; by default only long questions count as detailed."""
    return gateway.assign_parameters(_log(spark, root), terms)


ASSIGN_PARAMETERS_SQL = r"""
WITH d AS (SELECT DISTINCT request_id, request FROM gateway_requests WHERE json_valid(request)),
u AS (SELECT request_id,
        list_filter(CAST(json_extract(request, '$.messages') AS JSON[]),
                    lambda m: json_extract_string(m, '$.role') = 'user') AS users,
        CAST(json_extract(request, '$.temperature') AS DOUBLE) AS temp,
        CAST(json_extract(request, '$.max_tokens') AS INTEGER) AS mt FROM d),
t AS (SELECT request_id, temp, mt, json_extract_string(users[-1], '$.content') AS text FROM u),
f AS (SELECT request_id, temp, mt,
        coalesce(len(regexp_extract_all(text, '\S+')) > 50, false) AS detailed
      FROM t)
SELECT request_id,
  coalesce(temp, CASE WHEN detailed THEN 0.2 ELSE 0.4 END) AS temperature,
  CAST(coalesce(mt, CASE WHEN detailed THEN 2000 ELSE 800 END) AS INTEGER) AS max_tokens,
  CASE WHEN temp IS NOT NULL AND mt IS NOT NULL THEN 'override' WHEN detailed THEN 'detailed' ELSE 'brief' END
    AS rule
FROM f
"""


#: Default experiment arms and their percentages of requesters.
DEFAULT_ARMS = (("primary", 80.0), ("canary", 20.0))


def traffic_split(spark: SparkSession, root: str, weights=DEFAULT_ARMS, salt: str = "") -> DataFrame:
    """Arm of each requester by repeatable hash bucket."""
    return gateway.traffic_split(_log(spark, root), weights, salt)


TRAFFIC_SPLIT_SQL = """
WITH k AS (SELECT DISTINCT lower(trim(requester)) AS requester_key FROM gateway_requests WHERE requester IS NOT NULL),
b AS (SELECT requester_key,
             CAST(CAST(('0x' || substr(md5(requester_key), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket FROM k)
SELECT requester_key, bucket, CASE WHEN bucket < 80 THEN 'primary' WHEN bucket < 100 THEN 'canary' END AS arm FROM b
"""

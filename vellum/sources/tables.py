"""Declared schemas of the application tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so a file that drifts from
its schema fails at the scan instead of deep inside a query, and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_HITS = "array<struct<doc_uri:string,score:double>>"
_EXPECTATIONS = (
    "struct<expected_facts:array<string>,expected_response:string,guidelines:string,"
    "expected_retrieved_context:array<struct<doc_uri:string>>>"
)
_TOOL_CALLS = "array<struct<call_id:string,name:string,arguments:string>>"

#: Column names and types of every table, as DDL.
SCHEMAS: dict[str, str] = {
    "serving_endpoints": (
        "served_entity_id string, endpoint_name string, entity_name string, provider string, task string, "
        "input_price_per_1k double, output_price_per_1k double, rate_limit_per_min int, created_at timestamp"
    ),
    "gateway_requests": (
        "request_id string, client_request_id string, request_time timestamp, logged_at timestamp, "
        "status_code int, execution_time_ms bigint, served_entity_id string, requester string, attempt int, "
        "request string, response string"
    ),
    "agent_traces": (
        "trace_id string, experiment_id string, app_name string, request_time timestamp, "
        "execution_duration_ms bigint, state string, request string, response string, "
        "tags map<string,string>, input_tokens bigint, output_tokens bigint, exported_at timestamp"
    ),
    "trace_spans": (
        "span_id string, trace_id string, parent_span_id string, name string, span_type string, status string, "
        f"start_time_ms bigint, end_time_ms bigint, model string, input_tokens bigint, output_tokens bigint, hits {_HITS}"
    ),
    "eval_records": (
        f"record_id string, dataset_name string, inputs map<string,string>, expectations {_EXPECTATIONS}, "
        "tags map<string,string>, source_type string, source_id string, created_time timestamp, "
        "last_update_time timestamp"
    ),
    "eval_runs": (
        "run_id string, experiment_id string, run_name string, app_version string, dataset_name string, "
        "started_at timestamp, ended_at timestamp, status string, params map<string,string>"
    ),
    "eval_assessments": (
        "assessment_id string, run_id string, record_id string, trace_id string, scorer string, value string, "
        "score double, rationale string, error string, source_type string, created_at timestamp"
    ),
    "chat_messages": (
        "conv_id bigint, turn int, message_id string, role string, content string, "
        f"tool_calls {_TOOL_CALLS}, tool_call_id string, received_at timestamp"
    ),
    "response_deltas": (
        "item_id string, seq int, event_type string, delta string, ts timestamp, received_at timestamp"
    ),
    "kb_revisions": (
        "doc_uri string, version bigint, title string, content string, updated_at timestamp, is_deleted boolean"
    ),
    "load_samples": (
        "sample_id bigint, endpoint_name string, concurrency int, target_output_tokens int, worker int, "
        "started_at timestamp, prompt_tokens int, completion_tokens int, latency_s double, status_code int"
    ),
    "reasoning_responses": (
        "request_id string, request_time timestamp, served_entity_id string, status_code int, question string, "
        "response string"
    ),
    "text_vectors": "vec_id bigint, kind string, label int, lang string, text string, embedding array<float>",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))

"""Jobs over evaluation records, runs and assessments."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import evaluation as ev
from vellum.operators.chat import first_seen_messages
from vellum.operators.gateway import distinct_requests, split_reasoning
from vellum.plans.traces import TRACE_QUESTION_EXPR
from vellum.session import cut_lineage, ensure_utc, scratch_path
from vellum.sources.tables import read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def _merged(spark: SparkSession, root: str) -> DataFrame:
    return ev.merge_eval_records(_read(spark, root, "eval_records"))


def compared_runs(spark: SparkSession, root: str) -> tuple[str, str]:
    """Default baseline and candidate: the earliest finished v1 run and the earliest finished v2 run."""
    runs = _read(spark, root, "eval_runs").where(F.col("status") == "FINISHED")
    picks = runs.groupBy("app_version").agg(F.min_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
    found = {r["app_version"]: r["run_id"] for r in picks.collect()}
    versions = sorted(found)
    base = found.get("v1", found[versions[0]])
    cand = found.get("v2", found[versions[-1]])
    return base, cand


def write_merged_records(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Merge record versions and write the current dataset table to a new folder ``out``.

    Merging is idempotent: merging the written table again gives the same table.
    """
    _merged(spark, root).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merge_eval_records(spark: SparkSession, root: str) -> DataFrame:
    """Current evaluation records, written as a table under the shared checkpoint folder."""
    return write_merged_records(spark, root, scratch_path(spark, "eval_records"))


MERGE_EVAL_RECORDS_SQL = """
WITH f AS (SELECT record_id, dataset_name, source_type, source_id, created_time, last_update_time,
                  inputs['question'] AS question, inputs['customer_name'] AS customer_name,
                  expectations.expected_facts AS expected_facts, expectations.expected_response AS expected_response,
                  expectations.guidelines AS guidelines,
                  list_transform(expectations.expected_retrieved_context, lambda x: x.doc_uri) AS expected_retrieved_doc_uris,
                  tags['category'] AS category, tags['difficulty'] AS difficulty FROM eval_records)
SELECT record_id,
  arg_max_null(dataset_name, (last_update_time, created_time)) AS dataset_name,
  arg_max_null(question, (last_update_time, created_time)) AS question,
  arg_max_null(customer_name, (last_update_time, created_time)) AS customer_name,
  arg_max(expected_facts, (last_update_time, created_time)) FILTER (WHERE expected_facts IS NOT NULL) AS expected_facts,
  arg_max(expected_response, (last_update_time, created_time)) FILTER (WHERE expected_response IS NOT NULL)
    AS expected_response,
  arg_max(guidelines, (last_update_time, created_time)) FILTER (WHERE guidelines IS NOT NULL) AS guidelines,
  arg_max(expected_retrieved_doc_uris, (last_update_time, created_time))
    FILTER (WHERE expected_retrieved_doc_uris IS NOT NULL) AS expected_retrieved_doc_uris,
  arg_max(category, (last_update_time, created_time)) FILTER (WHERE category IS NOT NULL) AS category,
  arg_max(difficulty, (last_update_time, created_time)) FILTER (WHERE difficulty IS NOT NULL) AS difficulty,
  arg_max_null(source_type, (last_update_time, created_time)) AS source_type,
  arg_max_null(source_id, (last_update_time, created_time)) AS source_id,
  min(created_time) AS created_time, max(last_update_time) AS last_update_time
FROM f GROUP BY record_id
"""


def dataset_composition(spark: SparkSession, root: str) -> DataFrame:
    """Current records per category, difficulty and source."""
    return ev.dataset_composition(_merged(spark, root))


def traces_to_eval_set(spark: SparkSession, root: str, app_name: str = "support-assistant", since=None,
                       days: int = 30) -> DataFrame:
    """Recent successful traces of one application as evaluation records, merged into the dataset table.

    ``since`` defaults to ``days`` before the newest trace. The merged dataset is written
    as a table; merging the same traces again adds no records.
    """
    traces = _read(spark, root, "agent_traces")
    if since is None:
        newest = traces.agg(F.max("request_time")).first()[0]
        since = newest - datetime.timedelta(days=days)
    new = ev.traces_to_eval_records(traces, app_name, since)
    dataset = scratch_path(spark, "eval_dataset")
    existing = _merged(spark, root)
    merged = ev.merge_by_inputs(existing, ev.eval_records_as_flat(new, f"traces.{app_name}"))
    merged.write.mode("errorifexists").parquet(dataset)
    return new


TRACES_TO_EVAL_SET_SQL = """
WITH t AS (SELECT DISTINCT trace_id, app_name, state, request_time, request, response FROM agent_traces),
b AS (SELECT max(request_time) - INTERVAL 30 DAY AS since FROM agent_traces),
q AS (SELECT trace_id, request_time, response, """ + TRACE_QUESTION_EXPR + """ AS question
      FROM t, b WHERE app_name = 'support-assistant' AND state = 'OK' AND request_time >= b.since)
SELECT question, arg_max(response, (request_time, trace_id)) AS expected_response,
       arg_max(trace_id, (request_time, trace_id)) AS source_trace_id, max(request_time) AS request_time
FROM q WHERE question IS NOT NULL AND response IS NOT NULL GROUP BY question
"""


def conversation_eval_set(spark: SparkSession, root: str) -> DataFrame:
    """Question and answer records from chat histories."""
    return ev.conversation_eval_set(first_seen_messages(_read(spark, root, "chat_messages")))


CONVERSATION_EVAL_SET_SQL = """
WITH m AS (SELECT * FROM chat_messages
           QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, turn) = 1),
q AS (SELECT conv_id, turn, message_id, content FROM m WHERE role = 'user' AND content IS NOT NULL),
nxt AS (SELECT q.conv_id, q.turn, q.content AS question,
          (SELECT min(u.turn) FROM m u WHERE u.conv_id = q.conv_id AND u.role = 'user' AND u.turn > q.turn) AS stop
        FROM q),
a AS (SELECT n.conv_id, n.turn, n.question, arg_min(m.content, (m.turn, m.message_id)) AS expected_response
      FROM nxt n JOIN m ON m.conv_id = n.conv_id AND m.role = 'assistant' AND m.content IS NOT NULL
        AND m.turn > n.turn AND (n.stop IS NULL OR m.turn < n.stop)
      GROUP BY 1, 2, 3)
SELECT conv_id, turn, question, expected_response FROM a
"""


def metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and scorer statistics plus an overall mean."""
    return ev.metric_summary(_read(spark, root, "eval_assessments"))


_LATEST = """
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, record_id, scorer
                                    ORDER BY created_at DESC, assessment_id DESC) AS rn
                          FROM eval_assessments WHERE error IS NULL AND score IS NOT NULL) WHERE rn = 1)
"""

METRIC_SUMMARY_SQL = "WITH " + _LATEST + """,
m AS (SELECT run_id, scorer, avg(score) AS mean FROM latest GROUP BY 1, 2)
SELECT run_id, scorer, count(*) AS n, avg(score) AS mean, var_pop(score) AS var_pop, min(score) AS min, max(score) AS max
FROM latest GROUP BY run_id, scorer
UNION ALL
SELECT run_id, 'overall', NULL, (coalesce(max(mean) FILTER (WHERE scorer = 'correctness'), 0)
  + coalesce(max(mean) FILTER (WHERE scorer = 'relevance_to_query'), 0)
  + coalesce(max(mean) FILTER (WHERE scorer = 'groundedness'), 0)
  + coalesce(max(mean) FILTER (WHERE scorer = 'safety'), 0)
  + coalesce(max(mean) FILTER (WHERE scorer = 'guidelines'), 0)) / 5.0, NULL, NULL, NULL
FROM m GROUP BY run_id
"""


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Correctness failures and weak-quality flags per run."""
    return ev.failure_report(_read(spark, root, "eval_assessments"))


FAILURE_REPORT_SQL = "WITH " + _LATEST + """
SELECT run_id, count(*) FILTER (WHERE scorer = 'correctness') AS judged,
       count(*) FILTER (WHERE scorer = 'correctness' AND score < 0.5) AS failures,
       CAST(count(*) FILTER (WHERE scorer = 'correctness' AND score < 0.5) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE scorer = 'correctness'), 0) AS failure_rate,
       coalesce(avg(score) FILTER (WHERE scorer = 'correctness') < 0.7, false) AS low_correctness,
       coalesce(avg(score) FILTER (WHERE scorer = 'relevance_to_query') < 0.7, false) AS low_relevance,
       coalesce(avg(score) FILTER (WHERE scorer = 'groundedness') < 0.8, false) AS low_groundedness
FROM latest GROUP BY run_id
"""


def scores_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per run, category and scorer."""
    return ev.scores_by_category(_read(spark, root, "eval_assessments"), _merged(spark, root))


def attach_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each assessment with its record's category and difficulty."""
    return ev.attach_metadata(_read(spark, root, "eval_assessments"), _merged(spark, root))


def compare_runs(spark: SparkSession, root: str, run_a: str | None = None, run_b: str | None = None) -> DataFrame:
    """Change of each quality mean between a baseline and a candidate run."""
    if run_a is None or run_b is None:
        run_a, run_b = compared_runs(spark, root)
    return ev.compare_runs(_read(spark, root, "eval_assessments"), run_a, run_b)


def find_regressions(spark: SparkSession, root: str, run_a: str | None = None, run_b: str | None = None,
                     report_dir: str | None = None) -> DataFrame:
    """Records that went from yes to no between two runs; their number per scorer is written to ``report_dir/counts``."""
    if run_a is None or run_b is None:
        run_a, run_b = compared_runs(spark, root)
    found = cut_lineage(ev.find_regressions(_read(spark, root, "eval_assessments"), run_a, run_b))
    ev.regression_counts(found).write.mode("errorifexists").parquet(f"{report_dir or scratch_path(spark, 'regressions')}/counts")
    return found


def pair_runs(spark: SparkSession, root: str, run_v1: str | None = None, run_v2: str | None = None) -> DataFrame:
    """Two runs' assessments side by side."""
    if run_v1 is None or run_v2 is None:
        run_v1, run_v2 = compared_runs(spark, root)
    return ev.pair_runs(_read(spark, root, "eval_assessments"), run_v1, run_v2)


def sample_for_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable per-scorer samples of traces."""
    return ev.sample_for_scoring(_read(spark, root, "agent_traces"))


SAMPLE_FOR_SCORING_SQL = """
WITH t AS (SELECT DISTINCT trace_id FROM agent_traces),
p AS (SELECT trace_id, unnest(['correctness', 'relevance_to_query', 'groundedness', 'safety', 'guidelines']) AS scorer
      FROM t)
SELECT trace_id, scorer FROM p
WHERE (CAST(('0x' || substr(md5(scorer || ':' || trace_id), 1, 8)) AS UBIGINT) % 10000) / 10000.0
      < CASE scorer WHEN 'safety' THEN 1.0 WHEN 'groundedness' THEN 0.2 ELSE 0.1 END
"""


def monitoring_report(spark: SparkSession, root: str) -> DataFrame:
    """Share scored and mean score per scorer, with review flags."""
    return ev.monitoring_report(_read(spark, root, "agent_traces"), _read(spark, root, "eval_assessments"))


MONITORING_REPORT_SQL = """
WITH t AS (SELECT DISTINCT trace_id FROM agent_traces),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, scorer
                                ORDER BY created_at DESC, assessment_id DESC) AS rn
                     FROM eval_assessments WHERE trace_id IS NOT NULL AND score IS NOT NULL) WHERE rn = 1
      AND trace_id IN (SELECT trace_id FROM t))
SELECT scorer, count(*) AS scored_traces, count(*) / (SELECT count(*) FROM t) AS share_scored, avg(score) AS mean_score,
       coalesce((scorer = 'groundedness' AND avg(score) < 0.8) OR (scorer = 'relevance_to_query' AND avg(score) < 0.7),
                false) AS needs_review
FROM f GROUP BY scorer
"""


def pivot_feedback(spark: SparkSession, root: str) -> DataFrame:
    """One row per scored trace, one column per judge."""
    return ev.pivot_feedback(_read(spark, root, "eval_assessments"))


PIVOT_FEEDBACK_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, scorer
                                ORDER BY created_at DESC, assessment_id DESC) AS rn
                     FROM eval_assessments WHERE trace_id IS NOT NULL AND score IS NOT NULL
                       AND scorer IN ('correctness', 'relevance_to_query', 'groundedness', 'safety', 'guidelines'))
           WHERE rn = 1)
SELECT trace_id, max(score) FILTER (WHERE scorer = 'correctness') AS correctness,
       max(score) FILTER (WHERE scorer = 'relevance_to_query') AS relevance_to_query,
       max(score) FILTER (WHERE scorer = 'groundedness') AS groundedness,
       max(score) FILTER (WHERE scorer = 'safety') AS safety,
       max(score) FILTER (WHERE scorer = 'guidelines') AS guidelines
FROM f GROUP BY trace_id
"""


def score_retrieval(spark: SparkSession, root: str) -> DataFrame:
    """Retrieval recall and precision of traced records."""
    return ev.score_retrieval(_merged(spark, root), _read(spark, root, "trace_spans"))


SCORE_RETRIEVAL_SQL = """
WITH r AS (SELECT record_id,
             arg_max(source_type, (last_update_time, created_time)) AS source_type,
             arg_max_null(source_id, (last_update_time, created_time)) AS source_id,
             arg_max(list_transform(expectations.expected_retrieved_context, lambda x: x.doc_uri),
                     (last_update_time, created_time))
               FILTER (WHERE expectations.expected_retrieved_context IS NOT NULL) AS uris
           FROM eval_records GROUP BY record_id),
c AS (SELECT * FROM r WHERE source_type = 'TRACE' AND source_id IS NOT NULL AND len(uris) > 0),
e AS (SELECT DISTINCT record_id, source_id, unnest(uris) AS uri FROM c),
s AS (SELECT DISTINCT trace_id, unnest(hits).doc_uri AS uri FROM
        (SELECT DISTINCT span_id, trace_id, hits FROM trace_spans WHERE span_type = 'RETRIEVER')),
ne AS (SELECT record_id, count(*) AS n FROM e WHERE uri IS NOT NULL GROUP BY 1),
nr AS (SELECT trace_id, count(*) AS n FROM s WHERE uri IS NOT NULL GROUP BY 1),
h AS (SELECT e.record_id, count(*) AS n FROM e JOIN s ON e.source_id = s.trace_id AND e.uri = s.uri GROUP BY 1)
SELECT c.record_id, CAST(coalesce(ne.n, 0) AS INTEGER) AS expected, CAST(coalesce(nr.n, 0) AS INTEGER) AS retrieved,
       CASE WHEN coalesce(ne.n, 0) > 0 THEN coalesce(h.n, 0) / ne.n END AS recall,
       CASE WHEN coalesce(nr.n, 0) > 0 THEN coalesce(h.n, 0) / nr.n END AS "precision"
FROM c LEFT JOIN ne ON c.record_id = ne.record_id LEFT JOIN nr ON c.source_id = nr.trace_id
LEFT JOIN h ON c.record_id = h.record_id
"""


#: Current records with category and difficulty as their merged tags leave them.
_MERGED_TAGS_SQL = """
merged AS (SELECT record_id,
             coalesce(arg_max(tags['category'], (last_update_time, created_time))
                      FILTER (WHERE tags['category'] IS NOT NULL), 'unknown') AS category,
             coalesce(arg_max(tags['difficulty'], (last_update_time, created_time))
                      FILTER (WHERE tags['difficulty'] IS NOT NULL), 'unknown') AS difficulty,
             arg_max(source_type, (last_update_time, created_time)) AS source_type
           FROM eval_records GROUP BY record_id)"""

#: The default baseline and candidate runs: the earliest finished v1 run and the earliest finished v2 run.
_RUNS_SQL = """
runs AS (SELECT arg_min(run_id, (started_at, run_id)) FILTER (WHERE app_version = 'v1') AS run_a,
                arg_min(run_id, (started_at, run_id)) FILTER (WHERE app_version = 'v2') AS run_b
         FROM eval_runs WHERE status = 'FINISHED')"""

ATTACH_METADATA_SQL = f"""
WITH {_MERGED_TAGS_SQL}
SELECT a.assessment_id, a.run_id, a.record_id, a.scorer, coalesce(m.category, 'unknown') AS category,
       coalesce(m.difficulty, 'unknown') AS difficulty
FROM eval_assessments a LEFT JOIN merged m ON a.record_id = m.record_id
"""

DATASET_COMPOSITION_SQL = f"""
WITH {_MERGED_TAGS_SQL}
SELECT 'category' AS dimension, category AS value, count(*) AS records FROM merged GROUP BY 2
UNION ALL SELECT 'difficulty', difficulty, count(*) FROM merged GROUP BY 2
UNION ALL SELECT 'source_type', source_type, count(*) FROM merged GROUP BY 2
"""

SCORES_BY_CATEGORY_SQL = f"""
WITH {_MERGED_TAGS_SQL},
s AS (SELECT * FROM eval_assessments WHERE error IS NULL AND score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY run_id, record_id, scorer
                                 ORDER BY created_at DESC, assessment_id DESC) = 1)
SELECT s.run_id, coalesce(m.category, 'unknown') AS category, s.scorer, count(*) AS n,
       round_even(avg(s.score), 3) AS mean
FROM s LEFT JOIN merged m ON s.record_id = m.record_id GROUP BY 1, 2, 3
"""

COMPARE_RUNS_SQL = f"""
WITH {_RUNS_SQL},
s AS (SELECT e.* FROM eval_assessments e, runs WHERE e.error IS NULL AND e.score IS NOT NULL
        AND e.run_id IN (runs.run_a, runs.run_b) AND NOT starts_with(e.scorer, 'agent/')
      QUALIFY row_number() OVER (PARTITION BY run_id, record_id, scorer
                                 ORDER BY created_at DESC, assessment_id DESC) = 1),
per AS (SELECT scorer, avg(score) FILTER (WHERE run_id = runs.run_a) AS mean_a,
               avg(score) FILTER (WHERE run_id = runs.run_b) AS mean_b FROM s, runs GROUP BY scorer),
q AS (SELECT * FROM (VALUES ('correctness'), ('relevance_to_query'), ('groundedness'), ('safety'), ('guidelines'))
      t(scorer)),
overall AS (SELECT 'overall' AS scorer, sum(coalesce(per.mean_a, 0)) / 5 AS mean_a,
                   sum(coalesce(per.mean_b, 0)) / 5 AS mean_b FROM q LEFT JOIN per ON q.scorer = per.scorer),
b AS (SELECT * FROM per UNION ALL SELECT * FROM overall)
SELECT scorer, mean_a, mean_b, mean_b - mean_a AS change, mean_b - mean_a >= 0 AS improved FROM b
"""

FIND_REGRESSIONS_SQL = f"""
WITH {_RUNS_SQL},
s AS (SELECT e.* FROM eval_assessments e, runs WHERE e.error IS NULL AND e.run_id IN (runs.run_a, runs.run_b)
        AND e.scorer IN ('correctness', 'relevance_to_query', 'groundedness', 'safety', 'guidelines')
      QUALIFY row_number() OVER (PARTITION BY run_id, record_id, scorer
                                 ORDER BY created_at DESC, assessment_id DESC) = 1)
SELECT a.record_id, a.scorer, a.rationale AS rationale_a, b.rationale AS rationale_b
FROM runs, s a JOIN s b ON a.record_id = b.record_id AND a.scorer = b.scorer
WHERE a.run_id = runs.run_a AND b.run_id = runs.run_b
  AND lower(trim(a.value)) = 'yes' AND lower(trim(b.value)) = 'no'
"""

PAIR_RUNS_SQL = f"""
WITH {_RUNS_SQL},
s AS (SELECT e.* FROM eval_assessments e, runs WHERE e.run_id IN (runs.run_a, runs.run_b)
      QUALIFY row_number() OVER (PARTITION BY run_id, record_id, scorer
                                 ORDER BY created_at DESC, assessment_id DESC) = 1)
SELECT a.record_id, a.scorer, a.value AS value_v1, b.value AS value_v2, a.score AS score_v1, b.score AS score_v2,
       a.rationale AS rationale_v1, b.rationale AS rationale_v2, a.error AS error_v1, b.error AS error_v2
FROM runs, s a JOIN s b ON a.record_id = b.record_id AND a.scorer = b.scorer
WHERE a.run_id = runs.run_a AND b.run_id = runs.run_b
"""


def reasoning_eval_set(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation records from a reasoning model's calls: its questions as inputs and its final answers as outputs."""
    log = distinct_requests(read_table(spark, root, "reasoning_responses"))
    answered = split_reasoning(log).join(log.select("request_id", "question"), "request_id").where("answer is not null")
    return ev.build_eval_set(answered, ["question"], outputs="answer")

"""Evaluation datasets, assessments and run comparison.

Records arrive as versions from several curation passes; assessments can be re-scored.
Both are resolved with ``max_by`` aggregates over an explicit version order, which
combine on the map side. Per-run and per-scorer figures are single aggregates; two runs
are compared with one conditional aggregate instead of a self-join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.hashing import md5_prefix_int
from vellum.operators.traces import distinct_spans, distinct_traces, trace_question

#: The yes/no quality judges whose means make up a run's overall score.
QUALITY_SCORERS = ("correctness", "relevance_to_query", "groundedness", "safety", "guidelines")
#: Default share of traces sampled per scorer for online scoring; other scorers use DEFAULT_RATE.
SAMPLE_RATES = {"safety": 1.0, "groundedness": 0.2}
DEFAULT_RATE = 0.1


# --------------------------------------------------------------------------- records

def merge_eval_records(records: DataFrame) -> DataFrame:
    """One current record per record_id: newest fields win, expectation fields newest non-null.

    Versions are ordered by (last_update_time, created_time). The result has the flat
    record layout, so merging it again with itself changes nothing.
    """
    e = F.col("expectations")
    flat = records.select(
        "record_id", "dataset_name", "source_type", "source_id", "created_time", "last_update_time",
        F.col("inputs").getItem("question").alias("question"),
        F.col("inputs").getItem("customer_name").alias("customer_name"),
        e["expected_facts"].alias("expected_facts"),
        e["expected_response"].alias("expected_response"),
        e["guidelines"].alias("guidelines"),
        F.transform(e["expected_retrieved_context"], lambda x: x["doc_uri"]).alias("expected_retrieved_doc_uris"),
        F.col("tags").getItem("category").alias("category"),
        F.col("tags").getItem("difficulty").alias("difficulty"),
    )
    return merge_flat_records(flat)


#: Fields of a flat evaluation record that take the newest non-null value on merge.
_NEWEST_NON_NULL = ("expected_facts", "expected_response", "guidelines", "expected_retrieved_doc_uris",
                    "category", "difficulty")
_NEWEST = ("dataset_name", "question", "customer_name", "source_type", "source_id", "last_update_time")


def merge_flat_records(flat: DataFrame) -> DataFrame:
    """Merge versions of flat evaluation records by record_id (see :func:`merge_eval_records`)."""
    order = F.struct("last_update_time", "created_time")
    aggs = [F.max_by(F.col(c), order).alias(c) for c in _NEWEST]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in _NEWEST_NON_NULL]
    aggs.append(F.min("created_time").alias("created_time"))
    out = flat.groupBy("record_id").agg(*aggs)
    return out.select(
        "record_id", "dataset_name", "question", "customer_name", "expected_facts", "expected_response",
        "guidelines", "expected_retrieved_doc_uris", "category", "difficulty", "source_type", "source_id",
        "created_time", "last_update_time")


def record_metadata(merged: DataFrame) -> DataFrame:
    """record_id with category and difficulty, 'unknown' when missing."""
    return merged.select("record_id", F.coalesce("category", F.lit("unknown")).alias("category"),
                         F.coalesce("difficulty", F.lit("unknown")).alias("difficulty"))


def dataset_composition(merged: DataFrame) -> DataFrame:
    """Current records per category, difficulty and source, missing values as 'unknown'."""
    meta = merged.select(F.coalesce("category", F.lit("unknown")).alias("category"),
                         F.coalesce("difficulty", F.lit("unknown")).alias("difficulty"),
                         F.coalesce("source_type", F.lit("unknown")).alias("source_type"))
    long = meta.unpivot([], ["category", "difficulty", "source_type"], "dimension", "value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("records"))


def merge_records(dataset: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert flat records into a flat dataset by record_id; the newer version's fields win.

    Both sides have the columns of :func:`merge_flat_records`; a record's newest non-null
    value of each expectation field is kept, so merging the same records again changes nothing.
    """
    return merge_flat_records(dataset.unionByName(new))


def merge_by_inputs(dataset: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert flat records into a flat dataset by their inputs, question and customer.

    A stored record keeps its id and creation time, and takes every non-null field of the new
    record with the same inputs, whatever their times. Records without a match stay or are added.
    """
    same = (F.col("d.question").eqNullSafe(F.col("n.question")) & F.col("d.customer_name").eqNullSafe(F.col("n.customer_name")))
    stored_first = {"record_id", "created_time"}
    merged = [F.coalesce(*(F.col(f"{side}.{c}") for side in ("dn" if c in stored_first else "nd"))).alias(c) for c in dataset.columns]
    return dataset.alias("d").join(new.alias("n"), same, "full").select(*merged)


#: Expectation fields of an evaluation record and their types.
EXPECTATION_FIELDS = {"expected_response": "string", "expected_facts": "array<string>", "guidelines": "string"}


def build_eval_set(df: DataFrame, inputs: Sequence[str], outputs: str | None = None,
                   expectations: dict[str, str] | None = None) -> DataFrame:
    """Reshape flat columns into evaluation records.

    ``inputs`` columns become the ``inputs`` map (values as text) and the record id is the
    SHA-256 of that map as JSON; ``outputs`` names an optional answer column; ``expectations``
    maps expectation fields (expected_response, expected_facts, guidelines) to columns.
    """
    pairs = [x for name in inputs for x in (F.lit(name), F.col(name).cast("string"))]
    inputs_map = F.create_map(*pairs)
    chosen = expectations or {}
    exp = F.struct(*[(F.col(chosen[f]) if f in chosen else F.lit(None)).cast(t).alias(f)
                     for f, t in EXPECTATION_FIELDS.items()])
    out = F.col(outputs).cast("string") if outputs else F.lit(None).cast("string")
    return df.select(F.sha2(F.to_json(inputs_map), 256).alias("record_id"), inputs_map.alias("inputs"),
                     out.alias("outputs"), exp.alias("expectations"))


def question_record_id(question: Column) -> Column:
    """Record id of a question-only input: SHA-256 of the inputs map as JSON."""
    return F.sha2(F.to_json(F.create_map(F.lit("question"), question)), 256)


def traces_to_eval_records(traces: DataFrame, app_name: str, since) -> DataFrame:
    """Recent successful traces of one application as (question, expected answer) records.

    One record per distinct question: the latest trace, then the largest trace_id, wins.
    """
    # Filters run before copies are removed (copies are exact), so they reach the scan.
    t = traces.where((F.col("app_name") == app_name) & (F.col("state") == "OK")
                     & (F.col("request_time") >= F.lit(since).cast("timestamp")))
    t = distinct_traces(t.select("trace_id", "request_time", "response", trace_question().alias("question"))) \
        .where(F.col("question").isNotNull() & F.col("response").isNotNull())
    best = F.max_by(F.struct("response", "trace_id", "request_time"), F.struct("request_time", "trace_id"))
    return t.groupBy("question").agg(best.alias("b")).select(
        "question", F.col("b.response").alias("expected_response"), F.col("b.trace_id").alias("source_trace_id"),
        F.col("b.request_time").alias("request_time"))


def eval_records_as_flat(new: DataFrame, dataset_name: str) -> DataFrame:
    """Flat evaluation records for :func:`traces_to_eval_records` output."""
    return new.select(
        question_record_id(F.col("question")).alias("record_id"), F.lit(dataset_name).alias("dataset_name"),
        "question", F.lit(None).cast("string").alias("customer_name"),
        F.lit(None).cast("array<string>").alias("expected_facts"), "expected_response",
        F.lit(None).cast("string").alias("guidelines"),
        F.lit(None).cast("array<string>").alias("expected_retrieved_doc_uris"),
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("difficulty"),
        F.lit("TRACE").alias("source_type"), F.col("source_trace_id").alias("source_id"),
        F.col("request_time").alias("created_time"), F.col("request_time").alias("last_update_time"),
    )


def conversation_eval_set(messages: DataFrame) -> DataFrame:
    """Each user question paired with the first later assistant answer before the next user message.

    Works on first-seen messages. Each answer learns the turn of the user message before
    it with a running window per conversation; the earliest answer per user turn wins.
    """
    m = messages.select("conv_id", "turn", "message_id", "role", "content")
    w = Window.partitionBy("conv_id").orderBy("turn", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = m.withColumn("_user_turn", F.max(F.when(F.col("role") == "user", F.col("turn"))).over(w))
    answers = (with_prev.where((F.col("role") == "assistant") & F.col("content").isNotNull()
                               & F.col("_user_turn").isNotNull())
               .groupBy("conv_id", "_user_turn")
               .agg(F.min_by("content", F.struct("turn", "message_id")).alias("expected_response")))
    questions = m.where((F.col("role") == "user") & F.col("content").isNotNull()).select(
        "conv_id", "turn", F.col("content").alias("question"))
    return questions.join(answers, (questions.conv_id == answers.conv_id) & (questions.turn == answers._user_turn)) \
        .select(questions.conv_id, questions.turn, "question", "expected_response")


# --------------------------------------------------------------------------- assessments

def latest_assessments(assessments: DataFrame, keys: Sequence[str] = ("run_id", "record_id", "scorer"),
                       scored_only: bool = True) -> DataFrame:
    """One assessment per key: the latest created_at, then the largest assessment_id.

    With ``scored_only`` only rows with a null error and a non-null score take part.
    """
    a = assessments
    if scored_only:
        a = a.where(F.col("error").isNull() & F.col("score").isNotNull())
    cols = [c for c in a.columns if c not in keys]
    pick = F.max_by(F.struct(*cols), F.struct("created_at", "assessment_id"))
    return a.groupBy(*keys).agg(pick.alias("_a")).select(*keys, *[F.col("_a")[c].alias(c) for c in cols])


def _overall(means_by_scorer: dict[str, Column]) -> Column:
    total = None
    for s in QUALITY_SCORERS:
        m = F.coalesce(means_by_scorer[s], F.lit(0.0))
        total = m if total is None else total + m
    return total / F.lit(float(len(QUALITY_SCORERS)))


def metric_summary(assessments: DataFrame) -> DataFrame:
    """Per run and scorer: n, mean, population variance, min and max; plus an overall mean per run."""
    a = latest_assessments(assessments)
    per = a.groupBy("run_id", "scorer").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"), F.var_pop("score").alias("var_pop"),
        F.min("score").alias("min"), F.max("score").alias("max"))
    means = {s: F.avg(F.when(F.col("scorer") == s, F.col("score"))) for s in QUALITY_SCORERS}
    overall = a.groupBy("run_id").agg(_overall(means).alias("mean")).select(
        "run_id", F.lit("overall").alias("scorer"), F.lit(None).cast("bigint").alias("n"), "mean",
        F.lit(None).cast("double").alias("var_pop"), F.lit(None).cast("double").alias("min"),
        F.lit(None).cast("double").alias("max"))
    return per.unionByName(overall)


def failure_report(assessments: DataFrame) -> DataFrame:
    """Per run: correctness failures and rate, and flags for weak correctness, relevance, groundedness."""
    a = latest_assessments(assessments)

    def mean(s: str) -> Column:
        return F.avg(F.when(F.col("scorer") == s, F.col("score")))

    correct = F.col("scorer") == "correctness"
    out = a.groupBy("run_id").agg(
        F.count_if(correct).alias("judged"),
        F.count_if(correct & (F.col("score") < 0.5)).alias("failures"),
        mean("correctness").alias("_c"), mean("relevance_to_query").alias("_r"), mean("groundedness").alias("_g"))
    return out.select(
        "run_id", "judged", "failures",
        F.try_divide(F.col("failures").cast("double"), F.col("judged")).alias("failure_rate"),
        F.coalesce(F.col("_c") < 0.7, F.lit(False)).alias("low_correctness"),
        F.coalesce(F.col("_r") < 0.7, F.lit(False)).alias("low_relevance"),
        F.coalesce(F.col("_g") < 0.8, F.lit(False)).alias("low_groundedness"))


def attach_metadata(assessments: DataFrame, merged: DataFrame) -> DataFrame:
    """Each assessment with its record's category and difficulty ('unknown' when missing)."""
    meta = record_metadata(merged)
    return assessments.select("assessment_id", "run_id", "record_id", "scorer").join(
        meta, "record_id", "left").select(
        "assessment_id", "run_id", "record_id", "scorer",
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce("difficulty", F.lit("unknown")).alias("difficulty"))


def scores_by_category(assessments: DataFrame, merged: DataFrame) -> DataFrame:
    """Mean score per run, record category and scorer, rounded half-even to 3 places."""
    a = latest_assessments(assessments).select("run_id", "record_id", "scorer", "score")
    meta = record_metadata(merged).select("record_id", "category")
    return (a.join(meta, "record_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("unknown")))
            .groupBy("run_id", "category", "scorer")
            .agg(F.count(F.lit(1)).alias("n"), F.bround(F.avg("score"), 3).alias("mean")))


def compare_runs(assessments: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Change in each scorer's mean from baseline run_a to candidate run_b, plus the overall mean."""
    a = latest_assessments(assessments.where(F.col("run_id").isin(run_a, run_b))) \
        .where(~F.col("scorer").startswith("agent/"))
    in_a, in_b = F.col("run_id") == run_a, F.col("run_id") == run_b
    per = a.groupBy("scorer").agg(F.avg(F.when(in_a, F.col("score"))).alias("mean_a"),
                                  F.avg(F.when(in_b, F.col("score"))).alias("mean_b"))
    overall = a.agg(
        _overall({s: F.avg(F.when(in_a & (F.col("scorer") == s), F.col("score"))) for s in QUALITY_SCORERS})
        .alias("mean_a"),
        _overall({s: F.avg(F.when(in_b & (F.col("scorer") == s), F.col("score"))) for s in QUALITY_SCORERS})
        .alias("mean_b"),
    ).select(F.lit("overall").alias("scorer"), "mean_a", "mean_b")
    both = per.unionByName(overall)
    change = F.col("mean_b") - F.col("mean_a")
    return both.select("scorer", "mean_a", "mean_b", change.alias("change"), (change >= 0).alias("improved"))


def find_regressions(assessments: DataFrame, run_a: str, run_b: str,
                     scorers: Sequence[str] = QUALITY_SCORERS) -> DataFrame:
    """(record, scorer) pairs judged 'yes' in run_a and 'no' in run_b, with both rationales."""
    a = assessments.where(F.col("error").isNull() & F.col("run_id").isin(run_a, run_b)
                          & F.col("scorer").isin(*scorers))
    latest = latest_assessments(a, scored_only=False)
    verdict = F.lower(F.trim("value"))
    pairs = latest.groupBy("record_id", "scorer").agg(
        F.max(F.when((F.col("run_id") == run_a) & (verdict == "yes"), F.struct("rationale"))).alias("_a"),
        F.max(F.when((F.col("run_id") == run_b) & (verdict == "no"), F.struct("rationale"))).alias("_b"))
    return pairs.where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).select(
        "record_id", "scorer", F.col("_a.rationale").alias("rationale_a"), F.col("_b.rationale").alias("rationale_b"))


def regression_counts(regressions: DataFrame) -> DataFrame:
    """Number of regressions per scorer."""
    return regressions.groupBy("scorer").agg(F.count(F.lit(1)).alias("regressions"))


def pair_runs(assessments: DataFrame, run_v1: str, run_v2: str) -> DataFrame:
    """Two runs' latest assessments of the same record and scorer, side by side."""
    latest = latest_assessments(assessments.where(F.col("run_id").isin(run_v1, run_v2)), scored_only=False)
    fields = ("value", "score", "rationale", "error")

    def side(run: str, suffix: str) -> DataFrame:
        return latest.where(F.col("run_id") == run).select(
            "record_id", "scorer", *[F.col(f).alias(f"{f}_{suffix}") for f in fields])

    joined = side(run_v1, "v1").join(side(run_v2, "v2"), ["record_id", "scorer"], "inner")
    return joined.select("record_id", "scorer", *[f"{f}_{s}" for f in fields for s in ("v1", "v2")])


# --------------------------------------------------------------------------- monitoring

def sample_pairs(df: DataFrame, scorers: Sequence[str], rates: Mapping[str, float],
                 default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Rows of ``df`` paired with each scorer that samples them: MD5 of 'scorer:trace_id' against its rate.

    Row-local (no shuffle), so it also runs on a stream.
    """
    pairs = df.withColumn("scorer", F.explode(F.array(*[F.lit(s) for s in scorers])))
    rate = F.lit(default_rate)
    for s, r in rates.items():
        rate = F.when(F.col("scorer") == s, F.lit(r)).otherwise(rate)
    h = md5_prefix_int(F.concat(F.col("scorer"), F.lit(":"), F.col("trace_id")))
    return pairs.where(F.pmod(h, F.lit(10000)) / 10000.0 < rate)


def sample_for_scoring(traces: DataFrame, scorers: Sequence[str] = QUALITY_SCORERS,
                       rates: Mapping[str, float] | None = None, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Repeatable per-scorer samples of traces: all for safety, a fifth for groundedness, a tenth otherwise."""
    rates = dict(SAMPLE_RATES if rates is None else rates)
    ids = distinct_traces(traces.select("trace_id"))
    return sample_pairs(ids, scorers, rates, default_rate).select("trace_id", "scorer")


def latest_trace_feedback(assessments: DataFrame) -> DataFrame:
    """One score per (trace_id, scorer): the latest non-null score of an assessment tied to a trace."""
    a = assessments.where(F.col("trace_id").isNotNull() & F.col("score").isNotNull())
    pick = F.max_by(F.col("score"), F.struct("created_at", "assessment_id"))
    return a.groupBy("trace_id", "scorer").agg(pick.alias("score"))


def pivot_feedback(assessments: DataFrame, scorers: Sequence[str] = QUALITY_SCORERS) -> DataFrame:
    """One row per scored trace and one score column per judge."""
    fb = latest_trace_feedback(assessments.where(F.col("scorer").isin(*scorers)))
    return fb.groupBy("trace_id").pivot("scorer", list(scorers)).agg(F.first("score")).select(
        "trace_id", *[F.col(s).cast("double").alias(s) for s in scorers])


def monitoring_report(traces: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per scorer: traces scored, share of all traces, mean score and a review flag."""
    ids = distinct_traces(traces.select("trace_id"))
    total = ids.count()
    fb = latest_trace_feedback(assessments).join(ids, "trace_id", "left_semi")
    out = fb.groupBy("scorer").agg(F.count(F.lit(1)).alias("scored_traces"), F.avg("score").alias("mean_score"))
    review = (((F.col("scorer") == "groundedness") & (F.col("mean_score") < 0.8))
              | ((F.col("scorer") == "relevance_to_query") & (F.col("mean_score") < 0.7)))
    return out.select("scorer", "scored_traces",
                      F.try_divide(F.col("scored_traces"), F.lit(float(total))).alias("share_scored"),
                      "mean_score", F.coalesce(review, F.lit(False)).alias("needs_review"))


# --------------------------------------------------------------------------- retrieval

def score_retrieval(merged: DataFrame, spans: DataFrame) -> DataFrame:
    """Recall and precision of each traced record's retrieved documents against its expected ones.

    Sets are built by exploding and de-duplicating (record, uri) and (trace, uri) pairs and
    intersected with a join, so no trace's hits are gathered into one list.
    """
    recs = merged.where((F.col("source_type") == "TRACE") & F.col("source_id").isNotNull()
                        & (F.size("expected_retrieved_doc_uris") > 0)).select(
        "record_id", "source_id", "expected_retrieved_doc_uris")
    expected = recs.select("record_id", "source_id", F.explode("expected_retrieved_doc_uris").alias("uri")) \
        .where(F.col("uri").isNotNull()).distinct()
    retrieved = (distinct_spans(spans, "span_type", "hits").where(F.col("span_type") == "RETRIEVER")
                 .select(F.col("trace_id").alias("source_id"), F.explode("hits").alias("h"))
                 .select("source_id", F.col("h.doc_uri").alias("uri")).where(F.col("uri").isNotNull()).distinct())
    n_expected = expected.groupBy("record_id").agg(F.count(F.lit(1)).alias("expected"))
    n_retrieved = retrieved.groupBy("source_id").agg(F.count(F.lit(1)).alias("retrieved"))
    hits = expected.join(retrieved, ["source_id", "uri"]).groupBy("record_id").agg(F.count(F.lit(1)).alias("_hit"))
    out = (recs.select("record_id", "source_id")
           .join(n_expected, "record_id", "left").join(n_retrieved, "source_id", "left").join(hits, "record_id", "left"))
    e = F.coalesce("expected", F.lit(0))
    r = F.coalesce("retrieved", F.lit(0))
    h = F.coalesce("_hit", F.lit(0)).cast("double")
    return out.select("record_id", e.cast("int").alias("expected"), r.cast("int").alias("retrieved"),
                      F.try_divide(h, e).alias("recall"), F.try_divide(h, r).alias("precision"))

"""Batch inference: retries, stored-once results, structured output and tools."""

import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from vellum.operators import inference as inf


# The test models below are shipped to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Flaky:
    """Fails the first call for each prompt, then echoes it."""

    def __init__(self):
        self.seen = set()

    def __call__(self, prompt):
        if prompt == "boom":
            raise ValueError("bad prompt")
        if prompt not in self.seen:
            self.seen.add(prompt)
            raise TimeoutError("try again")
        return prompt.upper()


def test_retries_and_errors(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "boom"), ("c", None)], "id string, p string")
    out = {r["key"]: r for r in inf.batch_infer(df, "id", F.col("p"), model=Flaky(), backoff=0.0).collect()}
    assert (out["a"]["response"], out["a"]["attempts"]) == ("X", 2)
    assert out["b"]["response"] is None and "bad prompt" in out["b"]["error"] and out["b"]["attempts"] == 3
    assert out["c"]["error"] == "no prompt"


def test_store_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame([(str(i), f"q{i}") for i in range(20)], "id string, p string")
    path = str(tmp_path / "store")
    inf.store_responses(df, "id", F.col("p"), path, model=str.upper)
    again = inf.store_responses(df, "id", F.col("p"), path, model=str.upper)
    assert again.count() == 20 and again.select("key").distinct().count() == 20


def test_parse_structured(spark):
    df = spark.createDataFrame([('{"label": "a", "x": 1}',), ('{"label": "z"}',), ("{oops",), ('{"x": 2}',)], "t string")
    parsed, valid = inf.parse_structured(F.col("t"), "struct<label:string,x:int>", ["label"], {"label": ["a", "b"]})
    assert [r[0] for r in df.select(valid).collect()] == [True, False, False, False]


def test_unknown_tools_become_text(spark):
    calls = spark.createDataFrame([("c1", "echo", '{"q": "hi"}'), ("c2", "nope", "{}")],
                                  "call_id string, name string, arguments string")
    tools = {"echo": lambda c: c.select("call_id", F.get_json_object("arguments", "$.q").alias("result"))}
    out = {r["call_id"]: r["result"] for r in inf.resolve_tool_calls(calls, tools).collect()}
    assert out == {"c1": "hi", "c2": "Error: unknown tool nope"}


def test_moderation_order(spark):
    df = spark.createDataFrame([(3, 0, 5, 0), (0, 0, 0, 2), (1, 3, 3, 0)], "hate int, self_harm int, sexual int, violence int")
    got = [r["decision"] for r in inf.moderation_gate(df).collect()]
    assert got == ["hate", "allow", "self_harm"]


def test_synthesized_records_cover_every_chunk(spark, small):
    from vellum.plans import inference as plans

    out = plans.synthesize_eval_set(spark, small)
    chunks = plans.knowledge.chunk_documents(plans._kb_now(spark, small))
    got = {(r["doc_uri"], r["chunk_index"]) for r in out.collect()}
    assert got == {(r["doc_uri"], r["chunk_index"]) for r in chunks.collect()}
    assert out.count() == len(got) and out.where("NOT valid").count() == 0
    a = {(r["doc_uri"], r["chunk_index"]) for r in plans.synthesize_eval_set(spark, small, n=3).collect()}
    b = {(r["doc_uri"], r["chunk_index"]) for r in plans.synthesize_eval_set(spark, small, n=3).collect()}
    assert len(a) == 3 and a == b and a <= got


class Counting:
    """Echoes the prompt's last word and counts calls in a file, so calls from any worker are seen."""

    def __init__(self, path):
        self.path = path

    def __call__(self, prompt):
        with open(self.path, "a") as f:
            f.write("x\n")
        return prompt.split()[-1]


def test_each_chunk_is_summarized_once(spark, small, tmp_path):
    from vellum.plans import inference as plans

    calls = tmp_path / "calls.txt"
    out = plans.summarize_long(spark, small, model=Counting(str(calls)), budget=64).collect()
    assert out
    chunks = sum(r["chunks"] for r in out)
    assert len(calls.read_text().splitlines()) == chunks + len(out)


class CountingPlanner(Counting):
    """Counts calls in a file and plans like the local tool planner."""

    def __call__(self, prompt):
        with open(self.path, "a") as f:
            f.write("x\n")
        from vellum.models import ToolPlanner

        return ToolPlanner()(prompt)


def test_tool_loop_calls_the_model_once_per_round(spark, small, tmp_path):
    from vellum.plans import inference as plans

    calls = tmp_path / "calls.txt"
    rows = plans.infer_with_tools(spark, small, model=CountingPlanner(str(calls))).collect()
    assert rows
    # Each model round adds one assistant message: a tool call (named after its tool) or the final answer.
    replies = sum(1 for r in rows for m in r["messages"] if m["role"] == "assistant" and m["name"] is not None) \
        + sum(1 for r in rows if r["finished"])
    assert len(calls.read_text().splitlines()) == replies


def test_failed_moderation_never_allows(spark):
    df = spark.createDataFrame([(None, None, None, None), (0, None, 3, 0), (0, 0, 0, 0)], "hate int, self_harm int, sexual int, violence int")
    assert [r["decision"] for r in inf.moderation_gate(df).collect()] == ["unscored", "sexual", "allow"]


def test_local_answers_follow_their_input():
    from vellum.models import ContextModel, SummaryModel

    ask = "Question: Where are Text: invoices kept?\nContext:\n"
    assert ContextModel()(ask + "Nothing here. Invoices are kept in the vault.") == "Invoices are kept in the vault."
    assert ContextModel()(ask + "Old invoices burn.") == "Old invoices burn."
    assert SummaryModel()("Text: One fact. A longer fact on one thing.\nSecond Text: part.") == "A longer fact on one thing.\nSecond Text: part."


def test_answers_and_summaries_use_their_sources(spark, small):
    from vellum.plans import inference as plans

    answers = plans.rag_answer(spark, small).where("context is not null").collect()
    assert answers and sum(r["answer"] in r["context"] for r in answers) > len(answers) / 2
    for r in plans.summarize_long(spark, small, budget=64).collect():
        assert r["summary"].count("\n") + 1 >= r["chunks"]


def test_nothing_to_judge_gives_no_score(spark):
    from vellum.models import OverlapJudge
    from vellum.plans import inference as plans

    rows = spark.createDataFrame([("a", "red car", "red car", None), ("b", None, "x", "y")], "record_id string, answer string, e string, g string")
    refs = {"expected": F.col("e"), "question": F.col("e"), "guidelines": F.col("g")}
    out = {(r["record_id"], r["scorer"]): (r["score"], r["error"]) for r in plans._judge(rows, F.col("answer"), refs, OverlapJudge()).collect()}
    assert out["a", "correctness"] == (1.0, None) and out["a", "guidelines"] == (None, "nothing to judge")
    assert all(v == (None, "nothing to judge") for (i, _), v in out.items() if i == "b")


def test_case_numbers_are_extracted(spark, small):
    from vellum.plans import inference as plans

    out = plans.extract_structured(spark, small)
    asked = plans._records(spark, small).where("question rlike '[(]case [0-9]+[)]'")
    assert out.where("case_number is not null").count() == asked.count() > 0


def test_kept_columns_pass_through_the_model(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, None, "y"), (3, "c", None)], "id int, text string, note string")
    out = inf.batch_infer(rows, "id", F.col("text"), model=str.upper, keep=["text", "note"]).collect()
    assert sorted((r.key, r.response, r.text, r.note) for r in out) == [("1", "A", "a", "x"), ("2", None, None, "y"), ("3", "C", "c", None)]

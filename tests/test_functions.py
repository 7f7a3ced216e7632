"""Functions registered for SQL."""

import sys
import tracemalloc

import pyarrow as pa
from pyspark import cloudpickle

from vellum.functions.registry import python_function, sql_function
from vellum.sources.tables import read_table

# The callables below are shipped to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_word(text):
    return text.split()[0] if text.split() else ""


def test_sql_function_defaults_names_and_subquery(spark, small):
    read_table(spark, small, "serving_endpoints").createOrReplaceTempView("catalog")
    sql_function(spark, "token_price", "tokens BIGINT, price DOUBLE DEFAULT 0.002",
                 "tokens / 1000 * price", "DOUBLE")
    sql_function(spark, "entity_input_price", "entity STRING",
                 "(SELECT max(input_price_per_1k) FROM catalog WHERE served_entity_id = entity)", "DOUBLE")
    r = spark.sql("SELECT token_price(500) AS a, token_price(500, 0.004) AS b, "
                  "token_price(price => 0.01, tokens => 100) AS c").first()
    assert (r["a"], r["b"], r["c"]) == (0.001, 0.002, 0.001)
    rows = spark.sql("SELECT served_entity_id, input_price_per_1k, entity_input_price(served_entity_id) AS p "
                     "FROM catalog").collect()
    assert rows and all(x["p"] == x["input_price_per_1k"] for x in rows)


def test_python_function_from_sql(spark, small):
    read_table(spark, small, "documents").createOrReplaceTempView("docs")
    python_function(spark, "first_word", first_word, "string")
    python_function(spark, "glue", lambda a, b: f"{a}:{b}", "string", arity=2)
    got = spark.sql("SELECT doc_id, text, first_word(text) AS w, glue(doc_id, lang) AS g FROM docs").collect()
    for r in got:
        assert r["w"] == (None if r["text"] is None else first_word(r["text"]))
    assert all(r["g"] is None or r["g"].startswith(f"{r['doc_id']}:") for r in got)


def test_request_building(spark):
    import json

    from pyspark.sql import functions as F

    from vellum.functions.payloads import build_request

    df = spark.createDataFrame([([("user", "hi")],)], "m array<struct<role:string,content:string>>")
    body = json.loads(df.select(build_request(F.col("m"), "Be brief.", {"max_tokens": 50})).first()[0])
    assert body == {"messages": [{"role": "system", "content": "Be brief."}, {"role": "user", "content": "hi"}],
                    "max_tokens": 50}


def test_build_and_merge_eval_records(spark):
    import hashlib
    import json

    from vellum.operators.evaluation import build_eval_set

    df = spark.createDataFrame([("How do refunds work?", "Within 30 days.", "be kind")], "q string, a string, g string")
    r = build_eval_set(df, ["q"], expectations={"expected_response": "a", "guidelines": "g"}).first()
    assert r["record_id"] == hashlib.sha256(json.dumps({"q": "How do refunds work?"},
                                                       separators=(",", ":")).encode()).hexdigest()
    assert r["inputs"] == {"q": "How do refunds work?"} and r["outputs"] is None
    assert r["expectations"]["expected_response"] == "Within 30 days." and r["expectations"]["expected_facts"] is None


def test_top_n(spark):
    from pyspark.sql import functions as F

    from vellum.functions.rows import top_n

    df = spark.range(1000).withColumn("v", (F.col("id") * 7919) % 1000)
    assert [r["v"] for r in top_n(df, [F.col("v").desc()], 3).collect()] == [999, 998, 997]

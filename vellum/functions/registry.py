"""Functions callable from SQL: SQL-bodied scalar functions and Python callables.

A SQL function is inlined by the optimizer into every query that calls it, so it stays inside
whole-stage code generation. A Python callable runs as an Arrow-batched pandas UDF: values
travel to Python in column batches, and the callable is applied to each value there.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf


def sql_function(spark: SparkSession, name: str, params: str, body: str, returns: str) -> None:
    """Register a session SQL scalar function.

    ``params`` is a parameter list such as ``"tokens BIGINT, price DOUBLE DEFAULT 0.001"``
    (defaults allow shorter calls and calls by name, ``f(tokens => 10)``); ``body`` is a SQL
    expression over the parameters, which may be a scalar subquery over tables or views.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def _batched(fn: Callable, arity: int):
    def call(*values):
        return None if any(v is None or v is pd.NA or (isinstance(v, float) and v != v) for v in values) \
            else fn(*values)

    if arity == 1:
        def one(a: pd.Series) -> pd.Series:
            return pd.Series([call(x) for x in a], dtype="object")
        return one
    if arity == 2:
        def two(a: pd.Series, b: pd.Series) -> pd.Series:
            return pd.Series([call(x, y) for x, y in zip(a, b)], dtype="object")
        return two
    if arity == 3:
        def three(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
            return pd.Series([call(x, y, z) for x, y, z in zip(a, b, c)], dtype="object")
        return three
    raise ValueError("python_function takes callables of one to three arguments")


def python_function(spark: SparkSession, name: str, fn: Callable, return_type: str, arity: int = 1):
    """Register ``fn`` (a function or a model callable) for SQL as ``name``; null inputs give null.

    Returns the pandas UDF, which can also be used in DataFrame code.
    """
    udf = pandas_udf(_batched(fn, arity), return_type)
    spark.udf.register(name, udf)
    return udf

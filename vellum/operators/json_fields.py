"""Inventory of the fields in JSON texts whose schema is not known beforehand."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _members(pairs: list[tuple[str, object]]) -> dict[str, object]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated key")
    return found


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def json_paths(text: str) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON text; ``('$', 'invalid')`` if it can't be read or repeats a key."""
    try:
        whole = json.loads(text, object_pairs_hook=_members, parse_constant=_no_number, parse_int=float)
    except (ValueError, RecursionError):
        return {("$", "invalid")}
    found, todo = set(), [("$", whole)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            kind = "object"
            todo.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            kind = "array"
            todo.extend((f"{path}[]", element) for element in value)
        else:
            kind = {str: "string", bool: "boolean", float: "number"}.get(type(value), "null")
        found.add((path, kind))
    return found


def field_inventory(texts: DataFrame, column: str) -> DataFrame:
    """``path, type, responses``: how many texts of ``column`` hold a value of that path and type.

    Null texts are left out. Counts are combined within each task before they are shuffled.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A key may hold half of a surrogate pair, which no Spark string can.
            rows = [(path.encode("utf-8", "replace").decode("utf-8"), kind) for text in batch["text"] for path, kind in json_paths(text)]
            yield pd.DataFrame(rows, columns=["path", "type"])

    return (texts.where(F.col(column).isNotNull()).select(F.col(column).alias("text")).mapInPandas(run, "path string, type string")
            .groupBy("path", "type").agg(F.count("*").alias("responses")))

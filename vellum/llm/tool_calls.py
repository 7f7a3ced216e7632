"""Link tool calls with their results in chat logs and write canonical JSON lines.

Many models number their calls anew in every turn, so an id says which call is meant only together
with the time: a result belongs to the latest call before it that has its id, or to the first one if
it arrived before them all. Calls of an id are numbered, and calls and results are joined by
conversation, id and number. Every line has an order key: the turn and place of its call, then 0 for
the call and 1 for its result. So a result follows its own call and precedes whatever was said later,
and no conversation is gathered in one place to order it. Arguments are checked against the schemas
of the tools.

Every call and every result has a line. A call without a result, a result without a call and each
further result of a call are named in ``problems``. Null or empty ids link with nothing. Messages with
null text are lines without content. Messages are expected once; other columns are left out. An
empty table gives no lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def argument_problems(name: Column, arguments: Column, tools: dict[str, dict[str, str]]) -> Column:
    """What is wrong with a call's JSON ``arguments``: an array of strings, empty if they are valid.

    ``tools`` gives each tool's required arguments and their types as Spark names them, like STRING.
    """
    parsed = F.try_parse_json(arguments)
    none = F.array().cast("array<string>")
    given = F.coalesce(F.map_keys(F.from_json(arguments, "map<string,string>")), none)

    def of_tool(schema: dict[str, str]) -> Column:
        checks = []
        for argument, kind in sorted(schema.items()):
            value = F.try_variant_get(parsed, f"$.{argument}", "variant")
            checks.append(F.when(value.isNull(), f"missing {argument}").when(F.schema_of_variant(value) != kind, f"wrong type of {argument}"))
        unknown = F.transform(F.array_except(given, F.array(*map(F.lit, sorted(schema))) if schema else none), lambda a: F.concat(F.lit("unknown "), a))
        return F.concat(F.array_compact(F.array(*checks)) if checks else none, unknown)

    by_tool = reduce(lambda rest, tool: F.when(name == tool, of_tool(tools[tool])).otherwise(rest), sorted(tools), F.array(F.lit("unknown tool")))
    return F.when(parsed.isNull(), F.array(F.lit("no JSON"))).otherwise(by_tool)


def _line(**fields: Column) -> Column:
    """Compact JSON with sorted keys; null fields are left out."""
    return F.to_json(F.struct(*(fields[k].alias(k) for k in sorted(fields))))


def link_tool_calls(messages: DataFrame, tools: dict[str, dict[str, str]]) -> DataFrame:
    """``conv_id, turn, place, step, role, call_id, line, problems`` of every line of every conversation.

    ``messages`` has ``conv_id, turn, role, text, tool_calls, tool_call_id``, where a call has
    ``call_id, name, arguments``. Sorting by turn, place and step gives a conversation's order.
    """
    none = F.array().cast("array<string>")
    calls = messages.where("size(tool_calls) > 0").select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")).select(
        "conv_id", F.col("call.call_id").alias("call_id"), "turn", "place", F.lit(False).alias("is_result"), "call.name", "call.arguments", F.lit(None).cast("string").alias("text"))
    results = messages.where("role = 'tool'").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), "turn", F.lit(0).alias("place"), F.lit(True).alias("is_result"),
        *(F.lit(None).cast("string").alias(c) for c in ("name", "arguments")), "text")
    # Without an id, each call and result is on its own.
    lone = F.when(F.coalesce("call_id", F.lit("")) == "", F.struct("turn", "place", "is_result"))
    both = calls.unionByName(results).withColumn("lone", lone)
    so_far = Window.partitionBy("conv_id", "call_id", "lone").orderBy("turn", "is_result", "place").rowsBetween(Window.unboundedPreceding, 0)
    numbered = both.withColumn("nth", F.greatest(F.count_if(~F.col("is_result")).over(so_far), F.lit(1)))
    calls = numbered.where("not is_result").select("conv_id", "call_id", "lone", "nth", F.struct("turn", "place", "name", "arguments").alias("call"))
    answer = F.row_number().over(Window.partitionBy("conv_id", "call_id", "lone", "nth").orderBy("turn", "text"))
    results = numbered.where("is_result").select("conv_id", "call_id", "lone", "nth", F.struct("turn", "text", answer.alias("step")).alias("result"))
    answers = results.select(*(F.col(c).alias(f"r_{c}") for c in ("conv_id", "call_id", "nth", "lone")), "result")
    linked = (calls.join(answers, (F.col("conv_id") == F.col("r_conv_id")) & (F.col("call_id") == F.col("r_call_id")) & (F.col("nth") == F.col("r_nth"))
                         & F.col("lone").isNull() & F.col("r_lone").isNull(), "full")
              .select(F.coalesce("conv_id", "r_conv_id").alias("conv_id"), F.coalesce("call_id", "r_call_id").alias("call_id"), "call", "result"))
    call, result = F.col("call"), F.col("result")
    turn, place = F.coalesce(call["turn"], result["turn"]), F.coalesce(call["place"], F.lit(0))
    asked = F.when(call.isNotNull() & (F.coalesce(result["step"], F.lit(1)) == 1), F.struct(
        F.lit(0).alias("step"), F.lit("assistant").alias("role"),
        _line(arguments=F.coalesce(F.try_parse_json(call["arguments"]), F.to_variant_object(F.struct(call["arguments"].alias("text")))),
              id=F.col("call_id"), name=call["name"], type=F.lit("tool_call")).alias("line"),
        F.concat(argument_problems(call["name"], call["arguments"], tools),
                 F.when(result.isNull(), F.array(F.lit("no result"))).otherwise(none)).alias("problems")))
    answered = F.when(result.isNotNull(), F.struct(
        result["step"].alias("step"), F.lit("tool").alias("role"),
        _line(content=result["text"], id=F.col("call_id"), type=F.lit("tool_result")).alias("line"),
        F.when(call.isNull(), F.array(F.lit("no call"))).when(result["step"] > 1, F.array(F.lit("another result"))).otherwise(none).alias("problems")))
    tool_lines = (linked.select("conv_id", turn.alias("turn"), place.alias("place"), "call_id", F.explode(F.array_compact(F.array(asked, answered))).alias("of"))
                  .select("conv_id", "turn", "place", "of.step", "of.role", "call_id", "of.line", "of.problems"))
    said = messages.where("role is null or role <> 'tool'").select(
        "conv_id", "turn", F.lit(-1).alias("place"), F.lit(0).alias("step"), "role", F.lit(None).cast("string").alias("call_id"),
        _line(content=F.col("text"), role=F.col("role"), type=F.lit("message")).alias("line"), none.alias("problems"))
    return said.unionByName(tool_lines)

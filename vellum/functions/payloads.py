"""Typed views of chat request and response JSON, parsed once per row.

A payload is first checked with ``try_parse_json``; only text that parses as JSON is
handed to ``from_json``, so a truncated payload becomes a null struct rather than a
failed task or a half-read record. Catalyst prunes the schema to the fields a query uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A chat request: messages with role and content, plus sampling settings.
REQUEST_SCHEMA = (
    "struct<messages:array<struct<role:string,content:string>>,max_tokens:int,temperature:double>"
)

#: A chat completion: choices with a message (text and/or tool calls), finish reason and usage.
RESPONSE_SCHEMA = (
    "struct<choices:array<struct<index:int,finish_reason:string,message:struct<role:string,content:string,"
    "reasoning_content:string,tool_calls:array<struct<id:string,type:string,"
    "function:struct<name:string,arguments:string>>>>>>,"
    "usage:struct<prompt_tokens:int,completion_tokens:int,total_tokens:int>,"
    "error:struct<message:string,type:string,code:string>>"
)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_json(col: str | Column) -> Column:
    """True when the string is non-null and parses as JSON (any value, ``null`` included)."""
    c = _c(col)
    return c.isNotNull() & F.try_parse_json(c).isNotNull()


def one_json_value(text: str | Column) -> Column:
    """The one JSON value that a text consists of, as a variant; null if it has anything else or repeats a key.

    The parser stops after the first value. What follows can't be closed by two different brackets.
    """
    c = _c(text)
    inside = F.try_parse_json(F.concat(F.lit('{"value":'), c, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))).isNotNull()
    return F.when(inside.isNotNull() & alone, F.try_variant_get(inside, "$.value", "variant"))


def variant_type(value: Column) -> Column:
    """object, array, string, number, boolean or null."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").when(kind.isNotNull(), "number"))


def has_message_array(col: str | Column) -> Column:
    """True when the string is a JSON object whose ``messages`` field is an array."""
    v = F.try_parse_json(_c(col))
    return F.coalesce(F.try_variant_get(v, "$.messages", "array<variant>").isNotNull(), F.lit(False))


def parse_request(col: str | Column) -> Column:
    """Parse a chat request string; null when it is not valid JSON."""
    c = _c(col)
    return F.when(is_json(c), F.from_json(c, REQUEST_SCHEMA))


def parse_response(col: str | Column) -> Column:
    """Parse a chat response string; null when it is not valid JSON."""
    c = _c(col)
    return F.when(is_json(c), F.from_json(c, RESPONSE_SCHEMA))


def last_user_content(messages: Column) -> Column:
    """Content of the last message whose role is ``user``; null if there is none."""
    users = F.filter(messages, lambda m: m["role"] == "user")
    return F.try_element_at(users, F.lit(-1))["content"]


def first_message(response: Column) -> Column:
    """The message of the first choice of a parsed response."""
    return F.try_element_at(response["choices"], F.lit(1))["message"]


def build_request(messages: Column, system: str | Column | None = None,
                  params: dict[str, object] | None = None) -> Column:
    """Chat request JSON: the system message first (when given), then ``messages``, then settings.

    ``messages`` is an array of (role, content) structs. Contents are texts, or arrays of
    :func:`text_part` and :func:`image_part`. ``params`` are literal settings such as
    max_tokens and temperature.
    """
    msgs = messages
    if system is not None:
        sys_text = F.lit(system) if isinstance(system, str) else system
        first = F.array(F.struct(F.lit("system").alias("role"), sys_text.alias("content")))
        msgs = F.concat(first, messages)
    fields = [msgs.alias("messages")] + [F.lit(v).alias(k) for k, v in (params or {}).items()]
    return F.to_json(F.struct(*fields))


def _part(kind: str, text: Column, url: Column) -> Column:
    image = F.when(url.isNotNull(), F.struct(url.alias("url")))
    return F.struct(F.lit(kind).alias("type"), text.alias("text"), image.alias("image_url"))


def text_part(text: str | Column) -> Column:
    """A text part of a chat message that mixes texts and images."""
    return _part("text", F.lit(text) if isinstance(text, str) else text, F.lit(None).cast("string"))


def image_part(url: str | Column) -> Column:
    """An image-URL part of a chat message that mixes texts and images."""
    return _part("image_url", F.lit(None).cast("string"), F.lit(url) if isinstance(url, str) else url)

"""Extract text and vectors from the raw JSON response bodies of model services.

Each function returns null instead of raising if the full body is not valid JSON or the value at
the expected path has the wrong type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once

# Minimal schema for each JSON path, so that from_json skips all other fields.
_SCHEMAS = {
    "message": "message: variant",
    "candidates[0].text": "candidates: array<struct<text: variant>>",
    "embeddings": "embeddings: variant",
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_chat_text(body: Column | str) -> Column:
    """Return the message text of a chat response, ``{"message": text}``."""
    return _get_json_string(body, "message")


def extract_completion_text(body: Column | str) -> Column:
    """Return the first candidate of a completion response, ``{"candidates": [{"text": text}]}``."""
    return _get_json_string(body, "candidates[0].text")


def extract_response_text(body: Column | str, style: Column) -> Column:
    """Return the chat text where ``style`` is 'chat', otherwise the completion text."""
    return F.when(style == "chat", extract_chat_text(body)).otherwise(
        extract_completion_text(body)
    )


def extract_embedding(body: Column | str) -> Column:
    """Return the vector of an embedding response, ``{"embeddings": [numbers]}``."""
    return F.when(
        _get_json_value(body, "embeddings").isNotNull(),
        F.from_json(body, "embeddings array<float>")["embeddings"],
    )


def _get_json_string(body: Column | str, path: str) -> Column:
    return evaluate_once(
        _get_json_value(body, path),
        lambda value: F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        ),
    )


def _get_json_value(body: Column | str, path: str) -> Column:
    # Spark's parsers ignore trailing content after the first JSON value. To force a full parse,
    # wrap the body in an array followed by a sentinel: its own MD5 hash, which it cannot contain.
    sentinel = F.md5(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"mark":"'), sentinel, F.lit('"}]'))
    # try_parse_json rejects duplicate keys anywhere, even in unused fields, so add a fallback.
    fallback = F.from_json(
        wrapped, f"array<struct<mark: string, {_SCHEMAS[path]}>>", _STRICT_JSON
    )
    return evaluate_once(
        F.coalesce(F.try_parse_json(wrapped), F.to_variant_object(fallback)),
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1].mark", "string") == sentinel,
            F.try_variant_get(parsed, f"$[0].{path}", "variant"),
        ),
    )

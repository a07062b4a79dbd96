"""Build prompts from row values. A null value produces a null prompt, which is never sent."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{field}`` with ``values[field]``, falling back to the column of that name.

    Values are inserted literally, with no recursive expansion. Use ``{{`` for a literal brace.
    """
    parts = []
    for literal, field, spec, conversion in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is None:
            continue
        if not field or spec or conversion:
            raise ValueError(f"Placeholders must be plain names: {template!r}")
        parts.append(
            (values[field] if field in values else F.col(field)).cast("string")
        )
    return F.concat(*parts)


def chat_messages(system: str, user: Column) -> Column:
    """Return a system and a user message as ``array<struct<role, content>>``."""
    return F.when(
        user.isNotNull(),
        F.array(
            F.struct(F.lit("system").alias("role"), F.lit(system).alias("content")),
            F.struct(F.lit("user").alias("role"), user.alias("content")),
        ),
    )


def instruction_prompt(system: str, user: Column, spaced: bool = False) -> Column:
    """Wrap system and user text in the ``[INST]`` format used by completion models.

    With ``spaced``, blank lines separate the two parts, which suits multiline user text.
    """
    separator = "\n\n" if spaced else "\n"
    prefix = f"[INST] <<SYS>>\n{system}{separator}<</SYS>>{separator}"
    return F.concat(F.lit(prefix), user, F.lit(" [/INST]\n"))

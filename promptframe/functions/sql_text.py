"""Extract SQL statements from model responses and inspect them as text, without executing them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once, strip_ascii_space

CODE_FENCE = "```"

# Quoted text and comments. Unterminated ones match to the end of the input. Possessive quantifiers
# keep matching linear and avoid stack overflows, so responses of any length are safe.
_LITERAL = r"""'(?:[^'\\]++|\\.?)*+'?|"(?:[^"\\]++|\\.?)*+"?"""
_COMMENT = r"--[^\n]*+|/\*.*?(?:\*/|\z)"
_QUOTED_IDENTIFIER = r"`([^`]*+)`?"
_NOT_CODE = f"(?s:{_LITERAL}|{_COMMENT}|{_QUOTED_IDENTIFIER})"

_FENCED_BLOCK = rf"(?s){CODE_FENCE}(?i:sql)?(.*?)(?:{CODE_FENCE}|\z)"
_FIRST_STATEMENT = rf"""\A(?:[^;'"`/-]++|{_NOT_CODE}|[/-])*+"""

# DML keywords, and functions that call Java or build identifiers at runtime.
WRITE_KEYWORDS = ("insert", "update", "delete", "merge")
UNSAFE_FUNCTIONS = ("reflect", "try_reflect", "java_method", "identifier")


def extract_sql(response: Column | str) -> Column:
    """Extract SQL naively: truncate at the first semicolon, join lines and remove code fences."""
    single_line = F.replace(
        F.substring_index(response, ";", 1), F.lit("\n"), F.lit(" ")
    )
    return F.replace(single_line, F.lit(CODE_FENCE))


def extract_sql_robust(response: Column | str) -> Column:
    """Extract the first statement of the first fenced block, or of the whole response if unfenced.

    Unlike :func:`extract_sql`, this drops prose around the block and the fence's ``sql`` tag,
    ignores semicolons in quotes and comments, and keeps line breaks. Returns null if empty.
    """

    def unwrap_code_block(text: Column) -> Column:
        block = F.regexp_extract(text, _FENCED_BLOCK, 1)
        return F.when(text.contains(CODE_FENCE), block).otherwise(text)

    statement = F.regexp_extract(
        evaluate_once(response, unwrap_code_block), _FIRST_STATEMENT, 0
    )
    return evaluate_once(
        strip_ascii_space(statement), lambda text: F.when(text != "", text)
    )


def starts_like_query(statement: Column) -> Column:
    """Return whether a statement starts with SELECT or WITH. Returns false for null."""
    return F.coalesce(
        statement.rlike(r"(?i)\A *(?:select|with)(?: |\r?\n)"), F.lit(False)
    )


def classify_sql(statement: Column | str) -> Column:
    """Classify a statement as 'empty', 'not_query', 'writes', 'unsafe' or 'ok' by its keywords.

    Keywords in literals and comments are ignored. 'unsafe' means that it would call external
    code or read a path. This is a cheap check for bulk use; before a statement is executed,
    :class:`promptframe.sources.query_guard.QueryGuard` also validates its syntax and tables.
    """
    return evaluate_once(statement, _classify_statement)


def extract_table_names(statement: Column | str) -> Column:
    """Return the distinct lowercase table names after FROM or JOIN, excluding CTE names."""
    code = F.regexp_replace(F.replace(F.lower(statement), F.lit("`")), "'[^']*'", " ")
    return evaluate_once(
        code,
        lambda text: F.array_except(
            F.regexp_extract_all(
                text, F.lit(r"(?<!\w)(?:from|join) +(?=([a-z0-9_.]+))")
            ),
            F.regexp_extract_all(text, F.lit(r"(?<!\w)(\w++) as \(")),
        ),
    )


def _classify_statement(statement: Column) -> Column:
    unsafe_pattern = rf"(?i)/|\A(?:{'|'.join(UNSAFE_FUNCTIONS)})\z"
    has_unsafe_identifier = F.exists(
        F.regexp_extract_all(statement, F.lit(_NOT_CODE)),
        lambda name: name.rlike(unsafe_pattern),
    )

    def classify(code: Column) -> Column:
        runs_script = _contains_keyword(code, "transform") & _contains_keyword(
            code, "using"
        )
        return (
            F.when(code.isNull() | ~code.rlike(r"\w"), "empty")
            .when(~code.rlike(r"(?i)\A\W*+(?:select|with)(?!\w)"), "not_query")
            .when(_contains_keyword(code, *WRITE_KEYWORDS), "writes")
            .when(
                _contains_keyword(code, *UNSAFE_FUNCTIONS)
                | runs_script
                | has_unsafe_identifier,
                "unsafe",
            )
            .otherwise("ok")
        )

    return evaluate_once(F.regexp_replace(statement, _NOT_CODE, " "), classify)


def _contains_keyword(code: Column, *keywords: str) -> Column:
    return code.rlike(rf"(?i)(?<!\w)(?:{'|'.join(keywords)})(?!\w)")

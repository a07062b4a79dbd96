"""Run model-generated SQL only if it is a single read-only query over the allowed tables.

Validation uses the unresolved plan from Spark's own parser, so no part of a rejected statement runs
and keywords in literals or comments cannot affect the result. This guards against model mistakes;
it does not replace the catalog's access control, and it trusts the session's UDFs.
"""

import json
import re
import threading
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from promptframe.functions.sql_text import UNSAFE_FUNCTIONS
from promptframe.session import session_settings
from promptframe.sources.catalog import namespace_details, quote
from promptframe.sources.live_catalog import list_table_names

# Table-valued functions whose output depends only on their arguments.
_PURE_TABLE_FUNCTION = re.compile(
    r"range|stack|json_tuple|(?:explode|posexplode|variant_explode|inline)(?:_outer)?"
)
# Matches a relation with read options in the plan's tree string. Options can redirect a connector.
_READ_OPTIONS = re.compile(
    r"'UnresolvedRelation \[.*\], \[(?!\], (?:true|false)$)", re.MULTILINE
)
_SETTING_REFERENCE = re.compile(
    r"\$\{(?:env|system|spark|sparkconf|hivevar|hiveconf):\S+?\}"
)
_LITERAL_OR_COMMENT = (
    r"""\br'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
)
_NO_SUBSTITUTION = {"spark.sql.variable.substitute": "false"}
_SUBSTITUTION_LOCK = threading.Lock()


class QueryRejectedError(ValueError):
    """Raised when a statement is not a single read-only query over the allowed tables."""


class QueryGuard:
    """Restricts queries to the permanent tables of one namespace, by default the current one.

    Table names may be unqualified, schema-qualified, or fully qualified with catalog and schema.

    Args:
        include: Allowlist of table names.
        known_as: An alias, such as 'shop.toys', that statements may use for the namespace.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str | None = None,
        include: Sequence[str] | None = None,
        known_as: str | None = None,
    ):
        self.spark = spark
        self.namespace = namespace or spark.catalog.currentDatabase()
        self.tables = list_table_names(spark, self.namespace, include)
        details = namespace_details(spark, self.namespace)
        self._path = [details["Catalog Name"], *details["Namespace Name"].split(".")]
        paths = [self._path, *([known_as.split(".")] if known_as else [])]
        prefix_pattern = "|".join(
            _qualifier_pattern(path[start:])
            for path in paths
            for start in (0, len(path) > 1)
        )
        table_pattern = "|".join(map(_identifier_pattern, self.tables))
        self._qualifier = re.compile(
            rf"{_LITERAL_OR_COMMENT}|(?<![\w.`])({prefix_pattern})(?={table_pattern})|`[^`]*`",
            re.IGNORECASE | re.DOTALL,
        )

    def query(self, statement: str) -> DataFrame:
        """Validate a statement and return a lazy DataFrame, resolving its tables in the namespace.

        Raises:
            QueryRejectedError: If the statement is not allowed.
        """
        full_prefix = "".join(f"{quote(part)}." for part in self._path)
        statement = self._qualifier.sub(
            lambda match: full_prefix if match[1] else match[0], statement
        )
        referenced_tables = self._check(statement)
        # CTEs bind the tables without changing the session's namespace, and shadow temporary views.
        ctes = [
            f"{quote(table)} AS (SELECT * FROM {full_prefix}{quote(table)})"
            for table in self.tables
            if table.lower() in referenced_tables
        ]
        bound_sql = (f"WITH {', '.join(ctes)} " if ctes else "") + f"(\n{statement} \n)"
        if "${" not in bound_sql:
            return self.spark.sql(bound_sql)
        with _SUBSTITUTION_LOCK, session_settings(self.spark, _NO_SUBSTITUTION):
            return self.spark.sql(bound_sql)

    def _check(self, statement: str) -> set[str]:
        """Validate a statement and return the lowercase names of the tables it reads."""
        if _SETTING_REFERENCE.search(statement):
            raise QueryRejectedError("It reads a setting or an environment variable")
        parser = self.spark._jsparkSession.sessionState().sqlParser()
        try:
            # The space prevents variable substitution, which is also disabled at execution time.
            plan = parser.parseQuery(statement.replace("${", "$ {"))
        except ParseException as error:
            raise QueryRejectedError(
                f"It is not one query: {summary(error)}"
            ) from error
        if _READ_OPTIONS.search(plan.treeString()):
            raise QueryRejectedError("It sets options on a table")

        referenced_tables, window_clause_count = set(), 0
        for node_type, node, cte_names in _iter_validated_nodes(plan):
            window_clause_count += node_type == "WithWindowDefinition"
            if node_type == "UnresolvedRelation":
                parts = _parse_name_parts(node["multipartIdentifier"])
                if len(parts) > 1 or parts[0] not in cte_names:
                    referenced_tables.add(".".join(parts))
        if window_clause_count:
            _check_window_clauses(plan, window_clause_count)

        allowed_tables = {table.lower() for table in self.tables}
        unknown_tables = (
            referenced_tables
            - allowed_tables
            - {".".join([*self._path, table]).lower() for table in allowed_tables}
        )
        if unknown_tables:
            raise QueryRejectedError(
                f"It reads unknown tables: {', '.join(sorted(unknown_tables))}"
            )
        return referenced_tables


def summary(error: Exception) -> str:
    """Return the first line of an error message, which is where Spark states the cause."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


def _identifier_pattern(name: str) -> str:
    return rf"(?:{re.escape(name)}\b|{re.escape(quote(name))})"


def _qualifier_pattern(path: Sequence[str]) -> str:
    return "".join(rf"{_identifier_pattern(part)}\s*\.\s*" for part in path)


def _iter_validated_nodes(
    tree: JavaObject,
) -> Iterator[tuple[str, dict, frozenset[str]]]:
    for node_type, node, cte_names in _walk_plan(
        json.loads(tree.toJSON()), frozenset()
    ):
        if reason := _get_rejection_reason(node_type, node):
            raise QueryRejectedError(reason)
        yield node_type, node, cte_names


def _check_window_clauses(root: JavaObject, expected_count: int) -> None:
    """Validate each named window separately, since the plan's JSON form omits them."""
    stack = [root]
    while stack:
        plan = stack.pop()
        stack += [
            *_scala_to_list(plan.children()),
            *_scala_to_list(plan.innerChildren()),
        ]
        if plan.nodeName() == "WithWindowDefinition":
            expected_count -= 1
            for window in _scala_to_list(plan.windowDefinitions().values()):
                node_types = {
                    node_type for node_type, _, _ in _iter_validated_nodes(window)
                }
                if node_types & {"UnresolvedRelation", "WithWindowDefinition"}:
                    raise QueryRejectedError(
                        "Its WINDOW clause holds a query; use OVER (...)"
                    )
    if expected_count:
        raise QueryRejectedError("Its WINDOW clause cannot be checked; use OVER (...)")


def _scala_to_list(collection: JavaObject) -> list[JavaObject]:
    scala_list = collection.toList()
    return [scala_list.apply(index) for index in range(scala_list.size())]


def _get_rejection_reason(node_type: str, node: dict) -> str | None:
    """Return the reason to reject a plan node, or None if it is allowed."""
    if node_type == "ScriptTransformation":
        return "It runs an outside program"
    if node_type.endswith("WithUnresolvedIdentifier"):
        return "It builds a name at run time"
    if (
        node_type == "UnresolvedFunction"
        and _parse_name_parts(node["nameParts"])[-1] in UNSAFE_FUNCTIONS
    ):
        return "It calls a Java method"
    if node_type == "UnresolvedTableValuedFunction":
        if not _PURE_TABLE_FUNCTION.fullmatch(
            ".".join(_parse_name_parts(node["name"]))
        ):
            return "It calls a table function that may read other data"
    if node.get("isStreaming"):
        return "It reads a stream"
    return None


def _parse_name_parts(serialized_name: str) -> list[str]:
    return serialized_name[1:-1].lower().split(", ")


def _walk_plan(
    value: object, cte_names: frozenset[str]
) -> Iterator[tuple[str, dict, frozenset[str]]]:
    """Yield each node's type, its fields and the CTE names in scope.

    The JSON form flattens a tree into one array in pre-order; fields may contain nested trees.
    """
    if isinstance(value, dict):
        value = list(value.values())
    scopes = []
    for item in value if isinstance(value, list) else ():
        if not (isinstance(item, dict) and "num-children" in item):
            yield from _walk_plan(item, cte_names)
            continue
        scope = scopes.pop() if scopes else cte_names
        yield item["class"].rpartition(".")[2], item, scope
        for cte in item.pop("cteRelations", ()):
            extended_scope = scope | {cte["_1"].lower()}
            yield from _walk_plan(
                cte["_2"], extended_scope if item["allowRecursion"] else scope
            )
            scope = extended_scope
        yield from _walk_plan(item, scope)
        scopes += [scope] * item["num-children"]

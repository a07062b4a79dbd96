"""Parse a catalog's ``DESCRIBE TABLE`` output into columns, comments and searchable documents.

Two DataFrames describe a catalog. ``listing`` has one row per table: ``table_id``, ``namespace``,
``table_name`` and ``is_temporary``. ``lines`` holds the output of ``DESCRIBE TABLE EXTENDED`` for
all tables: ``table_id``, ``line_no``, ``col_name``, ``data_type`` and ``comment``, unordered and
possibly duplicated. A table's column section comes first and ends at a blank line or heading.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.functions.prompts import fill_template
from promptframe.operators.relational import (
    join_lookup,
    add_running_aggregates,
    get_page_number,
)

# Section headings and the table comment label, as Spark prints them.
PARTITION_HEADING = "# Partition Information"
DETAILS_HEADING = "# Detailed Table Information"
COMMENT_LABEL = "Comment"

# Templates for the full and short table descriptions.
DESCRIPTION_TEMPLATE = (
    "Table name: {table_name}\n"
    "Table comment:\n {table_comment}\n"
    "Column names:\n {column_names}\n"
    "Column descriptions:\n {comments}\n"
    "Column data types:\n {data_types}\n"
)
SENTENCE_HEADER_TEMPLATE = "Table '{table_name}' has the following columns:"
SENTENCE_BULLET_TEMPLATE = "\n- Column '{name}' with data type '{data_type}'"

_LINE_COLUMNS = ("line_no", "col_name", "data_type", "comment")


def filter_permanent_tables(
    listing: DataFrame, include: Sequence[str] | None = None
) -> DataFrame:
    """Filter out temporary views and, if ``include`` is given, any table not named in it."""
    tables = listing.filter("NOT is_temporary").select(
        "table_id", "namespace", "table_name"
    )
    return (
        tables
        if include is None
        else tables.filter(F.col("table_name").isin(list(include)))
    )


def parse_table_columns(lines: DataFrame) -> DataFrame:
    """Return one row per column, with a 0-based ``ordinal`` and an ``is_partition`` flag."""
    name = F.col("col_name")
    line_no = F.col("line_no")
    annotated_df = add_running_aggregates(
        lines.distinct(),
        keys=["table_id"],
        order=["line_no"],
        page=get_page_number("line_no"),
        lines_before=(F.sum, F.lit(1)),
        last_break=(F.max, F.when(_is_column_section_end(name), line_no)),
        last_blank=(F.max, F.when(name == "", line_no)),
        last_partition_heading=(F.max, F.when(name == PARTITION_HEADING, line_no)),
    )
    last_heading = F.col("last_partition_heading")
    last_blank = F.col("last_blank")
    in_partition_section = last_heading.isNotNull() & (
        last_blank.isNull() | (last_blank < last_heading)
    )
    is_column = F.isnull("last_break") & ~_is_column_section_end(name)
    column_window = Window.partitionBy("table_id", "col_name")
    return (
        annotated_df.filter(is_column | in_partition_section)
        .withColumn("is_partition", F.bool_or(in_partition_section).over(column_window))
        .filter(is_column)
        .withColumn("ordinal", F.coalesce("lines_before", F.lit(0)).cast("int"))
        .select(
            "table_id", "ordinal", "col_name", "data_type", "comment", "is_partition"
        )
    )


def join_column_lines(tables: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each table to the distinct lines of its column section, without computing ordinals."""
    section_ends = tables.join(
        _find_first_line(lines, _is_column_section_end(F.col("col_name"))),
        "table_id",
        "left",
    )
    is_column = F.coalesce(F.col("line_no") < F.col("first_line"), F.lit(True))
    return (
        join_lookup(lines.distinct(), section_ends, "table_id", "inner")
        .filter(is_column)
        .drop("first_line")
    )


def parse_table_comments(lines: DataFrame) -> DataFrame:
    """Return ``table_id`` and ``table_comment`` for the tables whose details include a comment."""
    details_starts = _find_first_line(lines, F.col("col_name") == DETAILS_HEADING)
    return (
        join_lookup(
            lines.filter(F.col("col_name") == COMMENT_LABEL),
            details_starts,
            "table_id",
            "inner",
        )
        .filter(F.col("line_no") > F.col("first_line"))
        .hint("rebalance")
        .groupBy("table_id")
        .agg(F.min_by("data_type", "line_no").alias("table_comment"))
    )


def collect_columns(tables: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each table that has columns, with its ``columns`` array and ``table_comment``.

    Lines of other tables and unused details are filtered out first, and duplicates are merged
    before the shuffle, so each group is no larger than its resulting document.
    """
    name = F.col("col_name")
    line_no = F.col("line_no")
    boundaries = lines.filter(_is_column_section_end(name)).groupBy("table_id")
    boundaries = boundaries.agg(
        F.min(line_no).alias("columns_end"),
        F.min(F.when(name == DETAILS_HEADING, line_no)).alias("details_start"),
    )
    is_column = F.coalesce(line_no < F.col("columns_end"), F.lit(True))
    is_comment = (name == COMMENT_LABEL) & (line_no > F.col("details_start"))
    return (
        join_lookup(
            lines, tables.join(boundaries, "table_id", "left"), "table_id", "inner"
        )
        .filter(is_column | is_comment)
        # Grouping by a struct forces a new shuffle, which lets the join split skewed partitions.
        .groupBy(F.struct(*tables.columns).alias("table"))
        .agg(
            F.sort_array(
                F.collect_set(F.when(is_column, F.struct(*_LINE_COLUMNS)))
            ).alias("columns"),
            F.min_by("data_type", F.when(is_comment, line_no)).alias("table_comment"),
        )
        .filter(F.size("columns") > 0)
        .select("table.*", "columns", "table_comment")
    )


def collect_lines(lines: DataFrame) -> DataFrame:
    """Collect each table's distinct lines into the array ``lines``, sorted by line number.

    Intended for streaming, where a late-arriving line may change how the others are parsed.
    """
    sorted_lines = F.sort_array(F.collect_set(F.struct(*_LINE_COLUMNS)))
    return lines.groupBy("table_id").agg(sorted_lines.alias("lines"))


def parse_collected_lines(collected_df: DataFrame) -> DataFrame:
    """Parse ``lines`` into the ``columns`` and ``table_comment`` of :func:`collect_columns`."""
    columns_end = F.array_position(
        F.array_append(F.transform("lines.col_name", _is_column_section_end), True),
        True,
    )
    details_start = F.array_position("lines.col_name", DETAILS_HEADING)
    sections = {
        "columns": F.slice("lines", 1, columns_end - 1),
        "details": F.when(
            details_start > 0, F.slice("lines", details_start, F.size("lines"))
        ),
    }
    comment = F.get(
        "details.data_type", F.array_position("details.col_name", COMMENT_LABEL) - 1
    )
    return collected_df.withColumns(sections).withColumn("table_comment", comment)


def build_table_documents(tables: DataFrame) -> DataFrame:
    """Build two searchable descriptions of each table from its ``columns`` and ``table_comment``.

    ``table_description`` is the full text, with comments. ``table_sentence`` is the short form,
    with a bullet per column. The output also includes ``table_comment`` and the parallel arrays
    ``column_names``, ``data_types`` and ``comments``. Null comments become empty strings, and
    ``table_id`` is renamed to ``id``.
    """

    def format_bullet(name: Column, data_type: Column) -> Column:
        return fill_template(SENTENCE_BULLET_TEMPLATE, name=name, data_type=data_type)

    fields_df = tables.select(
        F.col("table_id").alias("id"),
        "namespace",
        "table_name",
        F.coalesce("table_comment", F.lit("")).alias("table_comment"),
        F.col("columns.col_name").alias("column_names"),
        F.col("columns.data_type").alias("data_types"),
        F.transform("columns.comment", lambda text: F.coalesce(text, F.lit(""))).alias(
            "comments"
        ),
    )
    joined = {
        name: F.array_join(name, ";")
        for name in ("column_names", "comments", "data_types")
    }
    bullets = F.array_join(F.zip_with("column_names", "data_types", format_bullet), "")
    return fields_df.withColumns(
        {
            "table_description": fill_template(DESCRIPTION_TEMPLATE, **joined),
            "table_sentence": F.concat(
                fill_template(SENTENCE_HEADER_TEMPLATE), bullets
            ),
        }
    )


def _is_column_section_end(col_name: Column) -> Column:
    return (col_name == "") | col_name.startswith("#")


def _find_first_line(lines: DataFrame, condition: Column) -> DataFrame:
    return (
        lines.filter(condition)
        .groupBy("table_id")
        .agg(F.min("line_no").alias("first_line"))
    )

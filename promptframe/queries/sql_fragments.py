"""DuckDB SQL fragments shared by the ``<NAME>_SQL`` constants."""

# Captures the text of a numbered list item. Supports Unicode digits and whitespace.
LIST_ITEM_PATTERN = r"\p{Nd}+\.[\s\p{Z}\x0b\x1c-\x1f\x85]*([^\n]*)"
ASCII_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

LETTER_USER_MESSAGE = (
    "'Child''s name: ' || name || ' Christmas present category: ' || gift_list"
)
LETTER_PROMPT = rf"E'[INST] <<SYS>>\nWrite a kind wish letter.\n<</SYS>>\n' || {LETTER_USER_MESSAGE} || E' [/INST]\n'"
CHAT_DIGEST = (
    f"md5('Write a kind wish letter.|' || {LETTER_USER_MESSAGE} || '|0.8|1500')"
)


def list_items(text_col: str) -> str:
    """Return SQL that extracts the items of a numbered list."""
    return f"regexp_extract_all({text_col}, '{LIST_ITEM_PATTERN}', 1)"


def listed_names(text_col: str) -> str:
    """Return SQL that extracts numbered list items, removes spaces and splits on commas."""
    return f"flatten([string_split(replace(item, ' ', ''), ',') FOR item IN {list_items(text_col)}])"


def json_string(path: str) -> str:
    """Return SQL that extracts the string at a JSON path in ``response``, or null if none."""
    body = "CASE WHEN json_valid(response) THEN response END"
    return f"if(json_type({body}, {path}) = 'VARCHAR', json_extract_string({body}, {path}), NULL)"


COMPLETION_TEXT = json_string("'$.candidates[0].text'")
RESPONSE_TEXT = json_string("if(style = 'chat', '$.message', '$.candidates[0].text')")


def plain_statement(reply_col: str) -> str:
    """Return SQL that truncates a reply at its first semicolon and strips newlines and fences."""
    return (
        f"replace(replace(string_split({reply_col}, ';')[1], chr(10), ' '), '```', '')"
    )


def sql_prompt(context_col: str) -> str:
    """Return SQL that builds the text-to-SQL prompt for the ``question`` column."""
    prefix = r"E'[INST] <<SYS>>\nReply with one SQL query.\n\n<</SYS>>\n\n'"
    return rf"{prefix} || {context_col} || E'\n\n' || question || E' [/INST]\n'"


def usable(vector_col: str) -> str:
    """Return a predicate that checks a vector has exactly 768 elements, all finite."""
    finite_count = f"len([x FOR x IN {vector_col} IF isfinite(x)])"
    return f"coalesce(len({vector_col}) = 768 AND {finite_count} = 768, false)"


def with_word_counts(relation: str, text_col: str, dimension: int = 768) -> str:
    """Return a subquery that adds ``counts``, the hashed word counts of ``text_col``."""
    return f"""(
    SELECT * EXCLUDE (tally),
           if(tally IS NULL, NULL,
              [coalesce(tally[slot], 0)::FLOAT FOR slot IN range({dimension})]) AS counts
    FROM (SELECT *, list_histogram([('0x' || md5(lower(word))[:15])::BIGINT % {dimension}
                                    FOR word IN regexp_extract_all({text_col}, '[A-Za-z0-9]+')]) tally
          FROM {relation}))"""


def ranked_by_distance(descriptions: str = "embedded_descriptions") -> str:
    """Return a subquery that ranks descriptions by Euclidean distance to each question.

    Only valid vectors in the same namespace are compared.
    """
    return f"""(
    SELECT question_id, id, table_description,
           list_distance(query_vector::DOUBLE[], embeddings::DOUBLE[]) AS distance,
           row_number() OVER (PARTITION BY question_id ORDER BY distance, id)::INT AS rank
    FROM (FROM questions WHERE {usable("query_vector")})
    JOIN (FROM {descriptions} WHERE {usable("embeddings")}) USING (namespace))"""


def ranked_by_word_cosine(descriptions: str) -> str:
    """Return a subquery that ranks descriptions by word-count cosine similarity to each question.

    Only descriptions in the question's namespace are compared.
    """
    return f"""(
    SELECT question_id, id, table_description,
           round(list_cosine_similarity(q.counts::DOUBLE[], d.counts::DOUBLE[]), 6) AS similarity,
           row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, id)::INT AS rank
    FROM {with_word_counts("questions", "question")} AS q
    JOIN {with_word_counts(descriptions, "table_description")} AS d USING (namespace)
    WHERE q.counts IS NOT NULL AND d.counts IS NOT NULL)"""


def aggregate_contexts(ranked_hits: str) -> str:
    """Return a subquery that counts and concatenates each question's top two descriptions."""
    return rf"""(
    SELECT question_id, count(id)::INT AS hits,
           string_agg(table_description, E' \n ' ORDER BY rank) AS context
    FROM questions LEFT JOIN (FROM {ranked_hits} WHERE rank <= 2) USING (question_id)
    GROUP BY question_id)"""


CHANGE_PRECEDENCE = (
    "list_position(['delete', 'insert', 'update_postimage'], change_type)"
)

LATEST_CHANGES = f"""(
    FROM description_changes WHERE {CHANGE_PRECEDENCE} > 0
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY commit_version DESC, {CHANGE_PRECEDENCE} DESC) = 1)"""

SYNCED_DESCRIPTIONS = f"""(
    SELECT id, namespace, table_description, embeddings, commit_version
    FROM {LATEST_CHANGES} WHERE change_type <> 'delete'
    UNION ALL
    SELECT *, NULL FROM embedded_descriptions ANTI JOIN {LATEST_CHANGES} USING (id))"""

COLUMN_LINES = """(
    FROM (SELECT DISTINCT * FROM describe_lines)
    QUALIFY NOT bool_or(col_name = '' OR starts_with(col_name, '#'))
        OVER (PARTITION BY table_id ORDER BY line_no))"""

TABLE_COMMENTS = """(
    SELECT table_id, arg_min(label.data_type, label.line_no) AS table_comment
    FROM describe_lines AS label JOIN describe_lines AS heading USING (table_id)
    WHERE label.col_name = 'Comment' AND heading.col_name = '# Detailed Table Information'
      AND label.line_no > heading.line_no
    GROUP BY table_id)"""

TABLE_DOCUMENTS = rf"""(
    SELECT *,
           'Table name: ' || table_name || E'\nTable comment:\n ' || table_comment
           || E'\nColumn names:\n ' || array_to_string(column_names, ';')
           || E'\nColumn descriptions:\n ' || array_to_string(comments, ';')
           || E'\nColumn data types:\n ' || array_to_string(data_types, ';') || chr(10)
           AS full_text,
           'Table ''' || table_name || ''' has the following columns:' || bullets AS short_text
    FROM (
        SELECT table_id AS id, namespace, table_name, coalesce(table_comment, '') AS table_comment,
               list(col_name ORDER BY line_no) AS column_names,
               list(data_type ORDER BY line_no) AS data_types,
               list(coalesce(comment, '') ORDER BY line_no) AS comments,
               string_agg(chr(10) || '- Column ''' || col_name || ''' with data type '''
                          || data_type || '''', '' ORDER BY line_no) AS bullets
        FROM catalog_listing JOIN {COLUMN_LINES} USING (table_id)
        LEFT JOIN {TABLE_COMMENTS} USING (table_id)
        WHERE NOT is_temporary
        GROUP BY ALL))"""

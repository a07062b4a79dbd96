"""Find all word pairs at edit distance 1 by traversing a trie stored as an edge table.

A state ``(word, position, node, edits)`` means that the word's first ``position`` characters reach
``node`` using ``edits`` edits. Joining the states with one level of edges gives the next states. A
state that reaches a leaf with one edit is a match. Three optimizations keep the frontier small:

- A single edit leaves half of a word unchanged. Each word is indexed forwards and backwards, and
  traversal starts below the unchanged half (Mihov and Schulz, "Fast Approximate Search in Large
  Dictionaries", 2004). This skips the dense top levels of the trie, where every character matches.
- Each word length has its own roots, and each pair is searched from one side only: the longer word,
  or the one whose differing character sorts later. Insertions therefore never need to be tried.
- Paths are compressed, so an edge spans all characters up to the next branch. A node has at most
  one edge per character, and depth depends on the branches along a path, not on the longest word.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.frames import store, disable_broadcast
from promptframe.operators.relational import union_all

logger = logging.getLogger(__name__)

FORWARDS, BACKWARDS = ">", "<"


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return all pairs ``(word, near)`` that differ by exactly one code point.

    The edit may be an insertion, deletion or substitution. Each pair appears once, in either order.
    Values of ``word`` must be distinct and non-empty. The input is read twice.
    """
    states, matches = _initial_states(words), []
    for level, edges in enumerate(build_trie_levels(words), 1):
        logger.info("Walking level %d of the trie", level)
        next_states = store(_advance_states(states, edges), "trie_frontier")
        matches.append(next_states.filter("is_leaf"))
        states = next_states.filter("NOT is_leaf").drop("is_leaf")
    return union_all(matches).select(_word_pair_columns()).distinct()


def build_trie_levels(words: DataFrame) -> Iterator[DataFrame]:
    """Yield the materialized edges of each trie level as ``(node, label, is_leaf)``.

    A node's key consists of the direction, the word length and the prefix that leads to the node.
    An edge's target key is its source key concatenated with its label.
    """
    length = F.length("word")
    prefix_len = _exact_prefix_length(length)
    suffixes = _explode_directions(words).filter(prefix_len < length)
    suffixes = suffixes.select(
        _root_node_key(length).alias("node"),
        _drop_prefix("word", prefix_len).alias("rest"),
    )
    while True:
        keyed_suffixes = suffixes.withColumn("letter", F.left("rest", F.lit(1)))
        # A group's longest common prefix equals that of its lexicographic minimum and maximum.
        bounds = keyed_suffixes.groupBy("node", "letter").agg(
            F.min("rest").alias("first"), F.max("rest").alias("last")
        )
        is_leaf = F.col("first") == F.col("last")
        common_prefix = F.left(
            "first", _common_prefix_length(F.col("first"), F.col("last"))
        )
        label = F.when(is_leaf, F.col("first")).otherwise(common_prefix)
        edges = store(
            bounds.select("node", label.alias("label"), is_leaf.alias("is_leaf")),
            "trie",
        )
        yield edges
        internal_edges = edges.filter("NOT is_leaf").withColumn(
            "letter", F.left("label", F.lit(1))
        )
        if internal_edges.isEmpty():
            return
        next_suffixes = keyed_suffixes.join(
            disable_broadcast(internal_edges), ["node", "letter"]
        ).select(
            F.concat("node", "label").alias("node"),
            _drop_prefix("rest", F.length("label")).alias("rest"),
        )
        suffixes = store(next_suffixes, "trie_members")


def _initial_states(words: DataFrame) -> DataFrame:
    """Build start states for targets of equal length (``surplus`` 0) and one shorter (1)."""
    target_length = F.length("word") - F.col("surplus")
    states = _explode_directions(words).withColumn("surplus", F.explode(F.lit([0, 1])))
    return states.select(
        "word",
        _exact_prefix_length(target_length).alias("position"),
        _root_node_key(target_length).alias("node"),
        F.lit(0).alias("edits"),
        "surplus",
    )


def _advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along every outgoing edge that keeps its edit count at most one.

    Both join inputs are read directly from storage, so adaptive execution can split skewed nodes.
    """
    label = F.col("label")
    surplus = F.col("surplus")
    position = F.col("position")
    lookahead = F.substring("word", position + 1, F.length(label) + surplus)
    is_exact = F.startswith(lookahead, label)
    has_edit = F.col("edits") == 1
    prefix_len = _common_prefix_length(lookahead, label)
    suffix_matches = _drop_prefix(lookahead, prefix_len + 1) == _drop_prefix(
        label, prefix_len + 1 - surplus
    )
    edits = (
        # At a leaf, an unused surplus counts as deleting the word's last character.
        F.when(is_exact, F.greatest("edits", F.when(F.col("is_leaf"), surplus)))
        .when(has_edit | ((surplus == 0) & (label > lookahead)), None)
        .when(suffix_matches, 1)
    )
    next_states = states.join(disable_broadcast(edges), "node").select(
        "word",
        (position + F.length(F.when(is_exact, label).otherwise(lookahead))).alias(
            "position"
        ),
        F.concat("node", label).alias("node"),
        edits.alias("edits"),
        "surplus",
        "is_leaf",
    )
    return next_states.filter(F.col("edits") >= F.col("is_leaf").cast("int"))


def _word_pair_columns() -> list[Column]:
    """Return the ``word`` and ``near`` columns for a state that has reached a leaf."""
    columns = {
        "word": F.col("word"),
        "near": _drop_prefix("node", F.instr("node", ":")),
    }
    is_reversed = F.col("node").startswith(BACKWARDS)
    return [
        F.when(is_reversed, F.reverse(column)).otherwise(column).alias(name)
        for name, column in columns.items()
    ]


def _explode_directions(words: DataFrame) -> DataFrame:
    word_by_direction = F.create_map(
        F.lit(FORWARDS), "word", F.lit(BACKWARDS), F.reverse("word")
    )
    return words.select(F.explode(word_by_direction).alias("direction", "word"))


def _exact_prefix_length(length: Column) -> Column:
    return F.shiftright(length + (F.col("direction") == BACKWARDS).cast("int"), 1)


def _root_node_key(length: Column) -> Column:
    prefix = F.left("word", _exact_prefix_length(length))
    return F.concat("direction", length.cast("string"), F.lit(":"), prefix)


def _drop_prefix(text: Column | str, prefix_len: Column) -> Column:
    return F.substr(text, prefix_len + 1)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, which must differ."""
    is_equal = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_differs = F.left(left, F.lit(1)) != F.left(right, F.lit(1))
    return F.when(first_differs, 0).otherwise(
        F.array_position(is_equal, False).cast("int") - 1
    )

"""Backfill missing wish lists by extracting items from the letter text.

Letters that already have a list serve as training data for which bigrams end an item: "socks" is a
wished item after "wool" but not after "lost". An unseen bigram backs off to its second word's mean
score over all distinct preceding words, which generalizes to new brands, colours and phrasings.
Each item span then extends left to the nearest function word, unless that word is part of a listed
item like "box of crayons". Negated requests are ignored.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once
from promptframe.operators.relational import join_lookup
from promptframe.plans.letter_reports import parse_wished_items
from promptframe.sources.tables import overwrite_table
from promptframe.workspace import materialize

MIN_LISTED_SHARE = 0.5
# The last words of listed items are hashed into this many buckets to bound the broadcast size.
WORD_BUCKETS = 1 << 20

PUNCTUATION = ',.;:!?"()\n'
# English stop words that surround an item without being part of it.
FUNCTION_WORDS = (
    "a an the some any another this that these those my your our his her their"
    " one two three four five six seven eight nine ten many more"
    " and or but also plus too please maybe"
    " about at by for from in of on to with"
    " i me we us you it am is are was be have has"
    " bring get give like love need send want wish"
).split()

_TOKEN = rf"[{PUNCTUATION}]|[^\s{PUNCTUATION}]+"
# Matches from a negation such as "not want" to the end of its clause.
_DECLINED = (
    r"(?i)n(?:ot|['’]t|ever) (?:want|need|like|bring|send|give|get)\b"
    rf"[^{PUNCTUATION}]*?(?= but |[{PUNCTUATION}]|$)"
)


class ItemWordStats(NamedTuple):
    """Two lookup tables keyed by bigram: ``word`` and its preceding token, ``before``.

    Attributes:
        pairs: The fraction of each bigram's occurrences that end a listed item (``listed_share``).
        phrases: The tokens of each listed item that ends in the bigram and has a function word.
    """

    pairs: DataFrame
    phrases: DataFrame


def learn_item_words(letters: DataFrame) -> ItemWordStats:
    """Learn which bigrams end an item from the letters that have a list.

    A word inside a listed item, like "doll" in "doll house", is neither a positive nor a negative
    example. Most words never end an item and are filtered out early to avoid processing them.
    """
    items = letters.select(F.explode_outer(parse_wished_items(letters)).alias("item"))
    items = materialize(items.distinct())
    last_word_buckets = items.select(
        _hash_bucket(_stem(F.substring_index("item", " ", -1))).alias("bucket")
    )
    endings = F.transform(
        parse_wished_items(letters), lambda item: F.substring_index(item, " ", -2)
    )

    def is_item_ending(*tokens: Column | str) -> Column:
        return F.array_contains("endings", F.concat_ws(" ", *tokens))

    is_listed = is_item_ending("token") | is_item_ending("before", "token")
    bigram_stats = (
        _explode_content_words(letters.filter(_has_list()), endings.alias("endings"))
        .join(
            F.broadcast(last_word_buckets.distinct()),
            _hash_bucket("word") == F.col("bucket"),
            "left_semi",
        )
        .filter(is_listed | ~is_item_ending("token", F.get("tokens", F.col("pos") + 1)))
        .groupBy("word", "before")
        .agg(F.avg(is_listed.cast("int")).alias("listed_share"))
    )
    phrase = F.col("phrase")
    spans_function_word = _is_content_word(F.get(phrase, 0)) & ~F.forall(
        phrase, _is_content_word
    )
    last_token, prev_token = (
        F.try_element_at(phrase, F.lit(index)) for index in (-1, -2)
    )
    phrases = items.select(_tokens("item").alias("phrase")).filter(spans_function_word)
    return ItemWordStats(
        bigram_stats,
        phrases.withColumns({"word": _stem(last_token), "before": prev_token}),
    )


def extract_lists(
    letters: DataFrame, word_stats: ItemWordStats, min_share: float = MIN_LISTED_SHARE
) -> DataFrame:
    """Return ``letter_id`` and ``extracted_list`` for letters with at least one extracted item."""
    bigram_stats = materialize(word_stats.pairs)
    # Group all function words into one context, since they are least predictive of the next word.
    context_stats = bigram_stats.groupBy(
        "word", F.when(_is_content_word(F.col("before")), F.col("before"))
    )
    context_stats = context_stats.agg(F.avg("listed_share").alias("share"))
    unigram_stats = context_stats.groupBy("word").agg(
        F.avg("share").alias("usual_share")
    )
    texts = materialize(letters.select("letter_id", "letters").distinct())
    candidates = _explode_content_words(texts, F.col("letter_id")).drop(
        "tokens", "token"
    )
    known_candidates = join_lookup(
        candidates, unigram_stats.filter("usual_share > 0"), "word", "inner"
    )
    scored_candidates = join_lookup(known_candidates, bigram_stats, ["word", "before"])
    item_ends = scored_candidates.filter(
        F.coalesce("listed_share", "usual_share") >= min_share
    )
    item = F.array_join(
        F.slice("tokens", F.col("start") + 1, F.expr("pos - start + 1")), " "
    )
    item_span = F.struct(
        "start", (-F.col("pos")).alias("shortness"), item.alias("item")
    )
    return (
        join_lookup(item_ends, word_stats.phrases, ["word", "before"])
        .join(
            texts.select("letter_id", _tokenize_wishes("letters").alias("tokens")),
            "letter_id",
        )
        .withColumn("start", _find_item_start())
        .groupBy("letter_id")
        .agg(F.sort_array(F.collect_set(item_span)).alias("found"))
        .select(
            "letter_id",
            F.array_join(_remove_nested_items("found"), ", ").alias("extracted_list"),
        )
    )


def backfill_lists(letters: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with the deduplicated letters and their comma-separated ``final_list``.

    ``origin`` records whether the list was 'given', 'extracted' from the text or still 'missing'.
    """
    extracted_lists = extract_lists(
        letters.filter(~_has_list()), learn_item_words(letters)
    )
    origin = (
        F.when(_has_list(), "given")
        .when(F.isnotnull("extracted_list"), "extracted")
        .otherwise("missing")
    )
    final_list = F.when(_has_list(), F.col("final_list")).otherwise(
        F.col("extracted_list")
    )
    backfilled = (
        letters.dropDuplicates(["letter_id"])
        .join(extracted_lists, "letter_id", "left")
        .withColumns({"final_list": final_list, "origin": origin})
    )
    return overwrite_table(backfilled.drop("extracted_list"), table)


def _has_list() -> Column:
    return F.coalesce(F.col("final_list").rlike("[^ ,]"), F.lit(False))


def _explode_content_words(letters: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return one row per content word. Tokens are lowercased; ``word`` has no trailing "s"."""
    prev_token = F.coalesce(F.get("tokens", F.col("pos") - 1), F.lit("."))
    return (
        letters.select(
            passthrough_col, _tokenize_wishes(F.lower("letters")).alias("tokens")
        )
        .select("*", F.posexplode_outer("tokens").alias("pos", "token"))
        .filter(_is_content_word(F.col("token")))
        .withColumns({"word": _stem(F.col("token")), "before": prev_token})
    )


def _tokens(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _tokenize_wishes(text: Column | str) -> Column:
    return _tokens(F.regexp_replace(text, _DECLINED, ""))


def _stem(token: Column) -> Column:
    return F.rtrim(token, F.lit("s"))


def _hash_bucket(word: Column | str) -> Column:
    return F.pmod(F.hash(word), F.lit(WORD_BUCKETS))


def _is_content_word(token: Column) -> Column:
    return ~token.isin(*PUNCTUATION, *FUNCTION_WORDS)


def _find_item_start() -> Column:
    """Find the start index by scanning left from ``pos`` past any matching ``phrase`` and content words."""

    def find_start(reversed_tokens: Column) -> Column:
        phrase_length = F.array_size("phrase")
        matches_phrase = F.slice(reversed_tokens, 1, phrase_length) == F.reverse(
            "phrase"
        )
        min_length = F.when(matches_phrase, phrase_length).otherwise(1)
        extends_item = F.transform(
            reversed_tokens,
            lambda token, offset: (offset < min_length) | _is_content_word(token),
        )
        return (
            F.col("pos")
            + 2
            - F.array_position(F.array_append(extends_item, False), False)
        )

    prefix_tokens = F.transform(F.slice("tokens", 1, F.col("pos") + 1), F.lower)
    return evaluate_once(F.reverse(prefix_tokens), find_start).cast("int")


def _remove_nested_items(spans_col: str) -> Column:
    """Return items not nested in another. Spans must be sorted by start, then longest first."""

    def is_outermost(span: Column, index: Column) -> Column:
        prior_negated_ends = F.slice(F.col(spans_col)["shortness"], 1, index)
        return F.coalesce(
            span["shortness"] < F.array_min(prior_negated_ends), F.lit(True)
        )

    return F.filter(spans_col, is_outermost)["item"]

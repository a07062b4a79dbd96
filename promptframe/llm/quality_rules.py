"""Filter out documents that are outliers within their language and source.

Long words are normal in German and symbols are normal on programming forums, so the rules use
adaptive thresholds. Each ratio is summarised in a quantile sketch per language and source, and a
document fails if it lies far outside its group's interquartile range (IQR). A corpus without
outliers is left unchanged. Only built-in Spark functions are used; text metrics are computed once
and the text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm import quantile_sketch
from promptframe.llm.frames import (
    row_key,
    unique_column_name,
    store,
    expand_struct,
    anti_join_keys,
)
from promptframe.llm.text_measures import measure_text

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 50


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio ``count / per`` of two :func:`measure_text` metrics.

    Flags unusually high ratios, and also low ones if ``two_sided``. A group's IQR is floored at
    ``min_spread``, since most texts may have an identical ratio. Ratios of short texts are noisier,
    so thresholds are widened by a tolerance of ``noise / sqrt(per)``.
    """

    name: str
    count: str
    per: str
    min_spread: float
    noise: float
    two_sided: bool = False

    def ratio(self) -> Column:
        return F.try_divide(self.count, self.per)

    def is_broken(self, thresholds: Column) -> Column:
        tolerance = F.try_divide(F.lit(self.noise), F.sqrt(self.per))
        too_high = self.ratio() > thresholds["high"] + tolerance
        too_low = self.ratio() < thresholds["low"] - tolerance
        return too_high | too_low if self.two_sided else too_high


RULES = (
    QualityRule(
        "word_length",
        "word_chars",
        "n_words",
        min_spread=0.5,
        noise=10.0,
        two_sided=True,
    ),
    QualityRule("symbols", "n_symbols", "n_words", min_spread=0.03, noise=1.0),
    QualityRule("capitals", "n_capitals", "word_chars", min_spread=0.05, noise=2.0),
    QualityRule(
        "non_letters", "n_non_letters", "word_chars", min_spread=0.04, noise=3.0
    ),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.1, noise=0.5),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", min_spread=0.05, noise=2.0
    ),
)


def sketch_ratios(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch of each rule's ratio per ``lang`` and ``source``.

    Sketches from different crawls can be combined with a union.
    """
    ratios = F.create_map(
        *(column for rule in rules for column in (F.lit(rule.name), rule.ratio()))
    )
    ratios_df = metrics_df.select(
        "lang", "source", F.explode(ratios).alias("rule", "ratio")
    )
    return quantile_sketch.build_sketch(ratios_df, ["lang", "source", "rule"], "ratio")


def compute_adaptive_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return a ``thresholds`` map from rule name to (low, high) per ``lang`` and ``source``.

    Groups with fewer than ``min_group_size`` documents fall back to language-level quartiles, or to
    corpus-level quartiles if the language is also too small.
    """

    def compute_quartiles(scope: str, *keys: str) -> DataFrame:
        quartiles_df = quantile_sketch.estimate_quantiles(
            sketches, keys, lower=0.25, upper=0.75
        )
        key = F.struct(*keys).alias(f"{scope}_key")
        return quartiles_df.select(key, F.struct("n", "lower", "upper").alias(scope))

    group_key = F.col("group_key")
    language_key = F.struct(
        group_key["lang"].alias("lang"), group_key["rule"].alias("rule")
    )
    scopes_df = (
        compute_quartiles("group", "lang", "source", "rule")
        .join(
            compute_quartiles("language", "lang", "rule"),
            language_key == F.col("language_key"),
        )
        .join(
            compute_quartiles("corpus", "rule"),
            group_key["rule"] == F.col("corpus_key.rule"),
        )
    )
    eligible_scopes = (
        F.when(F.col(s)["n"] >= min_group_size, F.col(s)) for s in ("group", "language")
    )
    resolved_df = scopes_df.withColumn("chosen", F.coalesce(*eligible_scopes, "corpus"))
    min_spread = F.coalesce(
        *(F.when(F.col("rule") == r.name, r.min_spread) for r in rules)
    )
    margin = IQR_MULTIPLIER * F.greatest(F.col("upper") - F.col("lower"), min_spread)
    low = (F.col("lower") - margin).alias("low")
    high = (F.col("upper") + margin).alias("high")
    map_entries = F.sort_array(F.collect_list(F.struct("rule", F.struct(low, high))))
    return (
        resolved_df.select("group_key.*", "chosen.*")
        .groupBy("lang", "source")
        .agg(F.map_from_entries(map_entries).alias("thresholds"))
    )


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Replace ``text`` with the :func:`measure_text` metrics and the rule results.

    ``base_failed`` flags texts with fewer than ten words or with over 20% of their words in
    repeats; these are always rejected and are excluded from threshold estimation. ``broken_rules``
    lists the violated adaptive rules, and ``kept`` is true if all checks pass.

    Null and empty texts have zero counts and fail. A null ``lang`` or ``source`` is treated as a
    regular grouping value, and a ratio exactly at its threshold passes. Returns one row per input
    row, so empty input yields empty output.
    """
    metrics_df = expand_struct(documents, measure_text("text")).drop("text")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics_df = store(metrics_df, "text_measures").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    sketches = store(
        sketch_ratios(metrics_df.filter("NOT base_failed"), rules), "ratio_sketches"
    )
    thresholds_df = store(
        compute_adaptive_thresholds(sketches, rules, min_group_size), "thresholds"
    )
    group_col_name = unique_column_name(metrics_df, "group")
    group_col = F.col(group_col_name)
    join_condition = [
        F.col(key).eqNullSafe(group_col[key]) for key in ("lang", "source")
    ]
    violations = (
        F.when(rule.is_broken(group_col["thresholds"][rule.name]), rule.name)
        for rule in rules
    )
    # Spark broadcasts the thresholds if their files are small; otherwise it splits skewed partitions.
    return (
        metrics_df.join(
            thresholds_df.select(F.struct("*").alias(group_col_name)),
            join_condition,
            "left",
        )
        .withColumn("broken_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.array_size("broken_rules") == 0))
        .drop(group_col_name)
    )


def filter_by_rules(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Keep the rows that pass :func:`apply_quality_rules`, preserving all columns."""
    key = row_key(["text", "lang", "source"])
    results_df = apply_quality_rules(
        documents.select("text", "lang", "source", key.alias("key")), rules
    )
    return anti_join_keys(documents, key, results_df.filter("NOT kept").select("key"))

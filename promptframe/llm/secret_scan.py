"""Detect and redact credentials in text using regex rules and entropy.

Rules match assignments and known key formats. To catch other formats, every long run of a
character class is treated as a candidate. It is reported if a sliding window over it reaches the
entropy threshold, unless it matches the allow-list. The scan uses only built-in, row-level
expressions, so it needs no shuffle and no Python workers.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once
from promptframe.llm.entropy import CharacterClass, find_high_entropy_span
from promptframe.llm.text_spans import find_matches, replace_spans


@dataclass(frozen=True)
class SecretRule:
    """Flags the full ``pattern`` match if its ``group`` has at least ``min_length`` characters."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# About 95% of random windows reach each threshold, and a longer key spans many windows.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 20, 3.45),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.02
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # Numbers and uppercase words.
    "^(?:[0-9]+|[A-Z_]+)$",
    # Words, identifiers and paths: lowercase or capitalised parts with optional short numbers.
    "^(?:[A-Z]{0,5}+[a-z]{2,}+[0-9]{0,4}+|[/_+-]v?[0-9]{0,4}+)++$",
    # UUIDs.
    "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Integrity hashes of public files.
    "^sha(?:1|256|384|512)-",
    # Placeholders and sequential letters or digits.
    "(?i)example|placeholder|changeme|redacted|abcdefgh|01234567|12345678",
)


@dataclass(frozen=True)
class SecretScanner:
    """Configurable secret detector. Patterns are Java regular expressions.

    Attributes:
        rules: Rules for known secret formats. Their matches bypass the allow-list.
        classes: Character classes for entropy detection, each with a window size and threshold.
        allow_list: Patterns that suppress any entropy candidate containing a match.
    """

    rules: Sequence[SecretRule] = RULES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def find(self, text: Column | str) -> Column:
        """Return the secrets in ``text``, sorted by ``start`` and then by rule and class order.

        Each has ``kind``, ``start`` and ``end``. Entropy detections also set ``bits``, the highest
        per-character entropy of any window. Secrets of different kinds may overlap.
        """
        filled_text = F.coalesce(text, F.lit(""))
        rule_spans = [
            _matches(filled_text, rule, priority)
            for priority, rule in enumerate(self.rules)
        ]
        spans = F.sort_array(
            F.concat(*rule_spans, *self._random_stretches(filled_text))
        )
        fields = ("kind", "start", "end", "bits")
        return F.transform(
            spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))
        )

    def _random_stretches(self, text: Column) -> list[Column]:
        if not self.classes:
            return []
        indexed = enumerate(self.classes, len(self.rules))
        spans = F.concat(
            *(
                self._of_class(text, char_class, priority)
                for priority, char_class in indexed
            )
        )
        # Most texts have no candidates, so prefilter with a single regex covering all classes.
        alphabet = "".join(char_class.alphabet for char_class in self.classes)
        any_class = CharacterClass(
            "any", alphabet, min(char_class.window for char_class in self.classes), 0
        )
        return [F.when(text.rlike(any_class.pattern), spans).otherwise(F.array())]

    def _of_class(
        self, text: Column, char_class: CharacterClass, priority: int
    ) -> Column:
        allow_pattern = (
            "|".join(f"(?:{pattern})" for pattern in self.allow_list) or "(?!)"
        )

        def check_candidate(candidate: Column) -> Column:
            def extend_span(entropy_span: Column) -> Column:
                # Treat a remainder shorter than one window at either end as part of the key.
                start, end = (
                    candidate["start"] + entropy_span[field]
                    for field in ("start", "end")
                )
                start, end = (
                    F.when(F.abs(offset - bound) < char_class.window, bound).otherwise(
                        offset
                    )
                    for offset, bound in (
                        (start, candidate["start"]),
                        (end, candidate["end"]),
                    )
                )
                span = _span_struct(
                    char_class.name, priority, start, end, entropy_span["bits"]
                )
                return F.when(entropy_span["start"].isNotNull(), span)

            secret = evaluate_once(
                find_high_entropy_span(candidate["value"], char_class), extend_span
            )
            return F.when(~candidate["value"].rlike(allow_pattern), secret)

        return F.array_compact(
            F.transform(find_matches(text, char_class.pattern), check_candidate)
        )


def scan_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``secrets`` column; see :meth:`SecretScanner.find`.

    Positions are zero-based code point offsets, and ``end`` is exclusive. Null and empty texts
    have no secrets, and long texts are not truncated. Rows are scanned independently, so duplicate
    rows are preserved, nulls in other columns have no effect and empty input gives empty output.
    An existing ``secrets`` column is overwritten.
    """
    return documents.withColumn("secrets", scanner.find("text"))


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, using one mask for overlapping secrets.

    Null texts and texts without secrets are unchanged. All rows and other columns are preserved.
    """
    text = F.col("text")
    masked = evaluate_once(
        scanner.find(text), lambda spans: replace_spans(text, spans, mask)
    )
    return documents.withColumn("text", masked)


def _matches(text: Column, rule: SecretRule, priority: int) -> Column:
    def to_span_if_long_enough(match: Column, group_value: Column) -> Column:
        span = _span_struct(
            rule.name,
            priority,
            match["start"],
            match["end"],
            F.lit(None).cast("double"),
        )
        return F.when(F.length(group_value) >= rule.min_length, span)

    def filter_matches(matches: Column) -> Column:
        group_values = matches["value"]
        if rule.group:
            captures = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            group_values = F.when(F.array_size(matches) > 0, captures).otherwise(
                group_values
            )
        return F.array_compact(
            F.zip_with(matches, group_values, to_span_if_long_enough)
        )

    return evaluate_once(find_matches(text, rule.pattern), filter_matches)


def _span_struct(
    kind: str, priority: int, start: Column, end: Column, bits: Column
) -> Column:
    """Build a span struct whose field order makes it sort by ``start``, then by ``priority``."""
    fields = {
        "start": start,
        "place": F.lit(priority),
        "kind": F.lit(kind),
        "end": end,
        "bits": bits,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))

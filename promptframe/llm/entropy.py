"""The Shannon entropy of a window that slides over a string, as a built-in column expression.

A window of w characters, of which c are alike, has log2(w) - sum(c * log2(c)) / w bits for each
character. Moving it on changes two counts and so two terms of that sum, whatever its width.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once

# The sum is kept in whole billionths of a bit, so that no rounding builds up along a string.
UNITS_PER_BIT = 10**9
# The counts are the codes of an ASCII string, in which one can be replaced without a loop.
MAX_WINDOW = 127


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` that keys are written in, and the entropy at which a window looks random."""

    name: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not self.alphabet or not 1 < self.window <= MAX_WINDOW:
            raise ValueError(
                f"A class needs an alphabet and a window of 2 to {MAX_WINDOW}"
            )

    @property
    def pattern(self) -> str:
        """Matches the maximal runs of the alphabet that fill a window."""
        ranges: list[list[int]] = []
        for code in sorted(set(map(ord, self.alphabet))):
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
        members = "".join(rf"\x{{{first:x}}}-\x{{{last:x}}}" for first, last in ranges)
        return f"[{members}]{{{self.window},}}"


def find_high_entropy_span(run: Column, kind: CharacterClass) -> Column:
    """Slide the class's window over a ``run`` of its alphabet.

    Returns a struct of ``bits``, the highest entropy of any window, and of ``start`` and ``end``,
    which enclose all windows that reach the class's threshold and are null if none does.
    """
    width = kind.window
    terms = [round(n * math.log2(max(n, 1)) * UNITS_PER_BIT) for n in range(width + 1)]
    term = F.lit(terms).cast("array<bigint>")
    highest_sum = math.floor((math.log2(width) - kind.min_bits) * width * UNITS_PER_BIT)

    def counted(tally: Column, symbol: Column, change: int) -> Column:
        count = F.ascii(F.substring(tally["counts"], symbol, 1))
        return _named_struct(
            counts=F.overlay(tally["counts"], F.char(count + change), symbol),
            sum=tally["sum"] + term[count + change] - term[count],
        )

    def slide_over(symbols: Column) -> Column:
        def step(state: Column, entering: Column) -> Column:
            end = state["read"] + 1
            start = state["read"] + 1 - width
            shrunk = F.when(start > 0, counted(state["tally"], symbols[start - 1], -1))
            moved = evaluate_once(
                shrunk.otherwise(state["tally"]),
                lambda tally: counted(tally, entering, 1),
            )

            def judged(tally: Column) -> Column:
                full_sum = F.when(start >= 0, tally["sum"])
                is_random = full_sum <= highest_sum
                return _named_struct(
                    tally=tally,
                    read=end,
                    least_sum=F.least(state["least_sum"], full_sum),
                    start=F.coalesce(state["start"], F.when(is_random, start)),
                    end=F.when(is_random, end).otherwise(state["end"]),
                )

            return evaluate_once(moved, judged)

        empty = _named_struct(counts=F.lit("\0" * len(kind.alphabet)), sum=term[0])
        unset = F.lit(None).cast("int")
        first = _named_struct(
            tally=empty, read=F.lit(0), least_sum=term[width], start=unset, end=unset
        )
        return F.aggregate(symbols, first, step, result)

    def result(state: Column) -> Column:
        bits = math.log2(width) - state["least_sum"] / (width * UNITS_PER_BIT)
        return _named_struct(start=state["start"], end=state["end"], bits=bits)

    places = F.transform(
        F.split(run, ""), lambda letter: F.position(letter, F.lit(kind.alphabet))
    )
    return evaluate_once(places, slide_over)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))

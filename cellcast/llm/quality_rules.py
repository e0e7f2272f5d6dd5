"""Quality rules: a table of thresholds compiled into one Spark projection.

Every document is measured once (lengths, symbols, stop words, repeated
lines and phrases) with Spark's own functions, and every rule of the table
becomes one comparison on those measures. Nothing is shuffled and no user
function runs, so the scan of the texts is the whole cost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.texts import words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine für ist mit nicht sich und von zu "
    "avec dans de des du elle en est et la le les pas pour que qui sur un une "
    "con de del el en es la las lo los no para por que se su un una y"
).split()

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Keep documents whose measure lies between ``low`` and ``high``, both included."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_words_per_word", low=0.005),
    Rule("duplicate_line_share", high=0.7),
    Rule("capital_share", high=0.5),
)


def _per(part: Column, whole: Column) -> Column:
    """``part / whole``, 0 where there is nothing to divide by."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words_in_repeats(split: Column, run: int) -> Column:
    """Number of words inside runs of ``run`` words that occur twice or more."""

    def windows(parts: Column) -> Column:
        # The last ``run - 1`` windows are cut short and so equal no other.
        return F.transform(
            parts,
            lambda word, i: F.struct(
                F.xxhash64(word, *[F.get(parts, i + k) for k in range(1, run)]).alias("hash"), i.alias("at")
            ),
        )

    def covered(ordered: Column) -> Column:
        # Sorted by hash, a window that occurs twice lies next to its equal.
        repeated = F.filter(
            ordered,
            lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"]) | (x["hash"] == F.get(ordered, i + 1)["hash"]),
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(*[x["at"] + k for k in range(run)]))))
        )

    return _bind(split, lambda parts: _bind(F.sort_array(windows(parts)), covered))


def measure(docs: DataFrame, text_col: str = "text", run: int = 3) -> DataFrame:
    """Add the counts that the rules compare.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier line), ``n_stop_words``, ``n_capitals`` (capital letters) and
    ``n_repeat_words``: words inside any run of ``run`` words that occurs
    twice or more in the text, the first occurrence included. A NULL or
    blank text counts 0 everywhere. Existing columns of these names are
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = docs.withColumn("_words", words(F.col(text_col))).withColumn("_lines", lines)
    return (
        split.withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
                "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
                "n_repeat_words": _words_in_repeats(F.col("_words"), run).cast("long"),
            }
        )
        .drop("_words", "_lines")
    )


def ratios() -> dict[str, Column]:
    """The measures that rules may name, from the counts of ``measure``."""
    n = F.col("n_words")
    return {
        "n_words": n,
        "mean_word_length": _per(F.col("word_chars"), n),
        "symbols_per_word": _per(F.col("n_symbols"), n),
        "stop_words_per_word": _per(F.col("n_stop_words"), n),
        "duplicate_line_share": _per(F.col("n_dup_lines"), F.col("n_lines")),
        "capital_share": _per(F.col("n_capitals"), F.col("word_chars")),
        "repeated_word_share": _per(F.col("n_repeat_words"), n),
    }


def broken_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the measures whose rule a document breaks, in the table's order."""
    values = ratios()
    checks = []
    for rule in rules:
        value = values[rule.measure]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        checks.append(F.when(outside, F.lit(rule.measure)))
    return F.array_compact(F.array(*checks))


def apply_rules(
    docs: DataFrame,
    text_col: str = "text",
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """``docs`` with its counts, ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed`` marks texts of under ``min_words`` words and texts of
    which more than ``max_repeated_percent`` percent of the words lie in
    repeated phrases. A document is kept when it passes that and breaks no
    rule. Every input row gives one output row; repeated rows get equal
    results.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    return (
        measure(docs, text_col)
        .withColumn("base_failed", failed)
        .withColumn("broken_rules", broken_rules(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )

"""Quality filtering with interpretable rules over text statistics: two fixed rules, then a learned decision list.

Statistics and rules are evaluated as row-level Spark expressions, so there is no shuffle and no Python on
the executors. A word is a run of characters other than ASCII whitespace.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import safe_divide
from ledgerrisk.llm.decision_list import Rule, first_matching_rule, learn_rules
from ledgerrisk.llm.frames import (
    sample_labelled_docs,
    sanitize_text,
    unpack_row,
    with_struct_fields,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LABELLED_ROWS = 10_000

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_stops": "[.!?]",
}
# These characters make up most of a text and match no class above, so they are stripped once before counting.
_IGNORED_CHARS_PATTERN = "[a-z ]+"
_WINDOW_WORDS = 3
_POSITION_BITS = 32

# Features available to learned rules, as SQL expressions over the columns of ``with_statistics``.
RULE_STATISTICS = {
    "n_words": "double(n_words)",
    "mean_word_length": safe_divide("word_chars", "n_words"),
    "symbols_per_word": safe_divide("n_symbols", "n_words"),
    "stops_per_word": safe_divide("n_stops", "n_words"),
    "capital_share": safe_divide("n_capitals", "word_chars"),
    "digit_share": safe_divide("n_digits", "word_chars"),
    "repeat_word_share": safe_divide("n_repeat_words", "n_words"),
    "dup_line_share": safe_divide("n_dup_lines", "n_lines"),
    "words_per_line": safe_divide("n_words", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count statistics for ``text`` (all 0 if it is null or empty) and a ``base_failed`` flag.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``n_lines``: non-blank lines, and ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_digits`` and ``n_stops`` (``.!?``).
    * ``base_failed``: the text has fewer than 50 words, or over half of them are repeated.
    """
    # Each step's columns are used several times by the next, so the optimizer computes them once, in generated code.
    texts = docs.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
    parsed = texts.select(
        "row",
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace("text", _IGNORED_CHARS_PATTERN, "").alias("marks"),
    )
    counts = with_struct_fields(
        parsed.withColumn("keys", _window_keys(F.col("words"))), _counts()
    )
    docs_with_counts = unpack_row(
        counts,
        **{name: F.col(name) for name in counts.drop(*parsed.columns, "keys").columns},
    )
    return docs_with_counts.withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS
) -> list[Rule]:
    """Learn rules that identify documents with a ``quality`` label of 0, from a sample of at most ``labelled_rows``.

    Only the sample's statistics are collected to the driver. Documents that fail the fixed rules are excluded,
    since they never reach the decision list. Returns no rules unless both classes are present.
    """
    sample = with_statistics(
        sample_labelled_docs(docs, labels, ["quality"], labelled_rows)
    ).filter("NOT base_failed")
    rows = sorted(
        sample.selectExpr(
            "xxhash64(doc_id)", "quality", *RULE_STATISTICS.values()
        ).collect()
    )
    _, quality, *features = (
        np.array(rows, float).reshape(-1, len(RULE_STATISTICS) + 2).T
    )
    return learn_rules(dict(zip(RULE_STATISTICS, features)), quality == 0)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``with_statistics`` columns, ``rejected_by`` (``base``, a rule's description, or null) and ``kept``.

    A null or empty text fails the fixed rules. If several rules match, the first is reported.
    """
    matched_rule = first_matching_rule(
        rules,
        {name: F.expr(expression) for name, expression in RULE_STATISTICS.items()},
    )
    evaluated = with_statistics(docs).withColumn(
        "rejected_by", F.when(F.col("base_failed"), "base").otherwise(matched_rule)
    )
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _counts() -> Column:
    """Build a struct of all statistics from the ``words``, ``lines``, ``marks`` and ``keys`` columns."""
    stats = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_repeat_words": _count_repeated_words(F.col("words"), F.col("keys")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        **{
            name: F.length("marks")
            - F.length(F.regexp_replace("marks", f"{char_class}+", ""))
            for name, char_class in _CHARACTER_CLASSES.items()
        },
    }
    return F.struct(*(stat.cast("long").alias(name) for name, stat in stats.items()))


def _window_at(words: Column, position: Column) -> list[Column]:
    return [F.get(words, position + offset) for offset in range(_WINDOW_WORDS)]


def _window_keys(words: Column) -> Column:
    """Return sorted keys packing each n-gram's hash (high bits) and position. Non-nullable numbers sort fastest."""

    def encode_key(position: Column) -> Column:
        return F.shiftleft(
            F.hash(*_window_at(words, position)).cast("long"), _POSITION_BITS
        ).bitwiseOR(position)

    last_start = F.size(words) - _WINDOW_WORDS
    return F.sort_array(
        F.transform(F.sequence(F.lit(0), F.greatest(last_start, F.lit(0))), encode_key)
    )


def _filter_to_duplicates(
    sorted_array: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that have the same ``key_func`` value as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        previous = F.get(sorted_array, index - 1)
        following = F.get(sorted_array, index + 1)
        return (key_func(element) == key_func(previous)) | (
            key_func(element) == key_func(following)
        )

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(words: Column, keys: Column) -> Column:
    """Count the word positions covered by duplicate n-grams. Only the few with equal hashes are compared by text."""

    def decode_ngram(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_window_at(words, position)).alias("words"),
            position.alias("place"),
        )

    def count_covered_positions(ngrams: Column) -> Column:
        starts = _filter_to_duplicates(ngrams, lambda ngram: ngram["words"])["place"]
        spans = F.transform(
            starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    candidate_keys = _filter_to_duplicates(
        keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    return _let(
        F.sort_array(F.transform(candidate_keys, decode_ngram)), count_covered_positions
    )

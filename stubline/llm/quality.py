"""Document quality filtering: two fixed rules, then interpretable rules learned from labels.

Statistics and rules are built-in Spark expressions, so evaluating a corpus takes a single scan
with no Python UDFs and no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stubline.llm.corpus import (
    WORD_PATTERN,
    sample_labelled_documents,
    let,
    sanitized_text,
)
from stubline.llm.decision_list import Rule, first_matching_rule, learn_rules

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The regex character class counted by each column.
_CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_spaces": r"[\x20\x09-\x0D]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"\P{L}",
}

# Features available to rules, as (numerator, denominator). Ties go to the earlier feature.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "n_chars"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _map_sliding_windows(items: Column, func) -> Column:
    """Apply ``func(start, *window)`` to each sliding window. Requires at least one full window."""
    starts = sequence(lit(0), size(items) - REPEAT_WINDOW)
    return transform(
        starts, lambda i: func(i, *(items[i + k] for k in range(REPEAT_WINDOW)))
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    def to_window_struct(start: Column, *window: Column) -> Column:
        return struct(concat_ws(" ", *window).alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.text.isin(
                get(sorted_windows, i - 1).text, get(sorted_windows, i + 1).text
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), width)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return let(
        let(
            sort_array(_map_sliding_windows(words, to_window_struct)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )


def _word_counts(words: Column) -> Column:
    def compute_counts(hashes: Column) -> Column:
        # Hashes cheaply rule out repeats in most texts. Only the rest need string comparison.
        distinct_hashes = array_distinct(
            _map_sliding_windows(hashes, lambda _, *window: xxhash64(*window))
        )
        n_repeat_words = (
            when(size(words) <= REPEAT_WINDOW, 0)
            .when(size(distinct_hashes) > size(words) - REPEAT_WINDOW, 0)
            .otherwise(_count_words_in_repeated_windows(words))
        )
        consecutive_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
        return struct(
            size(words).cast("long").alias("n_words"),
            n_repeat_words.cast("long").alias("n_repeat_words"),
            size(consecutive_repeats).cast("long").alias("n_stutters"),
        )

    return let(transform(words, lambda word: xxhash64(word)), compute_counts)


def _line_counts(lines: Column) -> Column:
    n_lines = size(lines).cast("long")
    n_dup_lines = n_lines - size(array_distinct(lines))
    return struct(n_lines.alias("n_lines"), n_dup_lines.alias("n_dup_lines"))


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols``, text counts, ``RATIOS`` and ``base_failed`` for each row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, ``n_repeat_words`` counts words in 8-grams that occur more than once, and
    ``n_stutters`` counts words equal to the previous word. All counts are 0 for null text, and a
    ratio is 0 when its denominator is 0.
    """
    text = col("text")
    n_chars = length("text").cast("long")
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    char_counts = {
        name: n_chars - length(regexp_replace(text, pattern, ""))
        for name, pattern in _CHARACTER_COUNTS.items()
    }
    ratios = {name: zeroifnull(try_divide(*counts)) for name, counts in RATIOS.items()}
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    # Use generators: unlike projections, they are not recomputed in filters on their columns.
    return (
        docs.select(*passthrough_cols, sanitized_text())
        .select("*", inline(transform(array(words), _word_counts)))
        .select("*", inline(transform(array(lines), _line_counts)))
        .withColumns({"n_chars": n_chars, **char_counts})
        .withColumn("word_chars", col("n_chars") - col("n_spaces"))
        .withColumns({**ratios, "base_failed": base_failed})
        .drop("text")
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that flag low quality from up to ``max_examples`` labels (``doc_id, quality``).

    Only ``RATIOS`` are collected to the driver, and only for documents that pass the fixed rules.
    Null and conflicting labels are ignored. Returns no rules if there are no low-quality examples.
    """
    examples = compute_text_statistics(
        sample_labelled_documents(docs, labels, "quality", max_examples), "label"
    )
    rows = examples.filter(~col("base_failed")).select(*RATIOS, ~col("label")).collect()
    return learn_rules(rows, list(RATIOS))


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], passthrough_col: Column | str
) -> DataFrame:
    return (
        compute_text_statistics(docs, passthrough_col)
        .withColumn("rule", first_matching_rule(rules))
        .withColumn("kept", ~col("base_failed") & col("rule").isNull())
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, text statistics, the first matching ``rule`` and ``kept`` for each row.

    Statistics come from :func:`compute_text_statistics`. A row is kept unless it is too short, is
    too repetitive or matches a rule, so null or empty text is rejected. Rows are evaluated
    independently of their ids.
    """
    return _apply_quality_rules(docs, rules, "doc_id")


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`evaluate_quality` marks as ``kept``."""
    return (
        _apply_quality_rules(docs, rules, struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )

"""Rule-based quality filtering: a table of thresholds, compiled into one native projection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    char,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from larder.llm.text import WORD_PATTERN, split_words

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on are as with be by at this from
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par pas sur au
    de la que el en y a los del se las por un para con no una su al es
    """.split())
_BULLETS = ("- ", "* ", "• ")


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on ``count / per``, applied to texts of at least ``from_words`` words.

    ``count`` and ``per`` name metric columns added by :func:`apply_quality_rules`. If ``per`` is
    omitted, the raw count is checked. The rule passes when the denominator is 0.
    """

    name: str
    count: str
    per: str | None = None
    least: float = 0.0
    most: float = float("inf")
    from_words: int = 0

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true when the rule is violated."""
        value = try_divide(self.count, self.per or lit(1))
        is_applicable = value.isNotNull() & (col("n_words") >= self.from_words)
        return is_applicable & ~value.between(self.least, self.most)


RULES = (
    QualityRule("length", "n_words", least=MIN_WORDS),
    QualityRule("word_length", "word_chars", per="n_words", least=2, most=15),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.25),
    QualityRule("letters", "n_letter_words", per="n_words", least=0.6),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.02, from_words=50),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_cut_off_lines", per="n_lines", most=0.5),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add text metrics and rule results to every row, without a shuffle or Python UDFs.

    Metrics are computed over the full ``text``:

    - ``n_words``, ``word_chars`` (in code points), ``n_letter_words`` and ``n_stop_words``;
    - ``n_symbols``, the number of characters in ``#*$%&|<>``;
    - ``n_repeat_words``, the words covered by 8-word windows that occur more than once in the text;
    - ``n_lines`` (non-blank lines), including ``n_dup_lines`` (duplicates of an earlier line),
      ``n_bullet_lines`` and ``n_cut_off_lines`` (ending in an ellipsis).

    ``base_failed`` flags texts with fewer than 20 words or more than 30% repeated words, which are
    rejected regardless of ``rules``. ``broken_rules`` lists the violated rules, and ``kept`` is
    true when the base checks and all rules pass.

    Null or empty texts get 0 for every metric and ``kept`` is false. Rows are evaluated
    independently, so duplicate rows are preserved and ids may be null. Input columns with the same
    names as the added columns are overwritten.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    words_and_lines = struct(
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def compute_metrics(parsed: Column) -> Column:
        counts = _text_metrics(text, parsed["words"], parsed["lines"], stop_words)
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    # Unlike a plain column, a generator is not inlined into each predicate of a downstream filter.
    metrics = inline(transform(array(words_and_lines), compute_metrics))
    metrics_df = documents.drop(*documents.select(metrics).columns).select("*", metrics)
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    rule_results = array(*[when(rule.is_broken(), rule.name) for rule in rules])
    violations = array_compact(rule_results.cast("array<string>"))
    passed = ~base_failed & (size(violations) == 0)
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": passed, "broken_rules": violations}
    )


def _text_metrics(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def ends_with_ellipsis(line: Column) -> Column:
        return rtrim(line).endswith("...") | rtrim(line).endswith("…")

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letter_words": count_if(words, lambda word: word.rlike(r"\p{L}")),
        "n_stop_words": count_if(words, lambda word: word.isin(stop_word_forms)),
        "n_lines": size(lines),
        "n_bullet_lines": count_if(
            lines, lambda line: ltrim(line).substr(1, 2).isin(*_BULLETS)
        ),
        "n_cut_off_lines": count_if(lines, ends_with_ellipsis),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate windows, skipping the exact check if all window hashes differ."""
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    word_hash_bytes = concat_ws(
        "", transform(words, lambda w: char(F.hash(w).bitwiseAND(127)))
    )

    def hash_windows(sketch: Column) -> Column:
        starts = sequence(lit(1), n_windows)
        return transform(
            starts, lambda start: xxhash64(substring(sketch, start, REPEAT_WINDOW))
        )

    def count_duplicates(hashes: Column) -> Column:
        has_duplicate_hashes = size(array_distinct(hashes)) < n_windows
        return when(has_duplicate_hashes, _count_duplicate_window_words(words, hashes))

    n_repeated = _eval_once(
        _eval_once(word_hash_bytes.cast("binary"), hash_windows), count_duplicates
    )
    return coalesce(when(n_windows > 1, n_repeated), lit(0))


def _count_duplicate_window_words(words: Column, hashes: Column) -> Column:
    """Count words in duplicate windows: sort by hash to find candidates, then by text to verify."""
    keys = transform(
        hashes, lambda window_hash, start: shiftleft(window_hash, 32) + start
    )
    candidates = _items_with_duplicate_keys(keys, lambda key: shiftright(key, 32))

    def extract_window(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        window = concat_ws(
            " ", *[get(words, start + offset) for offset in range(REPEAT_WINDOW)]
        )
        return struct(window.alias("window"), start.alias("at"))

    duplicates = _items_with_duplicate_keys(
        transform(candidates, extract_window), lambda x: x["window"]
    )
    return _eval_once(sort_array(duplicates["at"]), _count_covered_words)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items with a non-unique key. ``key`` must be the items' leading sort key."""

    def find_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return _eval_once(sort_array(items), find_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, n: acc + n
    )


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]

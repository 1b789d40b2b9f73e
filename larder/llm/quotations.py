"""Native expressions that take a message apart into its own text and its quotations.

A line's quote level is the number of ``>`` at its start. A line like "On Monday, Kim wrote:"
belongs to the deeper quotation that follows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

# How mail clients end an attribution, in English, German, French and Spanish.
_ATTRIBUTION_VERBS = "wrote:|writes:|schrieb:|écrit :|escribió:"
_ATTRIBUTION = (
    rf"(?md)^((?:[ \t]*+>)*+)[^\n]*+(?<={_ATTRIBUTION_VERBS})\n+(?=\1[ \t]*+>)"
)
_QUOTED_LINE = r"(?md)^[ \t]*+>[^\n]*+\n?"
_QUOTE_MARKERS = r"^[ \t>]*+"
_NON_WORD_CHARS = r"[^\p{L}\p{N}]+"


def strip_quotations(text: Column) -> Column:
    """The message without its quotations, their attributions and the blank lines left over."""
    unquoted = regexp_replace(_strip_attributions(text), _QUOTED_LINE, "")
    return btrim(regexp_replace(unquoted, r"\n{3,}", "\n\n"), lit(" \t\n"))


def hash_passages(text: Column) -> Column:
    """An array of the ``level``, ``hash`` and ``size`` of every line and every paragraph.

    Hashes ignore case, punctuation and spacing. So a quotation is recognised if it keeps any whole
    line, or any whole paragraph however that was wrapped anew.
    """

    def parse(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_MARKERS, 0), lit(">"))
        words = trim(regexp_replace(lower(line), _NON_WORD_CHARS, " "))
        return struct(level.alias("level"), words.alias("words"))

    def describe(passage: Column) -> Column:
        words = passage["words"]
        fields = [xxhash64(words).alias("hash"), length(words).alias("size")]
        return struct(passage["level"].alias("level"), *fields)

    lines = transform(split(_strip_attributions(text), "\n"), parse)
    both = flatten(
        transform(array(lines), lambda each: concat(each, _group_into_paragraphs(each)))
    )
    return array_distinct(
        transform(F.filter(both, lambda each: each["words"] != ""), describe)
    )


def _strip_attributions(text: Column) -> Column:
    unified = regexp_replace(coalesce(text, lit("")), r"\r\n?", "\n")
    return regexp_replace(unified, _ATTRIBUTION, "")


def _group_into_paragraphs(lines: Column) -> Column:
    """Runs of lines of one level without a blank one, joined; in time linear in the lines."""

    def with_lead(line: Column, place: Column) -> Column:
        before = get(lines, place - 1)
        continues = (before["level"] == line["level"]) & (before["words"] != "")
        lead = when(continues, " ").otherwise(format_string("\n%d:", line["level"]))
        return concat(lead, line["words"])

    def parse(paragraph: Column) -> Column:
        level = substring_index(paragraph, ":", 1).try_cast("int")
        words = trim(substring_index(paragraph, ":", -1))
        return struct(level.alias("level"), words.alias("words"))

    return transform(split(concat_ws("", transform(lines, with_lead)), "\n"), parse)

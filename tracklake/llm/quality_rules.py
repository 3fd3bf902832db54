"""Quality rules: a table of thresholds on text ratios, applied in one projection."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be by this from or an at "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur avec il elle "
    "el y los del se las por con para su al lo como más no"
)


class Rule(NamedTuple):
    """A text passes if ``measure`` lies from ``least`` to ``most``; None is no bound."""

    name: str
    measure: str
    least: float | None
    most: float | None


#: Measures are SQL expressions over the counts that ``judged`` makes.
RULES = (
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", None, 0.2),
    Rule("stop_words", "n_stop_words / n_words", 0.02, None),
    Rule("repeated_lines", "n_dup_lines / n_lines", None, 0.5),
)


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, stop_words: str = STOP_WORDS) -> DataFrame:
    """Counts, failed rules and verdict of each document's whole text.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words inside any window of 8 words that occurs
    twice or more), ``n_lines`` (lines with a word), ``n_stop_words``,
    ``base_failed`` (under 20 words, or over 30% of the words repeated),
    ``failed_rules`` and ``kept``.  A null or wordless text counts 0 everywhere,
    fails the base and is not kept.  Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blank = "[\\x20\\x09-\\x0D]"
    listed = [w for w in dict.fromkeys(stop_words.split())]
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(text, f"{blank}+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(listed))).cast("bigint").alias("n_stop_words"),
    )
    failed = [F.when(~_within(rule), F.lit(rule.name)) for rule in rules]
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counted.withColumns({"base_failed": base, "failed_rules": F.array_compact(F.array(*failed))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def _within(rule: Rule) -> Column:
    """Whether the rule holds; a ratio to 0 words or lines breaks no rule."""
    over, under = rule.measure.split(" / ")
    measure = F.expr(f"try_divide({over}, {under})")
    bounds = F.lit(True)
    if rule.least is not None:
        bounds &= measure >= rule.least
    if rule.most is not None:
        bounds &= measure <= rule.most
    return F.coalesce(bounds, F.lit(True))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of 8 words that occur more than once."""

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (WINDOW - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def covered(found: Column) -> Column:
        by_hash = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bound(by_hash, lambda s: _cover(F.sort_array(F.array_compact(F.transform(s, _twin(s))))))

    def counted(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))

    return F.when(F.size(words) > WINDOW, _bound(words, lambda w: _bound(hashed(w), counted))).otherwise(0)


def _twin(by_hash: Column) -> Callable[[Column, Column], Column]:
    """The start of a window, or null if neither neighbour in hash order equals it."""

    def start(window: Column, at: Column) -> Column:
        before, after = F.get(by_hash, at - 1)["h"], F.get(by_hash, at + 1)["h"]
        return F.when((window["h"] == before) | (window["h"] == after), window["i"])

    return start


def _cover(starts: Column) -> Column:
    """How many positions windows at these ascending starts cover."""
    none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))

    def add(state: Column, start: Column) -> Column:
        new = state["n"] + F.least(F.lit(WINDOW), start - state["last"])
        return F.struct(new.alias("n"), start.alias("last"))

    return F.aggregate(starts, none, add, lambda state: state["n"])

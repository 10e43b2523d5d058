"""Quality rules: a table of thresholds compiled into one projection over each whole text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import bind
from riskframe.llm.columns import words

WINDOW = 8

#: Frequent function words of each language; a text of prose has some of them.
STOP_WORDS = {
    "en": ["the", "and", "of", "to", "in", "is", "that", "with", "for", "be", "have", "was"],
    "de": ["der", "die", "das", "und", "in", "ist", "nicht", "mit", "ein", "eine", "zu", "von"],
    "fr": ["le", "la", "les", "de", "et", "des", "un", "une", "est", "dans", "que", "en"],
    "es": ["el", "la", "los", "de", "y", "en", "un", "una", "es", "que", "se", "por"],
}


@dataclass(frozen=True)
class Rule:
    """A measure must lie within [low, high]; an open end is None, and a null measure passes."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("n_words", low=20),
    Rule("repeat_word_ratio", high=0.30),
    Rule("mean_word_chars", low=2.0, high=20.0),
    Rule("symbol_ratio", high=0.05),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.40),
    Rule("stutter_ratio", high=0.20),
)
BASE_MEASURES = ("n_words", "repeat_word_ratio")


def _repeat_words(tokens: Column) -> Column:
    """Words that lie in a run of eight words found at least twice in the text."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def covered(at: Column) -> Column:
        # Ascending starts: each run adds eight words, less those that the next run covers too.
        return F.aggregate(F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)),
                                                                F.lit(WINDOW))), F.lit(0), lambda a, b: a + b)

    def repeated(run: Column) -> Column:
        order = F.array_sort(F.transform(run, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(order, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]),
            F.get(s, i - 1)["h"] == x["h"], F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        return bind(F.array_sort(F.transform(twice, lambda x: x["i"])), covered)

    found = bind(tokens, lambda w: F.when(F.size(w) > WINDOW, bind(windows(w), lambda run: F.when(
        F.size(F.array_distinct(run)) < F.size(run), repeated(run)))))
    return F.coalesce(found, F.lit(0)).cast("long")


def _stop_words(tokens: Column, lang: Column) -> Column:
    """How many words are function words of the text's language; null for a language without a list."""
    count = F.lit(None).cast("int")
    for code, listed in STOP_WORDS.items():
        count = F.when(lang == code, F.size(F.filter(tokens, lambda w: F.lower(w).isin(listed)))).otherwise(count)
    return count


def measures(docs: DataFrame, text: str = "text", lang: str | None = "lang") -> DataFrame:
    """Add the counts and ratios that rules may name. A null text counts as empty; its ratios are null."""
    raw, taken = F.coalesce(F.col(text), F.lit("")), F.col("__words")
    lines = F.filter(F.split(raw, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_words = F.col("n_words")
    return (
        docs.withColumn("__words", words(F.col(text)))
        .withColumns({
            "n_words": F.size(taken).cast("long"),
            "word_chars": F.length(F.translate(raw, " \t\n\x0b\x0c\r", "")).cast("long"),
            "n_symbols": (F.length(raw) - F.length(F.translate(raw, "#*$%&|<>", ""))).cast("long"),
            "__lines": F.struct(F.size(lines).alias("n"), F.size(F.array_distinct(lines)).alias("distinct")),
            "n_repeat_words": _repeat_words(taken),
            "__stutter": F.size(bind(taken, lambda w: F.filter(w, lambda x, i: x == F.get(w, i - 1)))),
            "n_stop_words": _stop_words(taken, F.col(lang)) if lang else F.lit(None).cast("int"),
        })
        .withColumns({
            "n_dup_lines": (F.col("__lines.n") - F.col("__lines.distinct")).cast("long"),
            "repeat_word_ratio": F.try_divide("n_repeat_words", n_words),
            "mean_word_chars": F.try_divide("word_chars", n_words),
            "symbol_ratio": F.try_divide("n_symbols", "word_chars"),
            "stop_word_ratio": F.try_divide("n_stop_words", n_words),
            "stutter_ratio": F.try_divide("__stutter", n_words),
            "dup_line_ratio": F.try_divide(F.col("__lines.n") - F.col("__lines.distinct"), F.col("__lines.n")),
        })
        .drop("__words", "__lines", "__stutter")
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """The whole table of thresholds as one condition; true where every rule holds."""
    held = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure)
        if rule.low is not None:
            held = held & F.coalesce(value >= rule.low, F.lit(True))
        if rule.high is not None:
            held = held & F.coalesce(value <= rule.high, F.lit(True))
    return held


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", lang: str | None = "lang") -> DataFrame:
    """Add every measure, ``base_failed`` (too short or too repetitive) and ``kept`` (all rules hold).

    Null and empty texts have no words and fail. Columns of the input that share a measure's name are replaced.
    """
    base = tuple(r for r in rules if r.measure in BASE_MEASURES)
    return measures(docs, text, lang).withColumns({"base_failed": ~passes(base), "kept": passes(rules)})

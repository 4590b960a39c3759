"""Rule-based document quality: one threshold table compiled into one projection.

Every measure is a built-in Spark expression over the whole text, and every rule is
a closed range for a ratio of measures, so filtering a corpus is a single pass
without a shuffle.

Defined results: a NULL or blank text has no words and fails the length rule.
Repeated rows are judged alike. Columns of the input other than the text are
ignored and may have any name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.texts import WORD_BREAK, nested, words

REPEAT_WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "on",
    "der", "die", "das", "und", "den", "von", "zu", "ist", "mit", "nicht",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "pour",
    "el", "los", "las", "que", "y", "en", "por", "con", "una", "del",
]


class Rule(NamedTuple):
    """A document passes if ``measure / per`` lies between ``low`` and ``high`` (None: no limit)."""

    name: str
    measure: str
    per: str | None
    low: float | None
    high: float | None


RULES = [
    Rule("length", "n_words", None, 20, None),
    Rule("word_length", "word_chars", "n_words", 2, 20),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("exclamations", "n_exclamations", "n_words", None, 0.2),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, None),
    Rule("repeated_lines", "dup_line_chars", "line_chars", None, 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", None, 0.3),
]


def measures(frame: DataFrame, text: str) -> DataFrame:
    """``frame`` with the text column replaced by the measures that rules can use.

    n_repeat_words counts the words inside windows of eight consecutive words that
    occur at least twice in the text, the first occurrence included. dup_line_chars
    counts the characters of lines that stood in the text before, so that a short line
    weighs little even in a text of few lines.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    without = lambda pattern: F.length(body) - F.length(F.regexp_replace(body, pattern, ""))
    kept = [c for c in frame.columns if c != text]
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = frame.select(
        *kept,
        words(F.col(text)).alias("words"),
        lines.alias("lines"),
        without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )
    chars = lambda lines: F.length(F.array_join(lines, "")).cast("long")
    hashed = parts.select(
        *kept,
        "n_symbols",
        "n_exclamations",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        chars("lines").alias("line_chars"),
        (chars("lines") - chars(F.array_distinct("lines"))).alias("dup_line_chars"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windowed = hashed
    for shift in (1, 2, 4):  # the hash of 8 words grows from pairs of 1, 2 and 4: each word's hash, shifted by its place
        windowed = windowed.withColumn("hashes", _paired(F.col("hashes"), shift))
    windowed = windowed.withColumnRenamed("hashes", "windows")
    kept = [c for c in windowed.columns if c != "windows"]
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = windowed.select(*kept, F.when(repeats, placed).alias("ordered"))
    return ordered.select(*kept, F.coalesce(_covered(F.col("ordered")), F.lit(0)).cast("long").alias("n_repeat_words"))


def _paired(hashes: Column, shift: int) -> Column:
    """Each hash combined with the one ``shift`` places later; empty if there is none."""
    size = F.greatest(F.size(hashes) - shift, F.lit(0))
    return F.zip_with(
        F.slice(hashes, 1, size), F.slice(hashes, shift + 1, size), lambda x, y: x.bitwiseXOR(F.shiftleft(y, shift))
    )


def _covered(ordered: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once; equal hashes are neighbours in ``ordered``."""
    repeated = F.filter(
        ordered, lambda x, i: (x["h"] == F.get(ordered, i + 1)["h"]) | (x["h"] == F.get(ordered, i - 1)["h"])
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["n"] + i + REPEAT_WINDOW - F.greatest(acc["end"], i)).alias("n"), (i + REPEAT_WINDOW).alias("end")
        ),
        lambda acc: acc["n"],
    )


def verdict(rules: list[Rule] = RULES) -> Column:
    """True where every rule of the table holds, as one expression over the measures."""
    passed = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure).cast("double")
        if rule.per:
            value = value / F.greatest(F.col(rule.per), F.lit(1))
        if rule.low is not None:
            passed = passed & (value >= rule.low)
        if rule.high is not None:
            passed = passed & (value <= rule.high)
    return passed


def judge(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Every document as struct ``row`` with its measures and the verdict ``kept``."""
    rows = nested(docs, F.col(f"`{text}`").alias("text"))
    return measures(rows, "text").withColumn("kept", verdict(rules))


def keep_good(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, unchanged.

    Rejected rows are dropped by exploding nothing: Spark would copy the measures into a
    plain filter condition and compute them several times.
    """
    judged = judge(docs, text, rules)
    return judged.select("row", F.explode(F.when(F.col("kept"), F.array(F.lit(True))))).select("row.*")

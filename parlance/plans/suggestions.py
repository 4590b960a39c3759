"""Intents to suggest for requests that the bot did not match, from similar ones that it did.

Requests are compared as sets of words. Two sets that share at least half of all their words
share one of the rarest words of each, more exactly one of the first half and one more, counted
from the rarest. So only these are joined, and every pair found is then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.operators.details import conversation_messages

MIN_SIMILARITY = 0.5


def word_set(text: Column) -> Column:
    """The different words of a text in lower case, in code-point order: runs of letters, marks and numbers."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))))


def _rarest(sets: DataFrame, frequency: DataFrame) -> DataFrame:
    """The rarest half of each set's words and one more, with their ``place`` in it from the rarest on, and its ``size``."""
    ranked = sets.select("key", F.explode("words").alias("word")).join(frequency, "word")
    ordered = ranked.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("held", "word"))).alias("ranked"))
    size = F.size("ranked")
    first = F.slice("ranked", 1, F.floor(size * (1 - MIN_SIMILARITY)).cast("int") + 1)
    return ordered.select("key", size.alias("size"), F.posexplode(first).alias("place", "r")).select("key", "size", "place", "r.word")


def _candidates(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs ``key``, ``other`` of sets that may be similar enough, all that are included.

    Only keys and single words are joined, as sets of long messages would be repeated for each of their words.
    From the first shared word on, both sets must have enough words left.
    """
    every = asked.unionByName(known).dropDuplicates(["key"])
    frequency = every.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("held"))
    wanted = _rarest(asked, frequency)
    offered = _rarest(known, frequency).toDF("other", "other_size", "other_place", "word")
    left = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    enough = left * (1 + MIN_SIMILARITY) >= MIN_SIMILARITY * (F.col("size") + F.col("other_size"))
    return wanted.join(offered.hint("merge"), "word").where(enough).select("key", "other").distinct()


def unmatched_request_suggestions(conversations: DataFrame) -> DataFrame:
    """Per different word set of unmatched user messages, the intent most frequent among the most similar matched ones."""
    said = conversation_messages(conversations).where((F.lower("type") == "user_input") & F.col("content").isNotNull())
    said = said.select(word_set(F.col("content")).alias("words"), F.coalesce("is_ne", F.lit(False)).alias("unmatched"), "intent")
    counted = said.where((F.size("words") > 0) & (F.col("unmatched") | F.col("intent").isNotNull()))
    intent = F.when(~F.col("unmatched"), F.col("intent")).alias("intent")
    counted = counted.groupBy("words", "unmatched", intent).agg(F.count("*").alias("n"))
    counted = counted.withColumn("key", F.unhex(F.md5(F.array_join("words", " ").cast("binary")))).checkpoint()
    asked = counted.where("unmatched").select("key", "words", F.col("n").alias("messages"))
    known = counted.where("NOT unmatched")

    asked_sets, known_sets = asked.select("key", "words"), known.select("key", "words").dropDuplicates(["key"])
    equal = asked_sets.join(known_sets.select("key"), "key", "left_semi")  # no other set is as similar
    others = asked_sets.join(known_sets.select("key"), "key", "left_anti")
    pairs = _candidates(others, known_sets).join(others.hint("merge"), "key")
    pairs = pairs.join(known_sets.toDF("other", "other_words").hint("merge"), "other")
    shared = F.size(F.array_intersect("words", "other_words"))
    similarity = shared / (F.size("words") + F.size("other_words") - shared)
    pairs = pairs.select("key", "other", similarity.alias("similarity")).where(F.col("similarity") >= MIN_SIMILARITY)
    pairs = pairs.unionByName(equal.select("key", F.col("key").alias("other"), F.lit(1.0).alias("similarity")))
    intents = pairs.join(known.select(F.col("key").alias("other"), "intent", "n").hint("merge"), "other")
    intents = intents.groupBy("key", "similarity", "intent").agg(F.sum("n").alias("n"))
    best = F.min(F.struct(-F.col("similarity"), -F.col("n"), F.col("intent"), F.col("similarity"))).alias("best")
    return asked.join(intents.groupBy("key").agg(best), "key", "left").select(
        F.array_join("words", " ").alias("request_words"),
        "messages",
        F.col("best.similarity").alias("similarity"),
        F.col("best.intent").alias("suggested_intent"),
    )

"""Line deduplication by log templates.

Lines that recur in many documents (licence notes, menus, mastheads, counters) are
removed even where parts of them vary. As in log parsing, a tree of fixed depth sorts
the lines: first by token count, then by their leading tokens. Within a leaf, a position
whose tokens vary is a variable field, and the rest is the line's template. A leaf with too
many variable fields holds several templates: it is split by a further token of each line,
the most frequent one that is not common to the leaf, until every part is one template or
too small to recur.

A template recurs if many different texts hold it, wherever it stands in them, alone or in
a block with others. Equal texts count once. Texts that consist almost wholly of shared lines
are copies of one page, and a group of them counts as one text: copying a page neither makes
its own lines boilerplate nor hides the boilerplate of others. Finding such copies is left to
near-duplicate detection.

All steps are built-in Spark expressions. Only hashes are shuffled to count templates;
whole texts move once, to lose their lines.

Defined results: NULL and blank texts are returned as they are. A text that has nothing but
recurring lines is returned without them, blank or empty. Blank lines are neither counted nor
dropped. Equal texts lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.components import components
from parlance.llm.texts import nested, text_key

# Level 1 of the tree is the token count; this many leading tokens follow, and more where a leaf is split.
LEADING_TOKENS = 2
# A template recurs if at least so many different texts hold it.
MIN_TEXTS = 10
# Texts with more than this share of their characters in shared lines are copies of a page.
MAX_SHARED = 0.8
# In a leaf, a position is constant if one token holds at least this share of its different lines.
CONSTANT_SHARE = 0.5
# Leaves with more variable fields than this share are different lines, not one template.
# Tokens that split a leaf are left out of the share, as they are constant by choice.
MAX_VARIABLE_SHARE = 0.4

# Lines of one template are dealt to so many tasks.
SALTS = 16

FIELD = "<*>"
# A whole token that holds a digit: numbers, dates, versions, identifiers, addresses.
NUMERIC_TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """One row per nonblank line of the texts: the text's key, the line's number,
    the line with its numbers masked, its leaf in the tree, its size and that of all lines of the text."""

    def mask(line: Column) -> Column:
        return F.trim(F.when(line.rlike("[0-9]"), F.regexp_replace(line, NUMERIC_TOKEN, FIELD)).otherwise(line))

    texts = docs.select(
        text_key(F.col(text)).alias("key"), F.transform(F.split(F.col(text), "\n"), mask).alias("lines")
    )
    size = F.octet_length(F.array_join("lines", ""))
    rows = texts.select("key", size.alias("total"), F.posexplode("lines").alias("line", "masked")).where(
        F.col("masked").rlike(r"[^\x20\x09-\x0D]")
    )
    tokens = F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(" "), F.lit(""))) + 1
    return rows.select(
        "key",
        "line",
        "masked",
        F.xxhash64("masked").alias("hash"),
        F.octet_length("masked").alias("size"),
        "total",
        tokens.alias("n_tokens"),
        F.xxhash64(tokens, F.substring_index("masked", " ", LEADING_TOKENS)).alias("leaf"),
    )


def _busy(lines: DataFrame, leaf: str, n: Column) -> DataFrame:
    """Leaves with different lines that are together frequent enough for a template."""
    sizes = lines.groupBy(leaf).agg(n.alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    return sizes.where((F.col("n") >= MIN_TEXTS) & (F.col("low") != F.col("high"))).select(leaf)


def _generalised(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """For lines that share a template with variable fields: the line's ``hash`` and that of its template.

    ``parsed`` holds the hashes of ``lines``; only the different lines of busy leaves are cut into tokens.
    Each split takes a token that less than half of the leaf's lines hold, so there are few rounds.
    """
    different = (
        lines.join(_busy(parsed, "leaf", F.count("*")), "leaf", "left_semi")
        .groupBy("leaf", "n_tokens", "hash", "masked")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    found, splits = different.select("hash", F.col("leaf").alias("general")).limit(0), 0
    while not different.isEmpty():
        tokens = different.select("leaf", "hash", "n", F.posexplode(F.split("masked", " ")).alias("position", "token"))
        votes = tokens.groupBy("leaf", "position", "token").agg(F.count("*").alias("votes"), F.sum("n").alias("texts"))
        fields = votes.groupBy("leaf", "position").agg(F.max("votes").alias("top"), F.sum("votes").alias("size"))
        varies = F.col("top") < CONSTANT_SHARE * F.col("size")
        leaves = fields.groupBy("leaf").agg(
            F.collect_list(F.when(varies, F.col("position"))).alias("variable"), F.max("size").alias("size")
        )
        judged = different.join(leaves, "leaf").withColumn(
            "single", F.size("variable") <= MAX_VARIABLE_SHARE * (F.col("n_tokens") - splits)
        )
        blank = F.transform(
            F.split("masked", " "), lambda token, i: F.when(F.array_contains("variable", i), FIELD).otherwise(token)
        )
        general = F.xxhash64("leaf", F.array_join(blank, " ")).alias("general")
        found = found.unionByName(judged.where("single").select("hash", general))
        mixed = judged.where(~F.col("single")).select("leaf", "n_tokens", "hash", "masked", "n", "size")
        # A token that too few lines hold cannot lead to a template that recurs.
        best = (
            tokens.drop("n")
            .join(votes.where(F.col("texts") >= MIN_TEXTS), ["leaf", "position", "token"])
            .join(mixed.select("hash", "size"), "hash")
            .where(F.col("votes") < CONSTANT_SHARE * F.col("size"))
            .groupBy("hash")
            .agg(F.max(F.struct("votes", (-F.col("position")).alias("place"), "token")).alias("best"))
        )
        parts = mixed.join(best, "hash").withColumn("leaf", F.xxhash64("leaf", "best.place", "best.token"))
        parts = parts.select("leaf", "n_tokens", "hash", "masked", "n").checkpoint()
        different = parts.join(_busy(parts, "leaf", F.sum("n")), "leaf", "left_semi").checkpoint()
        splits += 1
    return found


def parsed_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every nonblank line of the texts: ``key``, ``line``, ``template``, ``size``, ``total``.

    The hashes are checkpointed, so that what follows does not parse the texts again.
    """
    lines = _lines(docs.select(F.col(f"`{text}`").alias("text")), "text")
    parsed = lines.select("key", "line", "hash", "size", "total", "leaf").checkpoint()
    return parsed.join(_generalised(lines, parsed), "hash", "left").select(
        "key", "line", "size", "total", F.coalesce("general", "hash").alias("template")
    )


def _held_by(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Lines joined with their templates. One template may hold any share of the lines, so these are dealt out."""
    salted = templates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    lines = lines.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int"))
    return lines.join(salted, ["template", "salt"]).drop("salt")


def shared_lines(parsed: DataFrame) -> DataFrame:
    """The lines whose template stands in at least ``MIN_TEXTS`` different texts (``texts``), once for equal texts."""
    held = parsed.groupBy("template").agg(F.count_distinct("key").alias("texts")).where(F.col("texts") >= MIN_TEXTS)
    return _held_by(parsed, held).dropDuplicates(["key", "line"]).checkpoint()


def recurring_templates(shared: DataFrame) -> DataFrame:
    """Templates that many texts hold, where the copies of a page count as one text.

    Copies are known by the rarest lines that they share: few of them lack these. The two rarest lines of
    each copy belong to one page, and so do all lines that such pairs connect. So a page that grows
    from version to version stays one page, although every version has other rarest lines.
    """
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("texts", "template"))), 1, 2)["template"]
    copy = F.sum("size") > MAX_SHARED * F.max("total")
    texts = shared.groupBy("key").agg(copy.alias("copy"), rarest.alias("rarest"))
    links = texts.where(F.col("copy") & (F.size("rarest") == 2)).select(F.get("rarest", F.lit(0)).alias("a"), F.get("rarest", F.lit(1)).alias("b"))
    joined = components(links.distinct()).toDF("first", "root")
    texts = texts.withColumn("first", F.when(F.col("copy"), F.get("rarest", F.lit(0)))).join(joined, "first", "left")
    page = F.coalesce("root", "first", F.xxhash64("key"))
    held = shared.select("template", "key").join(texts.select("key", page.alias("page")), "key")
    pages = held.groupBy("template").agg(F.count_distinct("page").alias("pages"))
    return pages.where(F.col("pages") >= MIN_TEXTS).select("template")


def drop_recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every document as struct ``row``, with ``kept_text``, ``n_lines`` and ``n_dropped``."""
    shared = shared_lines(parsed_lines(docs, text))
    drops = (
        _held_by(shared, recurring_templates(shared))
        .groupBy("key")
        .agg(F.collect_set("line").alias("drops"))
    )
    rows = nested(docs, text_key(F.col(f"`{text}`")).alias("key")).join(drops, "key", "left")
    body = F.col("row").getField(text)
    lines = F.split(body, "\n")
    left = F.filter(lines, lambda line, i: ~F.array_contains("drops", i))
    some = F.col("drops").isNotNull()
    return rows.select(
        "row",
        F.when(some, F.array_join(left, "\n")).otherwise(body).alias("kept_text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.when(some, F.size("drops")).otherwise(0).cast("long").alias("n_dropped"),
    )

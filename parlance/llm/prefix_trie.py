"""Trie of the openings that conversations share, built as a z-fast trie.

A node is a sequence of turns with which conversations start. The trie is kept compacted: chains
of nodes with one child and no end are one row, whose ``edge`` lists them. A turn sequence is
known by a 128-bit hash, the XOR of its turns' hashes, each taken with its position.

To find where a conversation leaves the trie, its openings are looked up in a table of handles.
The handle of a compacted node is its opening at the two-fattest depth of its edge (the number
there that most powers of two divide). A binary search over fat numbers so needs one lookup for
each bit of the conversation's length. Conversations are inserted in batches, a small one first:
the openings that many share are then known, and the next batch adds only what is new below them.

Sums over subtrees double their reach in every round. At the end, the edges are expanded into
one row per node.

Defined results: turns are ordered by number (NULL first), then role and text; a NULL role or text
counts as empty. Repeated rows are turns of their own. Equal conversations share all their nodes.
Conversations without turns end at the root. Without conversations there are no nodes. The
hashes of one conversation, 40 bytes a turn, are one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The first batch holds one conversation in so many.
FIRST_BATCH = 16
# Rows of a table that very many conversations look up are repeated so often, to share the work.
SALTS = 8
# Ids of conversations that end at a node are put together in runs of at most so many.
RUN_IDS = 4096

PREFIX = "struct<a: bigint, b: bigint>"
NODE_SCHEMA = (
    f"node {PREFIX}, up {PREFIX}, above int, depth int, "
    f"edge array<struct<prefix: {PREFIX}, size: bigint, total: bigint>>"
)
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``: for each opening its ``prefix`` hash, bytes of the last text (``size``) and of all (``total``)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(order))
    mark = lambda seed: F.xxhash64(F.lit(seed), "depth", "role", "text")
    rows = rows.select("conv_id", "depth", mark(1).alias("a"), mark(2).alias("b"), F.octet_length("text").cast("long").alias("size"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    prefix = F.struct(F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"))
    steps = rows.select("conv_id", F.struct("depth", prefix.alias("prefix"), "size", F.sum("size").over(so_far).alias("total")).alias("s"))
    path = F.transform(F.array_sort(F.collect_list("s")), lambda s: F.struct(s["prefix"], s["size"], s["total"]))
    return steps.groupBy("conv_id").agg(path.alias("path"))


# ------------------------------------------------------------------------ search


def _fattest(low: str, high: str) -> Column:
    """The number in (low, high] that the highest power of two divides."""
    return F.expr(f"shiftleft(shiftright({high}, length(bin({low} ^ {high})) - 1), length(bin({low} ^ {high})) - 1)")


def _look_up(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """Left join on ``key``; one key may hold any share of the rows, and no two rows of ``table``."""
    salted = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("end"), F.lit(SALTS)).cast("int"))
    return rows.join(salted, [key, "salt"], "left").drop("salt")


def exit_points(strings: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each string its exit node, if any, and ``known``, how many of its turns the trie holds."""
    edge = F.col("edge")
    handle = F.element_at(edge, _fattest("above", "depth") - F.col("above"))["prefix"]
    handles = nodes.select(handle.alias("handle"), "node", "above", F.col("depth").alias("extent"))
    longest = strings.agg(F.max(F.size("path"))).first()[0] or 0
    found = strings.withColumns({"low": F.lit(0), "high": F.size("path")})
    for _ in range(longest.bit_length()):
        open_ = F.col("low") < F.col("high")
        fat = F.when(open_, _fattest("low", "high"))
        found = found.withColumn("fat", fat).withColumn("handle", F.get("path", F.col("fat") - 1)["prefix"])
        found = _look_up(found, "handle", handles)
        whole = F.coalesce(F.get("path", F.col("extent") - 1)["prefix"] == F.col("node"), F.lit(False))
        low = F.when(F.col("node").isNull(), F.col("low")).when(whole, F.col("extent")).otherwise(F.col("above"))
        high = F.when(F.col("node").isNull() & open_, F.col("fat") - 1).when(whole | ~open_, F.col("high")).otherwise(F.col("above"))
        found = found.withColumns({"new_low": low, "high": high}).drop("low", "fat", "handle", "node", "above", "extent")
        found = found.withColumnRenamed("new_low", "low")
    children = nodes.withColumn("child", F.get("edge", F.lit(0))["prefix"])
    found = found.withColumn("child", F.get("path", F.col("low"))["prefix"])
    found = _look_up(found, "child", children)
    shared = F.size(F.array_intersect(F.col("edge.prefix"), F.col("path.prefix")))
    known = F.when(F.col("node").isNull(), F.col("low")).otherwise(F.col("above") + shared)
    return found.select(*strings.columns, "node", "above", "depth", known.alias("known"))


# --------------------------------------------------------------------- insertion


def _split(nodes: DataFrame, located: DataFrame) -> DataFrame:
    """The nodes, with edges cut where a string leaves them or ends on them."""
    inside = (F.col("known") > F.col("above")) & (F.col("known") < F.col("depth"))
    cuts = located.where(inside).groupBy("node").agg(F.array_sort(F.collect_set("known")).alias("cuts"))
    rows = nodes.join(cuts, "node", "left")
    bounds = F.concat(F.array("above"), F.coalesce("cuts", F.array().cast("array<int>")), F.array("depth"))
    rows = rows.withColumn("bounds", bounds)
    parts = rows.select("*", F.posexplode(F.slice("bounds", F.lit(2), F.size("bounds") - 1)).alias("i", "to"))
    start = F.get("bounds", F.col("i"))
    ending = lambda at: F.get("edge", at - F.col("above") - 1)["prefix"]
    return parts.select(
        ending(F.col("to")).alias("node"),
        F.when(F.col("i") == 0, F.col("up")).otherwise(ending(start)).alias("up"),
        start.alias("above"),
        F.col("to").alias("depth"),
        F.slice("edge", start - F.col("above") + 1, F.col("to") - start).alias("edge"),
    )


def _grown(located: DataFrame) -> DataFrame:
    """Compacted nodes for the turns of the strings that the trie does not hold."""
    new = F.expr("""
        transform(
            slice(path, known + 1, size(path) - known),
            (step, i) -> struct(known + i + 1 AS depth, step AS step, get(path, known + i - 1).prefix AS up,
                                get(path, known + i + 1).prefix AS next))""")
    rows = located.where(F.col("known") < F.size("path")).select("conv_id", F.explode(new).alias("s")).select("conv_id", "s.*")
    fresh = rows.groupBy("step", "up", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        (F.count("next") < F.count("*")).alias("ends"),
        F.min("next").alias("first"),
        F.max("next").alias("last"),
    )
    stop = F.col("ends") | (F.col("first") != F.col("last"))
    # The nodes of which a conversation is the smallest member are one chain; it is cut after each end or fork.
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    chains = fresh.withColumn("chain", F.coalesce(F.sum(stop.cast("int")).over(before), F.lit(0)))
    links = chains.groupBy("conv_id", "chain").agg(F.array_sort(F.collect_list(F.struct("depth", "step", "up"))).alias("links"))
    first, last = F.get("links", F.lit(0)), F.element_at("links", F.lit(-1))
    return links.select(
        last["step"]["prefix"].alias("node"),
        F.coalesce(first["up"], _root()).alias("up"),
        (first["depth"] - 1).alias("above"),
        last["depth"].alias("depth"),
        F.col("links.step").alias("edge"),
    )


def insert(nodes: DataFrame, strings: DataFrame) -> DataFrame:
    """The trie with a batch of distinct strings (``conv_id``, ``end``, ``path``) added."""
    located = exit_points(strings, nodes).checkpoint()
    return _split(nodes, located).unionByName(_grown(located)).checkpoint()


# ------------------------------------------------------------------------- sums


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Adds up ``n_convs``, ``bytes``, ``distinct``, ``n_leaves`` and the least ``conv_id`` over each node's subtree.

    After k rounds a node has the sums of all nodes less than 2^k below it, and ``jump`` leads 2^k up.
    """
    sums = ["n_convs", "bytes", "distinct", "n_leaves"]
    state = nodes.withColumn("jump", F.col("up"))
    while not (moving := state.where("jump IS NOT NULL")).isEmpty():
        below = moving.groupBy(F.col("jump").alias("node")).agg(
            *[F.sum(c).alias(f"more_{c}") for c in sums], F.min("conv_id").alias("lower")
        )
        added = state.join(below, "node", "left").withColumns(
            {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in sums} | {"conv_id": F.least("conv_id", "lower")}
        )
        jumps = below.select("node").join(state, "node").select(F.col("node").alias("jump"), F.col("jump").alias("further"))
        state = _look_up(added.select(*state.columns), "jump", jumps).withColumn("jump", F.col("further"))
        state = state.drop("further").checkpoint()
    return state.drop("jump")


def _end_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending, in decimal, joined by commas."""
    runs = members.groupBy("end", F.floor(F.col("conv_id") / RUN_IDS).alias("run")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Runs of one node follow each other, so only the digest in progress is held."""
        current, so_far = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if (a, b) == current:
                    so_far.update(b",")
                else:
                    if current:
                        done.append((*current, so_far.hexdigest()))
                    current, so_far = (a, b), hashlib.sha256()
                so_far.update(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, so_far.hexdigest())], columns=["a", "b", "ends_sha256"])

    ordered = runs.select("end.*", "run", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "run")
    found = ordered.drop("run").mapInPandas(digest, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ones, without turns. Columns: ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below or at
    the node), ``saved_tokens`` (bytes of text that need not be processed again if openings are
    shared, over the subtree) and ``ends_sha256`` (digest of the conversations that end there).
    """
    spark = turns.sparkSession
    paths = conversation_paths(turns)
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
        paths = paths.withColumn("path", F.coalesce("path", F.expr("slice(array(struct(named_struct('a', 0L, 'b', 0L) AS prefix, 0L AS size, 0L AS total)), 1, 0)")))
    last = F.get("path", F.size("path") - 1)
    paths = paths.select("conv_id", "path", F.coalesce(last["prefix"], _root()).alias("end"), F.coalesce(last["total"], F.lit(0)).alias("bytes"))
    paths = paths.checkpoint()
    if paths.isEmpty():
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    strings = paths.where(F.size("path") > 0).groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.first("path").alias("path")).checkpoint()
    nodes = spark.createDataFrame([], NODE_SCHEMA)
    early = F.pmod(F.xxhash64("end"), F.lit(FIRST_BATCH)) == 0
    for batch in (strings.where(early), strings.where(~early)):
        nodes = insert(nodes, batch)

    ends = paths.groupBy(F.col("end").alias("node")).agg(
        F.count("*").alias("n_convs"), F.sum("bytes").alias("bytes"), F.min("conv_id").alias("conv_id")
    )
    root = spark.range(1).select(
        _root().alias("node"), F.lit(None).cast(PREFIX).alias("up"), F.lit(-1).alias("above"), F.lit(0).alias("depth"),
        F.array(F.struct(_root().alias("prefix"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("total"))).alias("edge"),
    )
    nodes = nodes.unionByName(root)
    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    base = F.get("edge", F.lit(0))["total"] - F.get("edge", F.lit(0))["size"]
    nodes = nodes.join(children, "node", "left").join(ends, "node", "left").withColumns(
        {
            "n_children": F.coalesce("n_children", F.lit(0)),
            "n_convs": F.coalesce("n_convs", F.lit(0)),
            "bytes": F.coalesce("bytes", F.lit(0)),
            "base": base,
            "distinct": F.element_at("edge", F.lit(-1))["total"] - base,
            "n_leaves": F.col("n_children").isNull().cast("long"),
            "end": F.col("node"),
        }
    )
    nodes = _subtree_sums(nodes.checkpoint())
    parents = nodes.select("node", F.col("conv_id").alias("upper")).join(children.select("node"), "node").withColumnRenamed("node", "up")
    nodes = _look_up(nodes, "up", parents).join(_end_digests(paths), "node", "left")
    rows = nodes.select("*", F.posexplode("edge").alias("i", "step"))
    ahead = F.col("step.total") - F.col("step.size")  # bytes of the opening without its last turn
    bottom = F.col("i") == F.size("edge") - 1
    saved = F.col("bytes") - F.col("n_convs") * ahead - (F.col("distinct") - (ahead - F.col("base")))
    return rows.select(
        "conv_id",
        (F.col("above") + F.col("i") + 1).cast("long").alias("depth"),
        F.when(F.col("i") == 0, F.col("upper")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(bottom, F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
        "n_leaves",
        saved.alias("saved_tokens"),
        F.coalesce(F.when(bottom, F.col("ends_sha256")), F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )

"""Near-duplicate texts by a chosen-path set similarity join.

A text is the set of its word shingles, and two sets are linked if they share at least
``PERCENT`` percent of their union. To find such pairs, a tree branches the sets
recursively: at every node a few minwise tokens are selected, and sets with an equal token
go to the same child. Two linked sets agree in a token with a chance of ``PERCENT``, so two
tokens a node keep the pair together at any depth in 97 of 100 trees. ``TREES`` independent
trees miss fewer than 1 in 10,000 pairs at the threshold, and fewer above it.

Nodes of at most ``NODE_SETS`` sets are compared exhaustively, on their full sets. A node
that hardly shrinks holds similar sets, which further branching would not part. It is dealt
into blocks, each compared with itself and with a few members common to all blocks. Sets
that this leaves outside the node's largest group are then compared with every block, so
that no link inside a node is lost however large it is. Sets that are joined already need no
further comparison, so copies never multiply into pairs.

Defined results: equal sets are one node of the link graph. Texts without words (NULL, empty,
blank) have no shingles and are linked with nothing, not even with each other. Repeated rows
are returned each. A NULL id is never chosen for a group that has another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.llm.components import components
from parlance.llm.texts import text_bytes, text_key
from parlance.store import brief_shuffles

SHINGLE_WORDS = 3
PERCENT = 85
TREES = 3
BRANCHES = 2
# Minwise tokens of a set: enough for four levels without using one twice.
TOKENS = 4 * TREES * BRANCHES
# Sets with fewer equal tokens than this are not compared in full: 1 pair in 100,000 at the threshold has fewer.
LEAST_TOKENS = TOKENS // 2
# Most sets, and shingles of all sets together, that one task compares at a time.
NODE_SETS = 400
NODE_SHINGLES = 2_000_000
# Nodes are counted in so many parts, so that no task counts a very large one alone.
PARTS = 64
# Members of a large node that all its blocks are compared with.
PIVOTS = 8

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(raw: bytes, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text in UTF-8; A-Z count as a-z."""
    words = raw.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(shingle, len(words))
    count = len(words) - n + 1
    mixed = hashes[:count].copy()
    for k in range(1, n):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX + hashes[k : k + count]
    return np.unique(mixed)


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """``TOKENS`` minwise hashes of each set, as rows; no set may be empty."""
    draw = np.random.default_rng(11).integers(0, 1 << 63, (TOKENS, 2), dtype=np.uint64)
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    columns = [np.minimum.reduceat((every ^ flip) * (factor << np.uint64(1) | np.uint64(1)), starts) for flip, factor in draw]
    return np.stack(columns, axis=1)


def sketch(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The number of shingles of a text, a 16-byte key that equal sets share, and its minwise tokens."""

    @F.pandas_udf("n long, set binary, tokens array<long>")
    def sketched(raw: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(x, shingle) for x in raw]
        full = [i for i, s in enumerate(sets) if len(s)]
        tokens: list[np.ndarray | None] = [None] * len(sets)
        if full:
            for i, row in zip(full, minwise_tokens([sets[i] for i in full]).view(np.int64), strict=True):
                tokens[i] = row
        keys = [xxhash.xxh128_digest(s.tobytes()) for s in sets]
        return pd.DataFrame({"n": [len(s) for s in sets], "set": keys, "tokens": tokens})

    return sketched(text_bytes(text))


# -------------------------------------------------------------------------- tree


def _children(sets: DataFrame, level: int) -> DataFrame:
    """Each set of each node in the children that its selected tokens name."""

    def child(tree: int, branch: int) -> Column:
        token = F.get("tokens", F.lit(((level * TREES + tree) * BRANCHES + branch) % TOKENS))
        return F.struct(F.lit(tree).alias("tree"), F.xxhash64(F.lit(branch), "node", token).alias("node"))

    if level == 0:
        names = F.array(*[child(t, b) for t in range(TREES) for b in range(BRANCHES)])
    else:
        names = F.lit(None)
        for t in range(TREES):
            names = F.when(F.col("tree") == t, F.array(*[child(t, b) for b in range(BRANCHES)])).otherwise(names)
    rows = sets.select("set", "n", F.col("size").alias("above"), F.explode(names).alias("child"))
    return rows.select("set", "n", "above", "child.*")


def _sized(members: DataFrame) -> DataFrame:
    """Members of nodes that hold at least two sets, with the node's ``size``, shingles (``weight``) and ``content``.

    ``content`` is equal for nodes of equal members. ``pivot`` marks a few members of each node.
    """
    parts = members.withColumn("part", F.pmod(F.xxhash64("set"), F.lit(PARTS)).cast("int"))
    counted = parts.groupBy("tree", "node", "part").agg(
        F.count("*").alias("size"), F.sum("n").alias("weight"), F.bit_xor(F.xxhash64("set")).alias("content"), F.min("set").alias("low")
    )
    node = Window.partitionBy("tree", "node")  # at most PARTS rows
    counted = counted.select(
        "tree",
        "node",
        "part",
        "low",
        F.sum("size").over(node).alias("size"),
        F.sum("weight").over(node).alias("weight"),
        F.bit_xor("content").over(node).alias("content"),
        (F.row_number().over(node.orderBy("part")) <= PIVOTS).alias("early"),
    ).where("size > 1")
    rows = parts.join(counted, ["tree", "node", "part"])
    return rows.withColumn("pivot", F.col("early") & (F.col("set") == F.col("low"))).drop("part", "low", "early")


def _leaves(sets: DataFrame) -> DataFrame:
    """Members of the nodes at which branching ends; nodes with the same members are one."""
    level, found = 0, None
    grown = sets.withColumns({"node": F.lit(0), "size": F.lit(None).cast("long")})
    while True:
        members = _sized(_children(grown, level)).checkpoint()
        ends = (F.col("size") <= NODE_SETS) | (2 * F.col("size") > F.col("above"))
        ends = F.coalesce(ends, F.lit(False))
        leaf = F.xxhash64("content", "size").alias("node")
        leaves = members.where(ends).select(leaf, "set", "n", "size", "weight", "pivot")
        found = leaves if found is None else found.unionByName(leaves)
        grown = members.where(~ends).select("tree", "node", "set", "n", "size")
        if grown.isEmpty():
            return found.groupBy("node", "set", "n", "size", "weight").agg(F.bool_or("pivot").alias("pivot"))
        grown = grown.join(sets.select("set", "tokens"), "set")
        level += 1


# ------------------------------------------------------------------- comparisons


def _with_partner(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of nodes of one block that have about as many equal tokens with another member as linked sets do.

    Most nodes hold sets that share a phrase and little else; these need not be read in full.
    """

    columns = members.columns

    def paired(rows: pd.DataFrame) -> pd.DataFrame:
        """Rows come sorted by node, so members of one node are compared at every distance that occurs."""
        node, tokens = rows["node"].to_numpy(), np.stack(rows["tokens"].to_numpy())
        near, at, step = np.zeros(len(rows), bool), np.arange(len(rows)), 1
        while len(at := at[at + step < len(rows)]) and len(at := at[node[at] == node[at + step]]):
            close = at[(tokens[at] == tokens[at + step]).sum(axis=1) >= LEAST_TOKENS]
            near[close] = near[close + step] = True
            step += 1
        return rows.loc[near, columns]

    def by_node(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last node of a batch may go on in the next one
        for batch in filter(len, batches):
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows["node"] == rows["node"].iloc[-1]
            if not last.all():
                yield paired(rows[~last])
            rest = rows[last]
        if rest is not None:
            yield paired(rest)

    rows = members.join(sets.select("set", "tokens"), "set").repartition("node").sortWithinPartitions("node")
    return rows.select(*columns, "tokens").mapInPandas(by_node, members.schema)


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join the sets as all links between them would: positions of two sets each."""
    sizes = np.array([len(s) for s in sets])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    group, links = np.arange(len(sets)), []
    for i, own in enumerate(sets):
        if (group == group[0]).all():
            break
        held = np.zeros(len(names), bool)
        held[codes[starts[i] : starts[i] + len(own)]] = True
        common = np.add.reduceat(held[codes], starts, dtype=np.int64)
        for j in np.flatnonzero((group != group[i]) & (100 * common >= percent * (sizes + len(own) - common))).tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _links(groups: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the sets of each (``node``, ``block``), compared on their full ``hashes``."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set")
        keys = rows["set"].tolist()
        pairs = linked([np.frombuffer(x, np.uint64) for x in rows["hashes"]], percent)
        return pd.DataFrame({"a": [keys[i] for i, _ in pairs], "b": [keys[j] for _, j in pairs]})

    return groups.groupBy("node", "block").applyInPandas(compare, "a binary, b binary")


def _blocks(rows: Column, shingles: Column) -> Column:
    """How many blocks keep so many sets and shingles within the bounds of a task."""
    return F.greatest(F.ceil(rows / NODE_SETS), F.ceil(shingles / NODE_SHINGLES)).cast("int")


def _every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def _strays(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of dealt nodes outside the node's largest group, beside each block of their node."""
    placed = members.join(groups.toDF("set", "root"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    counts = placed.groupBy("node", "root").agg(F.count("*").alias("held"))
    largest = counts.groupBy("node").agg(F.max(F.struct("held", "root")).alias("largest"))
    return placed.join(largest, "node").where("root != largest.root").drop("largest", "root")


def similar_sets(sets: DataFrame, texts: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Components of the links between distinct ``sets``: each set ``a`` and the smallest one, ``b``.

    ``sets`` has ``set``, ``n``, ``tokens`` and ``key``, the key of a text in ``texts`` (``key``, ``text``).
    """

    @F.pandas_udf("binary")
    def hashes(raw: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(x, shingle).tobytes() for x in raw])

    leaves = _leaves(sets.select("set", "n", "tokens"))
    leaves = leaves.withColumn("blocks", _blocks(F.col("size"), F.col("weight"))).checkpoint()
    leaves = _with_partner(leaves.where("blocks = 1"), sets).unionByName(leaves.where("blocks > 1")).checkpoint()
    wanted = leaves.select("set").distinct().join(sets.select("set", "key"), "set")
    held = texts.join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"]).join(wanted, "key")
    held = held.select("set", hashes(text_bytes(F.col("text"))).alias("hashes")).checkpoint()
    own = F.pmod(F.xxhash64("set", "node"), F.col("blocks")).cast("int")
    dealt = leaves.where("NOT pivot OR blocks = 1").withColumn("block", own)
    dealt = dealt.unionByName(leaves.where("pivot AND blocks > 1").withColumn("block", _every(F.col("blocks"))))
    links = _links(dealt.select("node", "block", "set").join(held, "set"), percent).checkpoint()
    groups = components(links)
    large = leaves.where("blocks > 1")
    if large.isEmpty():
        return groups
    strays = _strays(large, groups).checkpoint()
    if strays.isEmpty():
        return groups
    lots = strays.groupBy("node").agg(_blocks(F.count("*"), F.sum("n")).alias("lots"))
    mine = F.pmod(F.xxhash64("node", "set"), F.col("lots")).cast("int").alias("lot")
    one = strays.join(lots, "node").select("node", "set", mine, _every(F.col("blocks")).alias("part"))
    other = large.withColumn("part", own).join(lots, "node").select("node", "set", _every(F.col("lots")).alias("lot"), "part")
    beside = one.unionByName(other).select("node", F.struct("lot", "part").alias("block"), "set")
    return components(links.unionByName(_links(beside.join(held, "set"), percent)))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links reach from the document."""
    body = F.col(f"`{text}`")
    prints = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), text_key(body).alias("key"), sketch(body, shingle).alias("s"))
    with brief_shuffles(docs.sparkSession):
        prints = prints.select("doc_id", "key", "s.*").checkpoint()
        sets = prints.where("n > 0").groupBy("set").agg(
            F.min("key").alias("key"), F.min("doc_id").alias("low"), F.first("n").alias("n"), F.first("tokens").alias("tokens")
        )
        sets = sets.checkpoint()
        groups = similar_sets(sets, docs.select(text_key(body).alias("key"), body.alias("text")), shingle, percent)
    rooted = sets.select("set", "low").join(groups.toDF("set", "root"), "set", "left")
    rooted = rooted.select("set", "low", F.coalesce("root", "set").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select("set", "component_id")
    found = prints.select("doc_id", "set", F.col("n").alias("n_shingles")).join(named, "set", "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id"))

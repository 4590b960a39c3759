"""Interleaving sources to target weights by Pfair scheduling.

A source with weight w owes one block in every 1/w slots: its j-th block (from 0) is
released at slot floor(j / w) and due by slot ceil((j + 1) / w). Taking the released
block with the earliest deadline in every slot keeps each source within one block of its
share, at every point of the mix.

The whole mix is scheduled at once, on the driver, in at most ``MOST_SLOTS`` slots: blocks grow
with the corpus once it has more. Blocks are runs of documents of one source, in random but
repeatable order, cut by characters. Each document is used at least once; a source that is
smaller than its share starts again from its first block.

Defined results: NULL is a source of its own, and NULL texts have no characters. Repeated
rows are placed each. A source without a positive weight is left out, as asked for. Without
documents, or without any positive weight, the mix is empty.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.llm.texts import nested

BLOCK_CHARS = 1_000_000
MOST_SLOTS = 200_000
# A source's share of the slots is at least this, so that the mix shows every document in as many slots.
LEAST_SHARE = 8 / MOST_SLOTS
# Without given weights, a source's share of characters to this power: small sources gain.
SMOOTHING = 0.7
# Documents of a source are put in order within buckets of about this many.
BUCKET_ROWS = 10_000


def schedule(weights: Mapping[str | None, float], slots: int) -> dict[str | None, list[int]]:
    """The slots of each source with a positive weight, earliest deadline first among released blocks."""
    total = sum(w for w in weights.values() if w > 0)
    # Whole numbers keep releases and deadlines exact in mixes of any length.
    shares = {s: max(1, round(w / total * 2**50)) for s, w in weights.items() if w > 0}
    whole, names = sum(shares.values()), list(shares)
    found: dict[str | None, list[int]] = {s: [] for s in names}
    waiting = [(0, i) for i in range(len(names))]  # (release, source)
    ready: list[tuple[int, int]] = []  # (deadline, source)
    for slot in range(slots if names else 0):
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(found[names[i]]) + 1) * whole // shares[names[i]]), i))
        _, i = heapq.heappop(ready)
        own = found[names[i]]
        own.append(slot)
        heapq.heappush(waiting, (len(own) * whole // shares[names[i]], i))
    return found


def _plan(sizes: Mapping[str, int], weights: Mapping[str, float], block_chars: int) -> tuple[int, list[tuple[str, int, int, int]]]:
    """The block size, and for every slot its source, block and epoch, until each source has shown all its blocks."""
    weights = {s: w for s, w in weights.items() if s in sizes and w > 0}
    least = LEAST_SHARE * sum(weights.values())
    weights = {s: max(w, least) for s, w in weights.items()}
    total = sum(weights.values())
    length = max((sizes[s] * total / w for s, w in weights.items()), default=0)
    block_chars = max(block_chars, int(2 * length / MOST_SLOTS) + 1)
    blocks = {s: max(1, -(-sizes[s] // block_chars)) for s in weights}
    slots = max((int((blocks[s] + 1) * total / w) + 1 for s, w in weights.items()), default=0)
    found = schedule(weights, slots)
    end = max((found[s][blocks[s] - 1] for s in weights), default=-1)
    return block_chars, [(s, j % blocks[s], j // blocks[s], at) for s in found for j, at in enumerate(found[s]) if at <= end]


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source: str = "source",
    size: Column | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Every use of a document as struct ``row``, with ``slot``, its place in the mix, ``block`` and ``epoch``.

    One row per source is collected to make the schedule.
    """
    spark = docs.sparkSession
    size = F.coalesce(size if size is not None else F.length("text"), F.lit(0)).cast("long")
    named = F.concat(F.lit("="), F.col(f"`{source}`").cast("string"))  # so that NULL can be a plain join key, ""
    named = F.coalesce(named, F.lit(""))
    every = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    rows = nested(docs, named.alias("source"), size.alias("size"), every.alias("place"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    if weights is not None:
        weights = {"" if s is None else f"={s}": w for s, w in weights.items()}
    if weights is None:
        weights = {t["source"]: max(t["size"], 1) ** SMOOTHING for t in totals}
    block_chars, plan = _plan({t["source"]: t["size"] for t in totals}, weights, block_chars)
    plan = spark.createDataFrame(plan, "source string, block long, epoch long, slot long")
    ends = plan.groupBy("source").agg(F.max("block").alias("last"))
    buckets = sum(t["n"] for t in totals) // BUCKET_ROWS + 1
    rows = rows.withColumn("bucket", F.pmod("place", F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "source", "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("ahead")
    )
    within = Window.partitionBy("source", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("at", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(sums, ["source", "bucket"])
    placed = placed.join(F.broadcast(ends), "source")
    block = F.least(F.expr(f"(at + ahead) div {block_chars}"), F.col("last"))
    placed = placed.select("row", "source", block.alias("block"))
    # The plan has one row a slot, at most MOST_SLOTS.
    return placed.join(F.broadcast(plan), ["source", "block"]).select("row", "slot", "block", "epoch")

"""Benchmark decontamination with a positional inverted index.

The index is partitioned by document: each shard holds, for about a million running
words, the sorted positions of every term (its postings). A phrase is found by taking
the postings of its rarest term, shifting them back to where the phrase would start,
and intersecting with the shifted postings of its other terms, rarest first. Shards are
written to the shared folder and searched where they lie, so no posting is shuffled.

The searched phrases are taken in blocks of bounded size. A shard keeps postings of the
terms that its block of phrases uses.

Defined results: a NULL or blank text has no words and no matches. Repeated documents are
reported each. A passage shorter than the window is one phrase, and one without words is
ignored. Passages with a NULL id mark words but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.texts import text_bytes, text_key
from parlance.store import job_folder

WINDOW_WORDS = 13
SHARD_WORDS = 1_000_000
# Words of benchmark passages that are searched at once; this bounds what each task is sent.
BLOCK_WORDS = 2_000_000
# A document is contaminated if at least one word in this many lies in a benchmark window.
CONTAMINATED_ONE_IN = 20

# A-Z becomes a-z; ASCII letters, digits and all bytes of non-ASCII characters stay; the rest separates words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

SHARD_SCHEMA = "keys array<binary>, ids array<bigint>, starts array<int>, sizes array<int>, ends array<int>, places array<int>"
FOUND_SCHEMA = "key binary, id bigint, n_words bigint, spans array<struct<item:bigint,start:int,end:int>>"


def split_words(raw: bytes) -> list[bytes]:
    return raw.translate(WORD_BYTES).split()


class Phrases:
    """The distinct windows of a block of passages as term numbers, with the passages that hold them."""

    def __init__(self, passages: list[tuple[int | None, bytes]], window: int = WINDOW_WORDS):
        self.terms: dict[bytes, int] = {}
        items: dict[tuple[int, ...], set[int | None]] = {}
        for item, raw in passages:
            numbers = [self.terms.setdefault(w, len(self.terms)) for w in split_words(raw)]
            size = min(window, len(numbers))
            for i in range(len(numbers) - size + 1 if size else 0):
                items.setdefault(tuple(numbers[i : i + size]), set()).add(item)
        self.windows = [np.array(w, np.int64) for w in items]
        self.items = [sorted(x, key=lambda i: (i is None, i)) for x in items.values()]


def build_shards(texts: DataFrame, terms: dict[bytes, int], slop: int = 0) -> DataFrame:
    """One row per shard of ``key``, ``id``, ``raw`` rows: its documents, and all postings in order of term.

    Documents are so far apart that a search with this ``slop`` never joins words of two.
    """
    gap = slop + 1

    def shard(held: list[tuple[bytes, int | None, np.ndarray]]) -> pa.RecordBatch:
        sizes = np.array([len(x) for *_, x in held], np.int64)
        starts = np.cumsum(sizes + gap) - sizes - gap
        numbers = np.concatenate([x for *_, x in held])
        places = np.arange(len(numbers)) + np.repeat(gap * np.arange(len(held)), sizes)
        known = numbers >= 0
        order = np.argsort(numbers[known], kind="stable")
        ends = np.cumsum(np.bincount(numbers[known], minlength=len(terms)))
        row = [[k for k, *_ in held], [i for _, i, _ in held], starts, sizes, ends, places[known][order]]
        kinds = [pa.binary(), pa.int64(), *[pa.int32()] * 4]
        names = ["keys", "ids", "starts", "sizes", "ends", "places"]
        columns = []
        for values, kind in zip(row, kinds, strict=True):
            flat = pa.array(values, kind)
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat))
        return pa.RecordBatch.from_arrays(columns, names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, number = [], 0, terms.get
        for batch in batches:
            for key, i, raw in zip(*(batch.column(c) for c in ("key", "id", "raw")), strict=True):
                found = split_words(raw.as_py())
                held.append((key.as_py(), i.as_py(), np.array([number(w, -1) for w in found], np.int32)))
                n += len(found)
                if n >= SHARD_WORDS:
                    yield shard(held)
                    held, n = [], 0
        if held:
            yield shard(held)

    return texts.mapInArrow(build, SHARD_SCHEMA)


def matches(ends: np.ndarray, places: np.ndarray, phrase: np.ndarray, slop: int = 0) -> np.ndarray:
    """Places where the phrase starts; with ``slop``, each other term may be so many places off."""
    begins = np.concatenate([[0], ends[:-1]])
    count = (ends - begins)[phrase]
    order = np.argsort(count, kind="stable")
    if not count[order[0]]:
        return places[:0]
    first = phrase[order[0]]
    found = places[begins[first] : ends[first]] - order[0]
    for at in order[1:]:
        if not len(found):
            break
        postings = places[begins[phrase[at]] : ends[phrase[at]]] - at
        near = np.searchsorted(postings, found - slop)
        found = found[(near < len(postings)) & (postings[np.minimum(near, len(postings) - 1)] <= found + slop)]
    return found


def search_shards(shards: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Every document of the shards with the spans of its words that match a window of a passage."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {c: batch.column(c)[row].values for c in batch.schema.names}
                starts, sizes, ends, places = (
                    part[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("starts", "sizes", "ends", "places")
                )
                begins = np.concatenate([[0], ends[:-1]])
                here = (ends > begins) if len(ends) else np.zeros(0, bool)
                spans: dict[int, dict[int | None, list[list[int]]]] = {}
                for phrase, items in zip(phrases.windows, phrases.items, strict=True):
                    if not here[phrase].all():
                        continue
                    found = matches(ends, places, phrase, slop)
                    owner = np.searchsorted(starts, found, side="right") - 1
                    inside = (owner >= 0) & (found + len(phrase) <= starts[owner] + sizes[owner])
                    for doc, at in zip(owner[inside].tolist(), (found - starts[owner])[inside].tolist(), strict=True):
                        for item in items:
                            spans.setdefault(doc, {}).setdefault(item, []).append([at, at + len(phrase)])
                out = [
                    [{"item": i, "start": a, "end": b} for i, x in spans.get(d, {}).items() for a, b in joined(x)]
                    for d in range(len(sizes))
                ]
                kind = pa.list_(pa.struct([("item", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [part["keys"], part["ids"], pa.array(sizes), pa.array(out, kind)], ["key", "id", "n_words", "spans"]
                )

    return shards.mapInArrow(search, FOUND_SCHEMA)


def joined(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching spans as one."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def find_passages(
    docs: DataFrame,
    passages: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    slop: int = 0,
) -> DataFrame:
    """Every document (``key`` of its text, ``id``, ``n_words``) with the ``spans`` that match windows of the passages."""
    spark = docs.sparkSession
    items = passages.select(F.col(f"`{item_id}`").cast("long").alias("item"), text_bytes(F.col(f"`{item_text}`")).alias("raw"))
    size = items.agg(F.sum(F.octet_length("raw"))).first()[0] or 0
    blocks = size // (4 * BLOCK_WORDS) + 1
    texts = docs.select(
        text_key(F.col(f"`{text}`")).alias("key"),
        F.col(f"`{doc_id}`").cast("long").alias("id"),
        text_bytes(F.col(f"`{text}`")).alias("raw"),
    )
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("raw"), F.lit(blocks)) == block).collect()
        phrases = Phrases([(r["item"], bytes(r["raw"])) for r in rows])
        path = f"{job_folder(spark, 'positional_index')}/shards"
        build_shards(texts, phrases.terms, slop).write.parquet(path)
        found.append(search_shards(spark.read.parquet(path), phrases, slop))
    if blocks == 1:
        return found[0]
    merged = reduce(DataFrame.unionByName, found).groupBy("key", "id", "n_words")
    merged = merged.agg(F.flatten(F.collect_list("spans")).alias("spans"), (F.count("*") / blocks).cast("int").alias("copies"))
    return merged.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("copy", "copies")


def hit_words(spans: Column) -> Column:
    """Number of words inside any of the spans."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n"),
            F.greatest(acc["end"], s["end"]).alias("end"),
        ),
        lambda acc: acc["n"].cast("long"),
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, passages: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated by the passages, unchanged."""
    found = find_passages(docs.select(F.lit(0).alias("doc_id"), F.col(f"`{text}`").alias("text")), passages)
    bad = found.where(is_contaminated(hit_words(F.col("spans")), F.col("n_words"))).select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col(f"`{text}`")).alias("key"))
    return rows.join(bad, "key", "left_anti").select("row.*")

"""Removal of passages that repeat across documents, found by exact comparison behind a count-min filter.

A window is 50 consecutive words. Every word that lies in a window which also occurs in a
document with a smaller id is removed. Comparing all windows would shuffle more than the
corpus itself, so two steps come first:

* Each window is represented by its anchor, the smallest hash among the 25-word runs in
  it. Equal windows have equal anchors, and about thirteen neighbours share one.
* Partitions sketch how many documents hold each anchor. Merged by adding counts, the
  sketches (count-min) never underestimate: a window that repeats is always kept.

The second pass sends only windows whose anchor is estimated to repeat, and of those that
repeat within a task only the ones of its smallest id, so a passage shared by a third of
all documents adds a few rows per task. They are grouped exactly by window.

The merged sketch has a size fixed by the size of the corpus, up to ``MAX_CELLS`` per row
(128 MB each). Beyond that it lets more windows pass, which costs time but no result.

Defined results: NULL and blank texts have no words. Documents with equal ids never remove
from one another, and a NULL id counts as the largest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm.texts import text_bytes

WINDOW = 50
INNER = 25
CHUNK_WORDS = 1_000_000
SKETCH_ROWS = 2
MAX_CELLS = 1 << 30
SLICE_CELLS = 1 << 20
LAST_ID = np.iinfo(np.int64).max

_BASE = 0x9E3779B97F4A7C15
_ROW_FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, from the words' hashes (polynomials modulo 2**64)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers = np.full(len(words), _BASE, np.uint64)
    inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers))])
    mixed = (sums[length:] - sums[:n]) * np.cumprod(inverse)
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every window: the lowest hash of the runs of ``INNER`` words in it."""
    low, width, want = run_hashes(words, INNER), 1, WINDOW - INNER + 1
    while width < want:
        step = min(width, want - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


class Chunk:
    """Some whole documents of a task: ids, keys, and the windows of all their words."""

    def __init__(self, held: list[tuple[int, int, np.ndarray]]):
        self.ids = np.array([i for i, *_ in held], np.int64)
        self.keys = np.array([k for _, k, _ in held], np.int64)
        sizes = np.array([len(w) for *_, w in held], np.int64)
        words = np.concatenate([w for *_, w in held])
        doc = np.repeat(np.arange(len(held)), sizes)
        n = max(0, len(words) - WINDOW + 1)
        at = np.flatnonzero(doc[:n] == doc[WINDOW - 1 :]) if n else np.zeros(0, np.int64)
        self.doc = doc[at]
        self.start = at - (np.cumsum(sizes) - sizes)[self.doc]
        self.anchor = anchors(words)[at] if n else np.zeros(0, np.uint64)
        self._words, self._at = words, at

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        return run_hashes(self._words, WINDOW)[self._at[chosen]] if len(chosen) else np.zeros(0, np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    held, n, digest = [], 0, xxhash.xxh64_intdigest
    for batch in batches:
        for i, key, raw in zip(*(batch.column(c).to_pylist() for c in ("id", "key", "raw")), strict=True):
            words = np.array([digest(w) for w in raw.split()], np.uint64)  # splits at the same bytes as ``texts.words``
            held.append((i, key, words))
            n += len(words)
            if n >= CHUNK_WORDS:
                yield Chunk(held)
                held, n = [], 0
    if held:
        yield Chunk(held)


def _cells(anchor: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (anchor * _ROW_FACTORS[row]) >> np.uint64(64 - bits)


def repeated_cells(texts: DataFrame, bits: int) -> np.ndarray:
    """For each row of the merged sketch, packed bits of the cells that count two documents or more."""
    slice_bits = min(bits, SLICE_CELLS.bit_length() - 1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            pairs = np.unique(np.stack([chunk.doc.astype(np.uint64), chunk.anchor]), axis=1)[1] if len(chunk.doc) else chunk.anchor
            for row in range(SKETCH_ROWS):
                cells, counts = np.unique(_cells(pairs, row, bits), return_counts=True)
                part = (cells >> np.uint64(slice_bits)).astype(np.int64)
                edges = np.flatnonzero(np.diff(part)) + 1
                for c, k in zip(np.split(cells, edges), np.split(counts, edges), strict=True):
                    if len(c):
                        inside = (c & np.uint64((1 << slice_bits) - 1)).astype(np.uint32)
                        yield pa.RecordBatch.from_pylist(
                            [{"part": (row << 40) + int(c[0] >> np.uint64(slice_bits)), "once": inside[k == 1].tobytes(), "more": inside[k > 1].tobytes()}],
                            pa.schema([("part", pa.int64()), ("once", pa.binary()), ("more", pa.binary())]),
                        )

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        size = 1 << slice_bits
        total = np.zeros(size, np.uint32)
        for once, more in zip(parts["once"], parts["more"], strict=True):
            total[np.frombuffer(once, np.uint32)] += 1
            total[np.frombuffer(more, np.uint32)] += 2
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(total > 1).tobytes()]})

    merged = texts.mapInArrow(sketch, "part long, once binary, more binary").groupBy("part")
    out = np.zeros((SKETCH_ROWS, max(1, (1 << bits) // 8)), np.uint8)
    width = max(1, (1 << slice_bits) // 8)
    for part, packed in merged.applyInPandas(merge, "part long, bits binary").toLocalIterator():
        at = (part & ((1 << 40) - 1)) * width
        out[part >> 40, at : at + width] = np.frombuffer(packed, np.uint8)
    return out


RUNS = "part long, id long, key long, start int, size int, windows binary"


def _runs(chunk: Chunk, at: np.ndarray, windows: np.ndarray | None) -> pa.RecordBatch:
    """Rows for the windows ``at``, one for each stretch of neighbours with one anchor."""
    doc, start, anchor = chunk.doc[at], chunk.start[at], chunk.anchor[at]
    new = np.ones(len(at), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(at)))
    sent = [None] * len(first) if windows is None else [w.tobytes() for w in np.split(windows, first[1:])] if len(first) else []
    part = (chunk.keys[doc[first]] if windows is None else anchor[first].view(np.int64)).astype(np.int64)
    columns = [part, chunk.ids[doc[first]], chunk.keys[doc[first]], start[first].astype(np.int32), size.astype(np.int32)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(sent, pa.binary())], [c.split()[0] for c in RUNS.split(", ")])


def repeated_runs(texts: DataFrame, bits: int) -> DataFrame:
    """Stretches of windows (``id``, ``key``, ``start``, ``size``) that occur in a document with a smaller id."""
    repeated = texts.sparkSession.sparkContext.broadcast(repeated_cells(texts, bits))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            likely = np.ones(len(chunk.doc), bool)
            for row in range(SKETCH_ROWS):
                cell = _cells(chunk.anchor, row, bits)
                likely &= (repeated.value[row][cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8) & 1) > 0
            at = np.flatnonzero(likely)
            windows = chunk.windows(at)
            here = _smaller_elsewhere(windows, chunk.ids[chunk.doc[at]])
            yield _runs(chunk, at[here], None)
            yield _runs(chunk, at[~here], windows[~here])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = ["id", "key", "start", "size"], []
        for batch in batches:
            known = pc.is_null(batch.column("windows"))
            yield batch.filter(known).select(names)
            held.append(batch.filter(pc.invert(known)))
        if not held or not (rows := pa.Table.from_batches(held)).num_rows:
            return
        size = rows["size"].to_numpy()
        windows = np.frombuffer(b"".join(rows["windows"].to_pylist()), np.uint64)
        row = np.repeat(np.arange(len(size)), size)
        offset = np.arange(len(windows)) - np.repeat(np.cumsum(size) - size, size)
        found = np.flatnonzero(_smaller_elsewhere(windows, rows["id"].to_numpy()[row]))
        new = np.ones(len(found), bool)
        new[1:] = (row[found[1:]] != row[found[:-1]]) | (found[1:] != found[:-1] + 1)
        first = np.flatnonzero(new)
        of = row[found[first]]
        out = [
            rows["id"].to_numpy()[of],
            rows["key"].to_numpy()[of],
            (rows["start"].to_numpy()[of] + offset[found[first]]).astype(np.int32),
            np.diff(np.append(first, len(found))).astype(np.int32),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names)

    found = texts.mapInArrow(select, RUNS).repartition("part")
    return found.mapInArrow(compare, "id long, key long, start int, size int")


def _smaller_elsewhere(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the same window has a smaller id among the given ones."""
    order = np.lexsort((ids, windows))
    w, i = windows[order], ids[order]
    new = np.ones(len(w), bool)
    new[1:] = w[1:] != w[:-1]
    lowest = i[np.flatnonzero(new)][np.cumsum(new) - 1] if len(w) else i
    out = np.empty(len(w), bool)
    out[order] = i > lowest
    return out


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with ``n_words``, ``n_removed``, its ``kept`` words joined by spaces (UTF-8), and their SHA-256."""
    own, raw = F.col(f"`{doc_id}`").cast("long"), text_bytes(F.col(f"`{text}`"))
    texts = docs.select(F.coalesce(own, F.lit(int(LAST_ID))).alias("id"), F.xxhash64(raw).alias("key"), raw.alias("raw"), own.alias("doc_id"))
    size = texts.agg(F.sum(F.octet_length("raw"))).first()[0] or 0
    # About one anchor in 13 words of 6 bytes, and four cells for each.
    bits = min(max(size // 20, 1024).bit_length(), MAX_CELLS.bit_length() - 1)
    runs = repeated_runs(texts.drop("doc_id"), bits).groupBy("id", "key")
    runs = runs.agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))

    @F.pandas_udf("n_words long, n_removed long, kept binary, kept_sha256 string")
    def cut(raw: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        out = []
        for text, first, count in zip(raw, starts, sizes, strict=True):
            words = text.split()
            gone = np.zeros(len(words), bool)
            for a, n in zip(first, count, strict=True) if first is not None else ():
                gone[a : a + n + WINDOW - 1] = True
            kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g) if gone.any() else b" ".join(words)
            out.append((len(words), int(gone.sum()), kept, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept", "kept_sha256"])

    joined = texts.join(runs, ["id", "key"], "left")
    return joined.select("doc_id", cut("raw", "starts", "sizes").alias("cut")).select("doc_id", "cut.*")

"""Near-duplicate texts by SimHash fingerprints, found through Golay-code keys.

Two 64-bit fingerprints are linked if at most three bits differ. To find such pairs
without comparing all, a fingerprint is cut into three segments of 22, 21 and 21 bits.
Three errors over three segments leave one of these cases:

* two segments without an error: both are the key;
* one segment without and one with a single error;
* a single error in each of the three.

A segment that may have an error is replaced by its codeword in the binary Golay code
of length 23. That code is perfect: every word is within three bits of exactly one
codeword, and the words one bit away decode to six codewords at most. So one side of a
pair emits the codewords of all its neighbours and the other its own codeword, and a
pair one bit apart always meets. Which side does what follows from the parity of a
segment, which a single error flips.

Fingerprints that share a key are compared bit by bit within their task, which emits
only what joins them into components, never all pairs. Equal fingerprints are one node.

Defined results: texts without words (NULL, empty, blank) have fingerprint zero and are
linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.components import components
from parlance.llm.texts import nested, text_bytes, text_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Segments of a fingerprint: lowest bit and number of bits.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
# Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011


# ------------------------------------------------------------------- fingerprints


def simhash(raw: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text in UTF-8: each bit follows the majority of its word shingles' XXH64 hashes."""
    words = raw.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    n = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint of a text column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(raw: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(x, shingle) for x in raw], np.uint64).view(np.int64))

    return hashed(text_bytes(text))


# -------------------------------------------------------------------------- keys


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of each byte of a 23-bit word by the generator, and the error that each remainder stands for."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_GENERATOR << (bit - 11)
        return word

    by_byte = np.array([[remainder(b << s & 0x7FFFFF) for b in range(256)] for s in (0, 8, 16)], np.uint32)
    single = [1 << i for i in range(23)]
    errors = np.zeros(2048, np.uint32)
    for i, a in enumerate(single):
        errors[remainder(a)] = a
        for j, b in enumerate(single[:i]):
            errors[remainder(a | b)] = a | b
            for c in single[:j]:
                errors[remainder(a | b | c)] = a | b | c
    return by_byte, errors


def _mix(*parts: np.ndarray | int) -> np.ndarray:
    """One 64-bit key of several integers."""
    key = np.full(1, 0x9E3779B97F4A7C15, np.uint64)
    for part in parts:
        key = (key ^ np.asarray(part, np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        key = key ^ (key >> np.uint64(29))
    return key


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints (uint64), and for each key the position of its fingerprint.

    Any two fingerprints at most three bits apart share a key.
    """
    by_byte, errors = _golay_tables()

    def codeword(word: np.ndarray) -> np.ndarray:
        low, mid, high = word & 255, word >> 8 & 255, word >> 16
        return (word ^ errors[by_byte[0][low] ^ by_byte[1][mid] ^ by_byte[2][high]]) >> 11

    parts = [(prints >> np.uint64(at)).astype(np.uint32) & np.uint32((1 << n) - 1) for at, n in SEGMENTS]
    own = [codeword(x)[:, None] for x in parts]
    near = [
        np.stack([codeword(x ^ np.uint32(1 << i)) for i in range(n)], axis=1)
        for x, (_, n) in zip(parts, SEGMENTS, strict=True)
    ]
    odd = [np.bitwise_count(x) % 2 == 1 for x in parts]
    where = np.arange(len(prints))
    keys, rows = [], []

    def add(grid: np.ndarray, chosen: np.ndarray) -> None:
        """Keep the distinct keys of each row of the grid."""
        grid = np.sort(grid, axis=1)
        new = np.ones(grid.shape, bool)
        new[:, 1:] = grid[:, 1:] != grid[:, :-1]
        keys.append(grid[new])
        rows.append(np.repeat(chosen, new.sum(axis=1)))

    for a, b in ((0, 1), (0, 2), (1, 2)):
        add(_mix(a, b, parts[a], parts[b])[:, None], where)
    for a in range(3):
        for b in range(3):
            if a != b:
                for side, code in ((odd[b], own[b]), (~odd[b], near[b])):
                    add(_mix(10 + a, b, parts[a][side][:, None], code[side]), where[side])
    for side, (x, y, z) in ((odd[0], (own[0], own[1], near[2])), (~odd[0], (near[0], near[1], own[2]))):
        x, y, z = (np.sort(code[side], axis=1) for code in (x, y, z))
        x, y, z = (_distinct(code) for code in (x, y, z))
        grid = _mix(20, x[:, :, None, None], y[:, None, :, None], z[:, None, None, :])
        add(grid.reshape(len(x), -1), where[side])
    return np.concatenate(keys), np.concatenate(rows)


def _distinct(codes: np.ndarray) -> np.ndarray:
    """The distinct values of each sorted row, at most six, the last one repeated to fill the row."""
    new = np.ones(codes.shape, bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    rank = np.cumsum(new, axis=1) - 1
    out = np.repeat(codes[:, -1:], min(6, codes.shape[1]), axis=1)
    out[np.arange(len(codes))[:, None], rank] = codes
    return out


# ------------------------------------------------------------------------- links


def joined_within(keys: np.ndarray, prints: np.ndarray, distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints that are joined by links among those with equal keys, and the smallest one each is joined to."""
    nodes, node = np.unique(prints, return_inverse=True)
    order = np.lexsort((prints, keys))
    keys, prints, node = keys[order], prints[order], node[order]
    parent = np.arange(len(nodes))
    at, step = np.arange(len(keys)), 1
    while True:
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]  # groups with no more than `step` rows are done
        if not len(at):
            break
        a, b = node[at], node[at + step]
        close = (parent[a] != parent[b]) & (np.bitwise_count(prints[at] ^ prints[at + step]) <= distance)
        for x, y in zip(a[close].tolist(), b[close].tolist(), strict=True):
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            parent[max(x, y)] = min(x, y)
        if close.any():
            while (parent != (up := parent[parent])).any():
                parent = up
        step += 1
    moved = parent != np.arange(len(nodes))
    return nodes[moved], nodes[parent[moved]]


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the distinct fingerprints of column ``fingerprint`` into components."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy().view(np.uint64)
            keys, rows = candidate_keys(own)
            yield pd.DataFrame({"key": keys.view(np.int64), "fingerprint": own[rows].view(np.int64)})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["key"].to_numpy(), b["fingerprint"].to_numpy()) for b in batches]
        if parts:
            keys, own = (np.concatenate(x) for x in zip(*parts, strict=True))
            a, b = joined_within(keys, own.view(np.uint64))
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    keyed = prints.select("fingerprint").distinct().mapInPandas(spread, "key long, fingerprint long")
    return keyed.repartition("key").mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id``, the smallest doc_id reachable over links.

    Documents with a NULL id are grouped like the others; a group that has no other gets a NULL component_id.
    """
    prints = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), fingerprint(F.col(f"`{text}`")).alias("fingerprint")
    ).checkpoint()
    groups = components(linked_fingerprints(prints))
    low = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    rooted = low.join(groups.toDF("fingerprint", "root"), "fingerprint", "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, unchanged: the one with the smallest id (NULL last), then the smallest text key."""
    key = text_key(F.col(f"`{text}`"))
    own = F.col(f"`{doc_id}`")
    rank = F.struct(own.isNull().alias("missing"), own.alias("id"), key.alias("key"))
    ranked = docs.select(rank.alias("doc_id"), F.col(f"`{text}`").alias("text"))
    first = near_duplicates(ranked).select("component_id.*").distinct().toDF("missing", "first_id", "first_key")
    rows = nested(docs, own.alias("id"), key.alias("key"))
    same = (F.col("key") == F.col("first_key")) & F.col("id").eqNullSafe(F.col("first_id"))
    return rows.join(first, same, "left_semi").dropDuplicates(["key", "id"]).select("row.*")  # repeated rows go

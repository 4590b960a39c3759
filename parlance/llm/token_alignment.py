"""Alignment of two tokenizers' tokens over the same texts, by merge-path partitioning.

Both tokenizers (``A``, a byte-level BPE, and ``B``, a SentencePiece model) cut the bytes of a
text. Merging their token ends in order shows which tokens overlap. The path of that merge is
a staircase through the grid of A and B tokens; a binary search along a diagonal finds where
the path crosses it. Diagonals at equal distances so divide the merge into pieces of equal
work, each with what it needs of its neighbours, and one long text becomes many rows.

Every piece finds its own overlaps. Where ends of both coincide, a group of tokens is complete.
Groups that cross the border of a piece are put together from the pieces' runs of tokens, in order.

Pieces hold token ids only; byte positions follow from the vocabularies. How many documents
link a pair of ids is counted by Spark. That table is looked up in slices of at most
``SLICE_PAIRS`` pairs, each sent to all tasks, so that links are never shuffled.

Defined results: a text that is NULL or empty, or that either tokenizer does not reproduce byte
by byte, has no tokens. Strings of special tokens inside texts are plain text. Repeated rows and
NULL ids count as documents of their own.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm.texts import text_bytes

# Token ends of both tokenizers in one piece.
PIECE_ENDS = 32_768
# Pairs of ids, with their counts, that a task holds at a time (16 bytes each).
SLICE_PAIRS = 2_000_000
# Texts that a task encodes together, and bytes after which it starts the next lot.
LOT_TEXTS, LOT_BYTES = 500, 4_000_000
# Tokens that a task merges at a time, but for the rest of a piece.
LOT_TOKENS = 500_000
# The pattern by which byte-level BPE vocabularies of this family split texts before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECE_SCHEMA = (
    "row long, id string, piece int, pieces int, a binary, b binary, "
    "a_from long, b_from long, a_next int, b_next int"
)


# -------------------------------------------------------------------- tokenizers


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_tokenizer(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The byte-level BPE of a ``tokenizer.json`` whose ids follow the order of its merges, and the bytes of each id."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, special = _byte_letters(), {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        pieces[i] = token
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), pieces


def piece_tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A SentencePiece model and the bytes of each id; control and unknown tokens have none."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def raw(i: int) -> bytes:
        if model.is_control(i) or model.is_unknown(i):
            return b""
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return model, [raw(i) for i in range(model.get_piece_size())]


# ------------------------------------------------------------------------ pieces


def crossings(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many ends of ``a`` come before every ``step``-th place of the merge with ``b``; equal ends of ``a`` go first."""
    diagonals = np.arange(0, len(a) + len(b) + step, step).clip(max=len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():  # all diagonals are searched at once
        middle = (low + high) // 2
        first = a[middle.clip(max=len(a) - 1)] <= b[(diagonals - middle - 1).clip(0, len(b) - 1)]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low


def _pieces(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray, step: int) -> Iterator[tuple]:
    """Equal parts of the merge of two token sequences that spell the same bytes."""
    total = len(a) + len(b)
    if total <= step:
        yield 0, 1, a.tobytes(), b.tobytes(), 0, 0, -1, -1
        return
    a_ends, b_ends = np.cumsum(a_size[a]), np.cumsum(b_size[b])
    at = crossings(a_ends, b_ends, step)
    count = -(-total // step)
    for k in range(count):
        i, j = at[k], k * step - at[k]
        to_i, to_j = at[k + 1], min((k + 1) * step, total) - at[k + 1]
        yield (
            k,
            count,
            a[i:to_i].tobytes(),
            b[j:to_j].tobytes(),
            int(a_ends[i - 1]) if i else 0,
            int(b_ends[j - 1]) if j else 0,
            int(a[to_i]) if to_i < len(a) else -1,
            int(b[to_j]) if to_j < len(b) else -1,
        )


def token_pieces(docs: DataFrame, a_path: str, b_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of every document in pieces of equal work, at least one row per document."""
    step = PIECE_ENDS

    def lots(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list, list[bytes]]]:
        for batch in batches:
            rows, ids, texts, size = [], [], [], 0
            for row, own, raw in zip(batch["row"], batch["id"], batch["text"], strict=True):
                rows.append(row)
                ids.append(own)
                texts.append(raw)
                size += len(raw)
                if len(rows) >= LOT_TEXTS or size >= LOT_BYTES:
                    yield rows, ids, texts
                    rows, ids, texts, size = [], [], [], 0
            if rows:
                yield rows, ids, texts

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (a_model, a_bytes), (b_model, b_bytes) = byte_tokenizer(a_path), piece_tokenizer(b_path)
        a_size, b_size = _lengths(a_bytes), _lengths(b_bytes)
        for rows, ids, texts in lots(batches):
            plain = [raw.decode() for raw in texts]
            out = []
            for row, own, raw, body, b in zip(rows, ids, texts, plain, b_model.encode(plain, num_threads=1), strict=True):
                a = a_model.encode_ordinary(" " + body) if raw else []
                whole = b" " + raw
                if not raw or b"".join([a_bytes[i] for i in a]) != whole or b"".join([b_bytes[i] for i in b]) != whole:
                    a, b = [], []
                out += [(row, own, *p) for p in _pieces(np.array(a, np.int32), np.array(b, np.int32), a_size, b_size, step)]
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    own = F.col(f"`{doc_id}`").cast("string").alias("id")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), own, text_bytes(F.col(f"`{text}`")).alias("text"))
    return rows.mapInPandas(cut, PIECE_SCHEMA)


def _lengths(pieces: list[bytes]) -> np.ndarray:
    return np.array([len(p) for p in pieces], np.int64)


def token_sizes(a_path: str, b_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each id of both vocabularies."""
    return _lengths(byte_tokenizer(a_path)[1]), _lengths(piece_tokenizer(b_path)[1])


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pieces in runs of about ``LOT_TOKENS`` tokens."""
    for batch in batches:
        size = (batch["a"].map(len) + batch["b"].map(len)).cumsum() // (4 * LOT_TOKENS)
        for _, portion in batch.groupby(size.to_numpy()):
            yield portion.reset_index(drop=True)


# ---------------------------------------------------------------------- overlaps


class Merged(NamedTuple):
    """A batch of pieces laid end to end. ``piece`` arrays tell which piece a token or link belongs to."""

    a: np.ndarray
    b: np.ndarray
    a_cut: np.ndarray  # whether an A token ends where a B token ends too
    b_cut: np.ndarray
    a_piece: np.ndarray
    b_piece: np.ndarray
    links: np.ndarray  # A id << 32 | B id
    link_piece: np.ndarray


def merged(batch: pd.DataFrame, a_size: np.ndarray, b_size: np.ndarray) -> Merged:
    """All pairs of overlapping tokens of each piece, one for every place where a token ends."""

    def laid(side: str, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids with the next piece's first token after each piece, their ends, pieces, and whether they are own ones."""
        parts = [np.frombuffer(x, np.int32) for x in batch[side]]
        counts = np.array([len(p) for p in parts])
        following = batch[f"{side}_next"].to_numpy(np.int32)
        ids = np.concatenate([x for p, n in zip(parts, following, strict=True) for x in (p, [n])]).astype(np.int64)
        piece = np.repeat(np.arange(len(parts)), counts + 1)
        own = np.ones(len(ids), bool)
        last = np.cumsum(counts + 1) - 1
        own[last] = False
        steps = np.where(ids >= 0, size[ids], 1)
        ends = np.cumsum(steps)
        first = np.concatenate([[0], ends[last[:-1]]])
        return ids, ends - np.repeat(first - batch[f"{side}_from"].to_numpy(np.int64), counts + 1), piece, own

    a, a_end, a_piece, a_own = laid("a", a_size)
    b, b_end, b_piece, b_own = laid("b", b_size)
    shift = int(max(a_end.max(initial=0), b_end.max(initial=0))) + 2  # keeps the pieces apart in one ordered range
    a_at, b_at = a_piece * shift + a_end, b_piece * shift + b_end
    beside_a, beside_b = np.searchsorted(b_at, a_at), np.searchsorted(a_at, b_at)
    beside_a, beside_b = beside_a.clip(max=len(b) - 1), beside_b.clip(max=len(a) - 1)
    a_cut, b_cut = b_at[beside_a] == a_at, a_at[beside_b] == b_at
    # An end of A at the border of two pieces belongs to the piece before: B's equal end then opens the next one.
    b_cut |= b_end == batch["a_from"].to_numpy(np.int64)[b_piece]
    from_b = b_own & ~b_cut
    links = np.concatenate([a[a_own] << 32 | b[beside_a][a_own], a[beside_b][from_b] << 32 | b[from_b]])
    where = np.concatenate([a_piece[a_own], b_piece[from_b]])
    return Merged(a[a_own], b[b_own], a_cut[a_own], b_cut[b_own], a_piece[a_own], b_piece[b_own], links, where)


def _distinct(links: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different links of each owner."""
    order = np.lexsort((links, owner))
    links, owner = links[order], owner[order]
    new = np.ones(len(links), bool)
    new[1:] = (links[1:] != links[:-1]) | (owner[1:] != owner[:-1])
    return links[new], owner[new]


def pair_counts(pieces: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """In how many documents each pair of ids is linked (``n``), and whether no pair of its A id has more (``best``)."""

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            found = merged(batch, *sizes)
            pair, n = np.unique(_distinct(found.links, found.link_piece)[0], return_counts=True)
            yield pd.DataFrame({"pair": pair, "n": n})

    def several(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            found = merged(batch, *sizes)
            pair, piece = _distinct(found.links, found.link_piece)
            yield pd.DataFrame({"pair": pair, "row": batch["row"].to_numpy()[piece]})

    whole = pieces.where("pieces = 1").mapInPandas(single, "pair long, n long")
    parts = pieces.where("pieces > 1").mapInPandas(several, "pair long, row long").distinct()
    every = whole.unionByName(parts.select("pair", F.lit(1).cast("long").alias("n")))
    counts = every.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32)).checkpoint()
    top = counts.groupBy("a").agg(F.max("n").alias("top"))
    return counts.join(top, "a").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))


def link_figures(pieces: DataFrame, counts: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per piece and slice of ``counts``: ``n_best`` and ``count_sum`` of the links whose pair is in the slice."""
    spark = pieces.sparkSession
    slices = max(1, -(-counts.count() // SLICE_PAIRS))
    found = None
    for k in range(slices):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k).toArrow().sort_by("pair")
        table = spark.sparkContext.broadcast(tuple(part[c].to_numpy() for c in ("pair", "n", "best")))

        def look_up(batches: Iterator[pd.DataFrame], table=table) -> Iterator[pd.DataFrame]:
            pairs, n, best = table.value
            for batch in _portions(batches):
                links = merged(batch, *sizes)
                at = np.searchsorted(pairs, links.links).clip(max=max(len(pairs) - 1, 0))
                known = pairs[at] == links.links if len(pairs) else np.zeros(len(at), bool)
                at, piece = at[known], links.link_piece[known]
                tally = lambda x: np.bincount(piece, x, len(batch)).astype(np.int64)
                yield pd.DataFrame({"row": batch["row"], "n_best": tally(best[at]), "count_sum": tally(n[at])})

        figures = pieces.mapInPandas(look_up, "row long, n_best long, count_sum long")
        found = figures if found is None else found.unionByName(figures)
    return found.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


# ------------------------------------------------------------------------ groups


def spelled(a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> bytes:
    """Groups as text: ids of A, ``|``, ids of B; groups are parted by ``;`` and ids by commas."""
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    ids = np.concatenate([a, b])[order]
    mark = np.concatenate([np.where(a_cut, ord("|"), ord(",")), np.where(b_cut, ord(";"), ord(","))])[order]
    width = len(str(int(ids.max(initial=0)))) + 1
    digits = np.zeros((len(ids), width), np.uint8)
    rest, digits[:, -1] = ids, mark
    for k in range(width - 2, -1, -1):
        digits[:, k] = np.where((rest > 0) | (k == width - 2), 48 + rest % 10, 0)
        rest = rest // 10
    return digits[digits > 0].tobytes()[:-1]


def token_groups(pieces: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups_sha256``."""
    schema = "row long, id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"

    def summary(row: int, own: str | None, parts: list[tuple]) -> tuple:
        """One document, its pieces' tokens put together in order."""
        a, b, a_cut, b_cut = (np.concatenate(x) for x in zip(*parts, strict=True))
        digest = hashlib.sha256(spelled(a, b, a_cut, b_cut)).hexdigest() if len(a) else ""
        return row, own, len(a), len(b), int(a_cut.sum()), len(a) + len(b) - int(a_cut.sum()), digest

    def tokens(batch: pd.DataFrame) -> Iterator[tuple]:
        found = merged(batch, *sizes)
        every = np.arange(len(batch) + 1)
        a_at, b_at = np.searchsorted(found.a_piece, every), np.searchsorted(found.b_piece, every)
        for k in range(len(batch)):
            i, j = slice(a_at[k], a_at[k + 1]), slice(b_at[k], b_at[k + 1])
            yield found.a[i], found.b[j], found.a_cut[i], found.b_cut[j]

    def framed(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    def one_piece(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            yield framed([summary(r, i, [t]) for r, i, t in zip(batch["row"], batch["id"], tokens(batch), strict=True)])

    def stitched(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("piece", ignore_index=True)
        return framed([summary(batch["row"][0], batch["id"][0], list(tokens(batch)))])

    whole = pieces.where("pieces = 1").mapInPandas(one_piece, schema)
    return whole.unionByName(pieces.where("pieces > 1").groupBy("row").applyInPandas(stitched, schema))


def align(docs: DataFrame, a_path: str, b_path: str, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment figures of every document; the token pieces are kept under ``folder``.

    Columns: ``id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most
    frequent one of its A id across all documents), ``count_sum`` (the pairs' document counts, added
    up over the links) and ``groups_sha256``.
    """
    token_pieces(docs, a_path, b_path, doc_id, text).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces, sizes = docs.sparkSession.read.parquet(f"{folder}/pieces"), token_sizes(a_path, b_path)
    figures = link_figures(pieces, pair_counts(pieces, sizes).checkpoint(), sizes)
    own = F.col("id").cast(docs.schema[doc_id].dataType).alias("id")
    return token_groups(pieces, sizes).join(figures, "row").drop("row").withColumn("id", own)

"""Katz backoff language model over words, counted and evaluated by Spark.

The probability of a word after another is its discounted relative frequency if the pair
was seen, and otherwise the word's own probability times the backoff weight of the word
before:

    P(w | h) = d(n) * n / (N(h) + 1)   if n = count(h, w) > 0
             = a(h) * P(w)             otherwise

Discounts are Good-Turing estimates for small counts, those of pairs seen once included.
a(h) makes the probabilities after h sum to exactly one. One unknown word stands for all
words that were never seen.

Words are counted first. The most frequent words and pairs (``HEAD_WORDS`` and
``HEAD_PAIRS`` at most) are sent to all tasks, which score them on the spot. All other pairs
of all texts are dealt out once, by the word before; the pairs of training texts give the
counts, by which every text's pairs are scored in the same place. Discounts are known only
after that, so a text's sums hold how many of its pairs have each small count. What remains
are pairs never seen: their backoff weights are worked out for the words that need one.

Words are compared in lower case (A-Z) by 63-bit hash. Defined results: NULL and blank texts
are a lone end of text. Repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.texts import text_bytes
from parlance.store import brief_shuffles, job_folder

# Counts up to this one are discounted.
GOOD_TURING_UP_TO = 5
HEAD_WORDS = 250_000
HEAD_PAIRS = 100_000
# Frequent pairs are looked for in about so many bytes of text; their counts are then taken from all texts.
HEAD_SAMPLE_BYTES = 50_000_000
CHUNK_WORDS = 1_500_000
# Word pairs that one task counts at a time, about.
BUCKET_PAIRS = 2_000_000

# Hashes of words have the highest bit set. Frequent words are known by their rank instead.
HASHED = np.uint64(1 << 63)
START = np.uint64(xxhash.xxh64_intdigest(b" start")) | HASHED
END = np.uint64(xxhash.xxh64_intdigest(b" end")) | HASHED
_MIX = np.uint64(0x9E3779B97F4A7C15)

# Sums of a text: tokens, known tokens, base score, score, and its pairs with each discounted count.
TOKENS, KNOWN, BASE, SCORE, SMALL = range(5)
SUMS = SMALL + GOOD_TURING_UP_TO


class Sentences(NamedTuple):
    """Texts of a task: ``id`` and whether it is for training, number of tokens, and all tokens in order."""

    ids: np.ndarray
    train: np.ndarray
    sizes: np.ndarray
    word: np.ndarray

    def before(self, word: np.ndarray, start: np.uint64) -> np.ndarray:
        """The token before each one of ``word``, ``start`` for the first of a text."""
        out = np.empty_like(word)
        out[1:] = word[:-1]
        out[np.cumsum(self.sizes) - self.sizes] = start
        return out


def _sentences(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[Sentences]:
    ids, train, texts, n, digest = [], [], [], 0, xxhash.xxh64_intdigest

    def joined() -> Sentences:
        sizes = np.array([len(t) for t in texts], np.int64)
        return Sentences(np.array(ids, np.int64), np.array(train, bool), sizes, np.concatenate(texts) | HASHED)

    for batch in batches:
        for i, known, raw in zip(*(batch.column(c).to_pylist() for c in ("id", "train", "raw")), strict=True):
            ids.append(i)
            train.append(bool(known))
            texts.append(np.array([*map(digest, raw.lower().split()), END], np.uint64))
            n += len(texts[-1])
            if n >= limit:
                yield joined()
                ids, train, texts, n = [], [], [], 0
    if ids:
        yield joined()


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before * _MIX ^ word


def _find(names: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the sorted ``names``, and whether each wanted one is there."""
    if not len(names):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
    return at, names[at] == wanted


def discounts(counts: dict[int, int]) -> dict[int, float]:
    """Share that each small count keeps, from the numbers of n-grams with each count.

    Where Good-Turing estimates are impossible (few or odd data), half a count is taken off.
    """
    top = GOOD_TURING_UP_TO
    n = [counts.get(r, 0) for r in range(top + 2)]
    simple = {r: (r - 0.5) / r for r in range(1, top + 1)}
    if not all(n[1:]):
        return simple
    cut = (top + 1) * n[top + 1] / n[1]
    found = {r: ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if cut < 1 else 0.0 for r in simple}
    return {r: d if 0 < d < 1 else simple[r] for r, d in found.items()}


# ------------------------------------------------------------------------- counts


def _likely_pairs(train: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that are frequent in a part of the training texts, as hashes. Which ones these are has no effect on a score."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _sentences(batches, CHUNK_WORDS):
            before = part.before(part.word, START)
            _, first, n = np.unique(_pair_key(before, part.word), return_index=True, return_counts=True)
            top = np.argsort(-n)[:HEAD_PAIRS]
            top = first[top[n[top] > 1]], n[top[n[top] > 1]]
            columns = before[top[0]].view(np.int64), part.word[top[0]].view(np.int64), top[1]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["before", "word", "n"])

    some = train.sample(min(1.0, HEAD_SAMPLE_BYTES / max(size, 1)), 7)
    counted = some.mapInArrow(count, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))
    found = counted.orderBy(F.desc("n"), "before", "word").limit(HEAD_PAIRS).toPandas()
    return found["before"].to_numpy(np.int64).view(np.uint64), found["word"].to_numpy(np.int64).view(np.uint64)


def count_words(train: DataFrame, before: np.ndarray, word: np.ndarray, path: str) -> None:
    """Write how often each word occurs (``word``, ``n``), and each of the given pairs (``pair``, its position)."""
    keys = _pair_key(before, word)
    order = np.argsort(keys)
    sent = train.sparkSession.sparkContext.broadcast((keys[order], order))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, position = sent.value
        for part in _sentences(batches, CHUNK_WORDS):
            words, n = np.unique(part.word, return_counts=True)
            at, found = _find(names, _pair_key(part.before(part.word, START), part.word))
            times = np.bincount(at[found], minlength=len(names))
            seen = np.flatnonzero(times)
            columns = [pa.array(words.view(np.int64)), pa.nulls(len(words), pa.int64()), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "pair", "n"])
            columns = [pa.nulls(len(seen), pa.int64()), pa.array(position[seen]), pa.array(times[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["word", "pair", "n"])

    counted = train.mapInArrow(count, "word long, pair long, n long")
    counted.groupBy("word", "pair").agg(F.sum("n").alias("n")).write.parquet(path)


class Head(NamedTuple):
    """The most frequent words by hash, with their ranks; by rank, their counts and probabilities; and frequent pairs of them."""

    names: np.ndarray
    ranks: np.ndarray
    n: np.ndarray
    chance: np.ndarray
    start: np.uint64
    pairs: np.ndarray
    pair_n: np.ndarray

    def named(self, word: np.ndarray) -> np.ndarray:
        """Ranks in place of the hashes of frequent words."""
        at, found = _find(self.names, word)
        return np.where(found, self.ranks[at], word)


class Words(NamedTuple):
    """Counted words: those in no ``Head``, the number of tokens and of distinct ones, and how to discount."""

    rest: DataFrame
    tokens: int
    distinct: int
    kept: dict[int, float]
    unknown: float


def _word_model(counts: DataFrame, before: np.ndarray, word: np.ndarray) -> tuple[Words, Head]:
    words = counts.where("word IS NOT NULL").select("word", "n")
    sizes = words.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("size"), F.sum("n").alias("all"))
    sizes = sizes.orderBy(F.desc("n")).collect()
    tokens, distinct = sum(r["all"] for r in sizes), sum(r["size"] for r in sizes)
    by_count = {r["n"]: r["size"] for r in sizes}
    kept = discounts(by_count)
    taken = sum(r * (1 - d) * by_count.get(r, 0) for r, d in kept.items())
    unknown = (taken + 1) / (tokens + 1)

    least, left = np.iinfo(np.int64).max, HEAD_WORDS
    for row in sizes:
        if row["size"] > left:
            break
        least, left = row["n"], left - row["size"]
    ends = F.col("word") == int(END.view(np.int64))
    top = words.where((F.col("n") >= int(least)) | ends).toPandas().sort_values(["n", "word"], ascending=False)
    names, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    texts = int(n[names == END].sum())
    missing = [END] if END not in names else []
    names = np.concatenate([names, np.array([*missing, START], np.uint64)])
    n = np.concatenate([n, np.array([*[0] * len(missing), texts], np.int64)])
    small = np.array([unknown * (tokens + 1), *(r * d for r, d in kept.items())])
    chance = np.where(n < len(small), small[np.minimum(n, len(small) - 1)], n) / (tokens + 1)
    order = np.argsort(names)
    head = Head(names[order], order.astype(np.uint64), n, chance, np.uint64(len(names) - 1), np.zeros(0, np.uint64), np.zeros(0, np.int64))

    found = counts.where("pair IS NOT NULL").select("pair", "n").where(F.col("n") > GOOD_TURING_UP_TO + 1).toPandas()
    at = found["pair"].to_numpy(np.int64)
    first, second = head.named(before[at]), head.named(word[at])
    both = (first < HASHED) & (second < HASHED)
    pairs, times = (first << np.uint64(32) | second)[both], found["n"].to_numpy(np.int64)[both]
    order = np.argsort(pairs)
    rest = words.where((F.col("n") < int(least)) & ~ends)
    return Words(rest, tokens, distinct, kept, unknown), head._replace(pairs=pairs[order], pair_n=times[order])


# -------------------------------------------------------------------------- pairs


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes first, then their second ones, and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(values.size, values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(raw: bytes, size: int, kind: type = np.uint64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(raw, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


def _batch(schema: str, **columns: object) -> pa.RecordBatch:
    """A batch of ``schema`` in which the columns not given are NULL."""
    size = max(len(c) for c in columns.values())
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    arrays = [pa.array(columns[c], kinds[k]) if c in columns else pa.nulls(size, kinds[k]) for c, k in fields]
    return pa.RecordBatch.from_arrays(arrays, [c for c, _ in fields])


# A chunk's pairs of one bucket, or (with ``ids``) the sums of its texts. ``doc`` is twice the text's position in the
# chunk, plus one in training texts, as differences.
DEALT = "bucket int, chunk long, size int, doc binary, before binary, word binary, ids binary, sums binary"
# By ``kind``: sums of a chunk's texts; a text's need of a backoff weight or of a rare word's probability (``entry``);
# probability of the frequent words seen after ``entry``, or with ``n``, how many words were seen ``n`` times after it;
# rare words seen after it; and how many pairs were seen ``n`` times.
FOUND = "kind int, chunk long, size int, doc binary, ids binary, sums binary, at int, entry long, word long, n int, value double"
OF_TEXTS, WEIGHT, CHANCE, AFTER, RARE, COUNTS = range(6)


def _deal(part: Sentences, chunk: int, head: Head, bits: int) -> pa.RecordBatch:
    """The pairs of a chunk by bucket, and the sums of its texts over frequent words and pairs."""
    word = head.named(part.word)
    before = part.before(word, head.start)
    of = np.repeat(np.arange(len(part.ids)), part.sizes)
    sums = np.zeros((SUMS, len(part.ids)))
    add = lambda rows, values=None: np.bincount(of[rows], values, len(part.ids))
    frequent = np.flatnonzero(word < HASHED)
    n = head.n[word[frequent]]
    sums[TOKENS], sums[KNOWN], sums[BASE] = part.sizes, add(frequent, n > 0), add(frequent, np.log10(n + 1.0))
    both = np.flatnonzero((word < HASHED) & (before < HASHED))
    at, found = _find(head.pairs, before[both] << np.uint64(32) | word[both])
    both, at = both[found], at[found]
    sums[SCORE] = add(both, np.log10(head.pair_n[at] / (head.n[before[both]] + 1.0)))

    left = np.ones(len(word), bool)
    left[both] = False
    word, before, doc = word[left], before[left], (2 * of + part.train[of])[left]
    # All pairs of a word go to one bucket, but those of very frequent ones to all.
    spread = np.concatenate([head.n > BUCKET_PAIRS // 8, [False]])[np.minimum(before, np.uint64(len(head.n))).astype(np.int64)]
    bucket = (np.where(spread, _pair_key(before, word), before) * _MIX >> np.uint64(64 - bits)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    pieces = [x for x in np.split(order, edges) if len(x)]
    own = [chunk % (1 << bits)]
    return _batch(
        DEALT,
        bucket=[*(int(bucket[x[0]]) for x in pieces), *own],
        chunk=[chunk] * (len(pieces) + 1),
        size=[*map(len, pieces), len(part.ids)],
        doc=[*(_packed(np.diff(doc[x], prepend=0).astype(np.uint32)) for x in pieces), None],
        before=[*(_packed(before[x]) for x in pieces), None],
        word=[*(_packed(word[x]) for x in pieces), None],
        ids=[*[None] * len(pieces), _packed(part.ids)],
        sums=[*[None] * len(pieces), _packed(sums.ravel())],
    )


def _merge(blocks: list[dict], head: Head) -> Iterator[pa.RecordBatch]:
    """Count the pairs of a bucket in training texts, and add up their values for every text."""
    sizes = [b["size"] for b in blocks]
    before, word = (np.concatenate([_unpacked(b[c], b["size"]) for b in blocks]) for c in ("before", "word"))
    doc = np.concatenate([np.cumsum(_unpacked(b["doc"], b["size"], np.uint32), dtype=np.int64) for b in blocks])
    block = np.repeat(np.arange(len(blocks)), sizes)

    order = np.lexsort((word, before))
    h, w = before[order], word[order]
    new_word = np.concatenate([[True], h[1:] != h[:-1]])
    new = new_word | np.concatenate([[True], w[1:] != w[:-1]])
    first = np.flatnonzero(new)
    n = np.add.reduceat(doc[order] & 1, first)  # by pair
    h, w, of_word = h[first], w[first], np.cumsum(new_word)[first] - 1
    pair = np.empty(len(order), np.int64)
    pair[order] = np.cumsum(new) - 1
    del order, new, new_word
    frequent, rare = h < HASHED, w >= HASHED
    total = np.bincount(of_word, n)[of_word].astype(np.int64)  # how often the word before occurs
    total[frequent] = head.n[h[frequent]]
    chance = np.ones(len(w))
    chance[~rare] = head.chance[w[~rare]]
    unseen = n == 0

    value = np.log10(np.where(unseen, chance, np.where(n > GOOD_TURING_UP_TO, n, 1)) / (total + 1.0))
    starts = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (block[1:] != block[:-1])]))
    sums = np.zeros((SUMS, len(starts)))
    add = lambda values: np.add.reduceat(values[pair], starts)
    sums[KNOWN] = add((~frequent & (total > 0)).astype(np.int64))
    sums[BASE], sums[SCORE] = add(np.where(frequent, 0.0, np.log10(total + 1.0))), add(value)
    for r in range(1, GOOD_TURING_UP_TO + 1):
        sums[SMALL + r - 1] = add((n == r).astype(np.int64))
    held, at = np.searchsorted(block[starts], np.arange(len(blocks) + 1)), doc[starts] >> 1
    ranges = [*zip(held[:-1].tolist(), held[1:].tolist(), strict=True)]
    yield _batch(
        FOUND,
        kind=[OF_TEXTS] * len(blocks),
        chunk=[b["chunk"] for b in blocks],
        size=[b - a for a, b in ranges],
        doc=[_packed(np.diff(at[a:b], prepend=0).astype(np.uint32)) for a, b in ranges],
        sums=[_packed(sums[:, a:b].ravel()) for a, b in ranges],
    )

    chunks = np.array([b["chunk"] for b in blocks])
    for kind, wanted, entry in ((WEIGHT, unseen & (total > 0), h), (CHANCE, unseen & rare, w)):
        rows = np.flatnonzero(wanted[pair])
        yield _batch(
            FOUND, kind=np.full(len(rows), kind), chunk=chunks[block[rows]], at=doc[rows] >> 1, entry=entry[pair[rows]].view(np.int64)
        )
    # A very frequent word may have its unseen pairs in another bucket.
    needed = np.bincount(of_word, unseen)[of_word] > 0
    needed[frequent] |= head.n[h[frequent]] > BUCKET_PAIRS // 8
    seen = needed & ~unseen
    rows = np.flatnonzero(seen & rare)
    yield _batch(FOUND, kind=np.full(len(rows), RARE), entry=h[rows].view(np.int64), word=w[rows].view(np.int64))
    names = h[np.flatnonzero(np.diff(of_word, prepend=-1))].view(np.int64)
    for r in range(GOOD_TURING_UP_TO + 1):
        rows = seen & ~rare if r == 0 else seen & (n == r)
        by_word = np.bincount(of_word[rows], chance[rows] if r == 0 else None, len(names)).astype(float)
        some = np.flatnonzero(by_word)
        yield _batch(FOUND, kind=np.full(len(some), AFTER), entry=names[some], n=np.full(len(some), r), value=by_word[some])
    counts = np.bincount(np.minimum(n, GOOD_TURING_UP_TO + 2), minlength=GOOD_TURING_UP_TO + 2)
    yield _batch(FOUND, kind=np.full(len(counts), COUNTS), n=np.arange(len(counts)), value=counts.astype(float))


TEXTS = "chunk long, at int, id long, n_tokens long, n_known long, base double, score double, small array<long>"


def _text_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from the sums of all buckets; rows come sorted by chunk."""
    chunk, ids, sums = None, None, None

    def rows() -> pa.RecordBatch:
        whole = np.rint(sums[[TOKENS, KNOWN, *range(SMALL, SUMS)]]).astype(np.int64)
        columns = [np.full(len(ids), chunk), np.arange(len(ids), dtype=np.int32), ids, whole[0], whole[1], sums[BASE], sums[SCORE]]
        small = pa.array([*whole[2:].T], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), small], [c.split()[0] for c in TEXTS.split(", ")])

    for batch in batches:
        for block in batch.to_pylist():
            values = _unpacked(block["sums"], block["size"] * SUMS, np.float64).reshape(SUMS, -1)
            if block["ids"] is not None:  # the first row of a chunk
                if chunk is not None:
                    yield rows()
                chunk, ids, sums = block["chunk"], _unpacked(block["ids"], block["size"], np.int64), values.copy()
            else:
                sums[:, np.cumsum(_unpacked(block["doc"], block["size"], np.uint32), dtype=np.int64)] += values
    if chunk is not None:
        yield rows()


def score_pairs(texts: DataFrame, head: Head, size: int, path: str) -> None:
    """Deal out the pairs of all ``texts`` and write what the buckets find, partitioned by ``kind``."""
    bits = min(16, max(4, (size // (10 * BUCKET_PAIRS)).bit_length()))
    sent = texts.sparkSession.sparkContext.broadcast(head)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, part in enumerate(_sentences(batches, CHUNK_WORDS)):
            yield _deal(part, task << 32 | i, sent.value, bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket."""
        bucket, held = None, []
        for batch in batches:
            for block in batch.to_pylist():
                if block["ids"] is not None:
                    yield _batch(FOUND, kind=[OF_TEXTS], **{c: [block[c]] for c in ("chunk", "size", "ids", "sums")})
                    continue
                if held and block["bucket"] != bucket:
                    yield from _merge(held, sent.value)
                    held = []
                bucket = block["bucket"]
                held.append(block)
        if held:
            yield from _merge(held, sent.value)

    dealt = texts.mapInArrow(deal, DEALT).repartition("bucket").sortWithinPartitions("bucket")
    dealt.mapInArrow(merge, FOUND).write.partitionBy("kind").parquet(path)


# -------------------------------------------------------------------------- scores


def _backoff(found: DataFrame, words: Words, head: Head, kept: dict[int, float]) -> DataFrame:
    """``entry`` and ``value``: log10 of the backoff weight of each word that needs one, times its count plus one."""
    spark = found.sparkSession
    before = (head.pairs >> np.uint64(32)).astype(np.int64)
    by_word = np.bincount(before, head.chance[(head.pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)])
    some = np.flatnonzero(by_word)
    frequent = spark.createDataFrame(pa.table({"entry": pa.array(some), "seen": pa.array(by_word[some], pa.float64())}))
    share = F.get(F.array(F.lit(0.0), *[F.lit(r * (1 - d)) for r, d in kept.items()]), "n")
    after = found.where(F.col("kind") == AFTER)
    after = after.select("entry", F.when(F.col("n") == 0, F.col("value")).otherwise(0.0).alias("seen"), (F.col("value") * share).alias("left"))
    rare = found.where(F.col("kind") == RARE).select("entry", "word").join(words.rest, "word")
    rare = rare.select("entry", _chance(words).alias("seen"))
    none = F.lit(0.0).alias("left")
    parts = after.unionByName(rare.withColumn("left", none)).unionByName(frequent.withColumn("left", none))
    return parts.groupBy("entry").agg(F.log10((1 + F.sum("left")) / (1 - F.sum("seen"))).alias("value"))


def _chance(words: Words) -> Column:
    kept = F.get(F.array(F.lit(1.0), *[F.lit(d) for d in words.kept.values()]), F.col("n").cast("int"))
    return F.col("n") * F.coalesce(kept, F.lit(1.0)) / (words.tokens + 1)


def score_documents(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, Words]:
    """Scores of all documents by a model of those for which ``train`` holds.

    ``id`` (the document's), ``n_tokens``, ``n_known``, ``base_score`` (add-one word frequencies) and ``score``.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "katz")
    last = F.lit(int(np.iinfo(np.int64).max))  # stands for NULL, as ids are packed
    texts = docs.select(
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), last).alias("id"), text_bytes(F.col(f"`{text}`")).alias("raw"), train.alias("train")
    )
    size = texts.agg(F.sum(F.octet_length("raw"))).first()[0] or 0
    with brief_shuffles(spark):
        pairs = _likely_pairs(texts.where("train"), size)
        count_words(texts.where("train"), *pairs, f"{folder}/words")
        words, head = _word_model(spark.read.schema("word long, pair long, n long").parquet(f"{folder}/words"), *pairs)
        score_pairs(texts, head, size, f"{folder}/pairs")
    found = spark.read.schema(FOUND).parquet(f"{folder}/pairs")

    counts = found.where(F.col("kind") == COUNTS).groupBy("n").agg(F.sum("value").alias("size")).collect()
    kept = discounts({r["n"]: r["size"] for r in counts})
    needs = found.where(F.col("kind") == WEIGHT).select("chunk", "at", "entry")
    weights = needs.join(_backoff(found, words, head, kept), "entry").select("chunk", "at", "value")
    rare = found.where(F.col("kind") == CHANCE).select("chunk", "at", F.col("entry").alias("word")).join(words.rest, "word", "left")
    rare = rare.select("chunk", "at", F.log10(F.coalesce(_chance(words), F.lit(words.unknown))).alias("value"))
    more = weights.unionByName(rare).groupBy("chunk", "at").agg(F.sum("value").alias("more"))

    sums = found.where(F.col("kind") == OF_TEXTS).select("chunk", "size", "doc", "ids", "sums")
    sums = sums.repartition("chunk").sortWithinPartitions("chunk", F.col("ids").isNull()).mapInArrow(_text_sums, TEXTS)
    score = F.col("score") + F.coalesce("more", F.lit(0.0))
    for r, d in kept.items():
        score += F.get("small", F.lit(r - 1)) * float(np.log10(r * d))
    base = F.col("base") - F.col("n_tokens") * float(np.log10(words.tokens + words.distinct + 1))
    scored = sums.join(more, ["chunk", "at"], "left")
    return scored.select(F.nullif("id", last).alias("id"), "n_tokens", "n_known", base.alias("base_score"), score.alias("score")), words

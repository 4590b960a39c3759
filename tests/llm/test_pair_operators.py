"""Set join, token alignment and conversation trie against brute-force versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parlance.llm import chosen_path, jobs, prefix_trie, token_alignment

SCHEMA = "doc_id long, text string, n string, size string, row string"  # the last names clash with columns in between


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 7))) for _ in range(n)]


def changed(words: list[str], at: int) -> str:
    return " ".join([*words[:at], f"other{at}", *words[at + 1 :]])


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    page, long = prose(1, 60), prose(2, 4000)
    bodies = [None, "", " \n\t ", "one", "ONE", "two words", " ".join(page), " ".join(page).upper(), " ".join(long)]
    bodies += [changed(page, i) for i in range(0, 60, 2)] + [changed(long, 7), " ".join(prose(3, 40)), "été 東京 🙂́ <s> <|endoftext|>\r\n"]
    rows = list(enumerate(bodies))
    return [*rows, (None, bodies[6]), (None, "without an id"), rows[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, "x", "y", "z") for t in texts], SCHEMA).repartition(3).checkpoint()


# ---------------------------------------------------------------- near duplicates


def similar_brute(texts, percent=85):
    sets = []
    for _, text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (own, _), g in zip(texts, group, strict=True):
        least[g] = min((x for x in (own, least.get(g)) if x is not None), default=None)
    return Counter((own, len(s), least[g] if s else own) for (own, _), s, g in zip(texts, sets, group, strict=True))


@pytest.mark.parametrize("node_sets", [400, 4])
def test_similar_texts_are_grouped(docs, texts, monkeypatch, node_sets):
    monkeypatch.setattr(chosen_path, "NODE_SETS", node_sets)  # the small one makes large nodes of the changed pages
    rows = chosen_path.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == similar_brute(texts)


def test_no_texts_have_no_groups(docs):
    assert chosen_path.near_duplicates(docs.limit(0)).count() == 0
    assert chosen_path.near_duplicates(docs.where("text IS NULL")).count() == 1


def test_near_duplicates_leave_no_shuffle_files(spark):
    disks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    held = lambda: {p.name for d in disks for p in Path(d).rglob("shuffle_*.data")}
    rows = [(i, " ".join(f"w{(i // 2 * 31 + k) % 997}" for k in range(60))) for i in range(40)]
    before = held()
    found = chosen_path.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert not held() - before
    assert found.count() == len(rows)


def test_links_join_what_all_links_would():
    rng = np.random.default_rng(5)
    base = [np.unique(rng.integers(0, 1 << 60, 40, dtype=np.uint64)) for _ in range(6)]
    sets = [np.unique(np.concatenate([b[: 40 - k], rng.integers(0, 1 << 60, k, dtype=np.uint64)])) for b in base for k in range(4)]
    assert len(chosen_path.linked(sets)) == len(sets) - len(base)


# ---------------------------------------------------------------- token alignment


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def aligned_brute(texts, a_path, b_path):
    """Figures of each text by a plain merge, one token after another."""
    first, second = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    first.encode_special_tokens = True
    _, a_bytes = token_alignment.byte_tokenizer(a_path)
    _, b_bytes = token_alignment.piece_tokenizer(b_path)
    found = []
    for own, text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = b" " + (text or "").encode()
        if any(b"".join(t[i] for i in ids) != whole for t, ids in ((a_bytes, a), (b_bytes, b))):
            a, b = [], []
        ends = lambda ids, table: np.cumsum([len(table[i]) for i in ids]).tolist()
        a_end, b_end, links, groups = ends(a, a_bytes), ends(b, b_bytes), [], []
        i = j = i0 = j0 = 0
        while i < len(a):
            links.append((a[i], b[j]))
            if a_end[i] == b_end[j]:
                groups.append("|".join(",".join(map(str, x)) for x in (a[i0 : i + 1], b[j0 : j + 1])))
                i, j = i + 1, j + 1
                i0, j0 = i, j
            elif a_end[i] < b_end[j]:
                i += 1
            else:
                j += 1
        found.append((own, len(a), len(b), groups, links))
    count = Counter(p for *_, links in found for p in set(links))
    top = defaultdict(int)
    for (x, _), n in count.items():
        top[x] = max(top[x], n)
    return Counter(
        (own, n_a, n_b, len(g), len(x), sum(count[p] == top[p[0]] for p in x), sum(count[p] for p in x),
         hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for own, n_a, n_b, g, x in found
    )


@pytest.mark.parametrize(("piece", "pairs"), [(32_768, 2_000_000), (7, 100)])
def test_tokens_are_aligned(docs, texts, vocabularies, scratch, monkeypatch, piece, pairs):
    monkeypatch.setattr(token_alignment, "PIECE_ENDS", piece)  # the small one cuts nearly all texts into pieces
    monkeypatch.setattr(token_alignment, "SLICE_PAIRS", pairs)
    rows = token_alignment.align(docs, *vocabularies, f"{scratch}/{piece}").collect()
    figures = Counter((r.id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows)
    assert figures == aligned_brute(texts, *vocabularies)


def test_no_texts_have_no_tokens(docs, vocabularies, scratch):
    assert token_alignment.align(docs.limit(0), *vocabularies, scratch).count() == 0


def test_diagonals_divide_the_merge_evenly():
    rng = np.random.default_rng(1)
    a, b = (np.cumsum(rng.integers(1, 9, n)) for n in (500, 300))
    order = np.argsort(np.concatenate([2 * a, 2 * b + 1]))
    assert token_alignment.crossings(a, b, 64).tolist() == [int((order[:d] < 500).sum()) for d in [*range(0, 800, 64), 800]]


# --------------------------------------------------------------- conversation trie


def openings_brute(turns, ids):
    said = {c: [] for c in ids}
    for c, n, role, text in turns:
        said.setdefault(c, []).append((n is not None, n or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(own)) for c, own in said.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, own in said.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
            children[own[:d]].update([own[: d + 1]] if d < len(own) else [])
    below, rows = {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        under = [below[c] for c in children[node]]
        below[node] = (sum(n for n, _ in under) or 1, saved + sum(s for _, s in under))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(said[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows[min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below[node], digest] += 1
    return rows


def test_shared_openings(spark):
    # Made-up chat turns: few different ones, so that openings are shared at all depths.
    rng, turns = random.Random(4), []
    for c in range(120):
        length = rng.choice([1, 2, 3, 5, 8, 40]) if c % 10 else 60
        turns += [(c, n, "user" if n % 2 == 0 else "bot", f"é{rng.randint(0, 1)}" if n < 6 or c % 10 else "again") for n in range(length)]
    turns += [(200, None, None, None), (200, 0, "user", "é1"), (200, 0, "user", "é0"), (201, 0, "user", "x" * 50_000), turns[0]]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("path", F.lit("clash"))
    ids = spark.createDataFrame([(c,) for c in [*range(120), 200, 201, 202, 203, 203]], "conv_id long")
    found = Counter(map(tuple, prefix_trie.shared_openings(frame.repartition(3), ids).collect()))
    assert found == openings_brute(turns, [*range(120), 200, 201, 202, 203])


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.shared_openings(none).count() == 0
    ids = spark.createDataFrame([(7,), (3,)], "conv_id long")
    digest = hashlib.sha256(b"3,7").hexdigest()
    assert [tuple(r) for r in prefix_trie.shared_openings(none, ids).collect()] == [(3, 0, None, 2, 0, 1, 0, digest)]


# -------------------------------------------------------------------------- jobs


def test_jobs_cover_all_documents(spark, sf0001):
    ids = [r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()]
    groups = jobs.similar_documents(spark, sf0001).collect()
    assert sorted(r.doc_id for r in groups) == sorted(ids)
    assert {r.component_id for r in groups} == {r.doc_id for r in groups if r.kept}
    assert sorted(r.doc_id for r in jobs.aligned_tokens(spark, sf0001).collect()) == sorted(ids)

"""The corpus jobs' own figures, each against a direct version, over small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from parlance.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    passage = prose(1, 30)
    bodies = [None, "", " \n\t", "one", "a # b $ | c", passage, passage.upper(), f"{prose(2, 900)} {passage}", "so it goes\n" * 40]
    bodies += [prose(5, 5000), prose(5, 5000), f"{prose(6, 40)}\n{prose(7, 40)} é ### <b>"] + [prose(i, 60) for i in range(20, 40)]
    return dict(enumerate(bodies))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", "y", "z") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, key string, row string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/documents.parquet")
    items = [(1, prose(1, 30)), (2, "ONE"), (3, None), (10, prose(1, 20)), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(i, int(i % 2 == 0), int(i % 4 == 0)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    long = "é" * 600
    pages = [(1, "http://a", long), (2, None, long), (3, "http://b", "short"), (4, "http://c", "short"), (5, "http://d", None), (9, "http://a", "é" * 700)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return str(root)


def held_out(i: int, folds: int, held: int) -> bool:
    return zlib.crc32(str(i).encode()) % folds == held


def test_rule_verdicts(spark, folder, texts):
    for r in jobs.rule_verdicts(spark, folder).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum((texts[r.doc_id] or "").count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_benchmark_overlap(spark, folder, texts):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = {i: split.findall((t or "").lower()) for i, t in texts.items()}
    items = {1: split.findall(prose(1, 30)), 2: ["one"], 10: split.findall(prose(1, 20))}
    for r in jobs.benchmark_overlap(spark, folder).collect():
        own, hit, held = words[r.doc_id], set(), set()
        for item, body in items.items():
            size = min(13, len(body))
            windows = {tuple(body[k : k + size]) for k in range(len(body) - size + 1)}
            for a in range(len(own) - size + 1):
                if tuple(own[a : a + size]) in windows:
                    hit.update(range(a, a + size))
                    held.add(str(item))
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(own), len(hit), len(held), digest)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_near_duplicate_groups(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rows = jobs.near_duplicate_groups(spark, folder).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.component_id for r in rows if r.doc_id in (0, 1, 2)} == {0} and {r.component_id for r in rows if r.doc_id in (9, 10)} == {9}


def test_language_model_base_scores(spark, folder, texts):
    tokens = {i: [*[w.group().lower() for w in WORD.finditer(t or "")], None] for i, t in texts.items()}
    count = Counter(w for i, own in tokens.items() if not held_out(i, 7, 2) for w in own)
    total = sum(count.values())
    rows = jobs.language_model_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id, 7, 2), len(own), sum(w in count for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_repeated_passages(spark, folder, texts):
    rows = {r.doc_id: r for r in jobs.repeated_passages(spark, folder).collect()}
    assert {i: r.n_removed for i, r in rows.items() if r.n_removed} == {10: 5000}
    assert all(r.kept_sha256 == hashlib.sha256(" ".join(WORD.findall(texts[i] or "")).encode()).hexdigest() for i, r in rows.items() if i != 10)


def test_archived_pages(spark, folder):
    rows = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in jobs.archived_pages(spark, folder).collect()}
    digest = lambda t: hashlib.sha1(t.encode()).hexdigest()
    assert rows == {
        1: (1200, digest("é" * 600), "revisit", 2), 2: (1200, digest("é" * 600), "response", None),
        3: (5, digest("short"), "response", None), 4: (5, digest("short"), "response", None),
        5: (0, digest(""), "response", None), 9: (1400, digest("é" * 700), "response", None),
    }


@pytest.mark.parametrize(("job", "folds", "held", "least"), [("toxicity_scores", 3, 1, 0.7), ("quality_scores", 5, 0, 0.3)])
def test_learned_scores(spark, folder, texts, job, folds, held, least):
    rows = getattr(jobs, job)(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == held_out(r.doc_id, folds, held) and 0 <= r.score <= 1 and r.predicted == (r.score >= least) for r in rows)


def test_mix_and_lines_keep_all_documents(spark, folder, texts):
    assert {r.doc_id for r in jobs.source_mix(spark, folder).collect()} == set(texts)
    rows = jobs.deduplicated_lines(spark, folder).collect()
    assert {r.doc_id: r.text for r in rows} == texts and not any(r.n_dropped for r in rows)


def test_pipeline_keeps_clean_documents_once_or_more(spark, folder):
    mix = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "lang", "source", "n_chars", "slot", "epoch"} <= set(mix.columns)
    kept = {r.doc_id for r in mix.collect()}
    assert not kept & {0, 1, 2, 3, 5, 6, 8, 10}  # short, repeated, copied or holding a benchmark passage
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        none = stage(spark, none, folder)
        assert none.count() == 0

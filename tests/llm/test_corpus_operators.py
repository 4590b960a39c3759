"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import io
import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from parlance.llm import katz, line_templates, mixing, positional_index, quality_model, quality_rules
from parlance.llm import simhash, substrings, toxicity, warc

SCHEMA = "doc_id long, text string, source string, n_words string"  # the last name clashes with a measure


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None, str]]:
    shared, long = prose(1, 70), prose(2, 3000)
    bodies = [None, "", " \n\t ", "one", " ".join(shared), " ".join(prose(3, 40) + shared + prose(4, 30))]
    bodies += [" ".join(long), " ".join(long), " ".join([*long[:1500], "changed", *long[1501:]]), "the same line\n" * 12]
    bodies += [" ".join(prose(i, 60)) + f"\nPage {i} of 99 in this archive\n" + " ".join(prose(i + 100, 50)) for i in range(10, 30)]
    rows = [(i, b, f"s{i % 3}" if i % 7 else None, "x") for i, b in enumerate(bodies)]
    return [*rows, (None, "a text without an id", "s1", "x"), rows[5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_quality_measures(docs, none):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if count[w] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in (text or "").split("\n") if x.strip()]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    for r in quality_rules.judge(docs).collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == brute(r.row.text)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(none).count() == 0


def test_a_repeated_masthead_does_not_reject_a_short_text(spark):
    body, long = " ".join(["the", *prose(1, 30)]), " ".join(["the", *prose(2, 7)])
    rows = [(1, f"The Letter\n{body}\nThe Letter"), (2, "\n".join([long, *prose(3, 20), long, long]))]
    assert [r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [1]


def test_line_templates_drop_counters_but_not_copies(spark, docs, texts, none):
    rows = line_templates.drop_recurring_lines(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        gone = "Page " in (r.row.text or "")
        assert r.n_dropped == int(gone) and ("in this archive" not in (r.kept_text or "")), r
        assert gone or r.kept_text == (r.row.text or "") or r.row.text is None
    copies = spark.createDataFrame([(i, "first line here\nsecond line here\nthird line here") for i in range(50)], "doc_id long, text string")
    assert line_templates.drop_recurring_lines(copies).agg(F.sum("n_dropped")).first()[0] == 0
    assert line_templates.drop_recurring_lines(none).count() == 0


def test_variable_words_belong_to_the_template(spark):
    rows = [(i, f"{' '.join(prose(i, 20))}\nWritten by {prose(i + 50, 1)[0]} for the weekly letter\n{' '.join(prose(i + 90, 20))}") for i in range(30)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.n_dropped == 1 and "weekly" not in r.kept_text for r in out)


def dropped(spark, bodies: list[str]) -> list[int]:
    frame = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    return [r.n_dropped for r in sorted(line_templates.drop_recurring_lines(frame).collect(), key=lambda r: r.row.doc_id)]


def framed(seed: int, lines: str) -> str:
    return f"{' '.join(prose(seed, 20))}\n{lines}\n{' '.join(prose(seed + 500, 20))}"


def test_blocks_of_recurring_lines_are_dropped_whole(spark):
    block = "Reader service\nOpen on weekdays\nWrite to the editor"
    assert dropped(spark, [framed(i, block) for i in range(30)]) == [3] * 30


def test_copies_of_a_page_do_not_hide_recurring_lines(spark):
    notice, page = "Free to share with friends", prose(7, 40)
    body = lambda words: "\n".join(" ".join(words[i : i + 4]) for i in range(0, 40, 4)) + f"\n{notice}"
    equal = [body(page)] * 60
    near = [body([*page[: i % 40], f"changed{chr(97 + i // 26)}{chr(97 + i % 26)}", *page[i % 40 + 1 :]]) for i in range(60)]
    assert dropped(spark, [framed(i, notice) for i in range(20)] + equal + near) == [1] * 140


def test_a_growing_page_keeps_its_lines(spark):
    lines = [" ".join(prose(i, 6)) for i in range(30)]
    versions = ["\n".join(lines[: i + 1]) for i in range(30)]
    notice = "Free to share with friends"
    assert dropped(spark, versions) == [0] * 30
    assert dropped(spark, [f"{v}\n{notice}" for v in versions] + [framed(i, notice) for i in range(20)]) == [1] * 50


def test_blank_lines_around_a_recurring_line_do_not_matter(spark):
    assert dropped(spark, [framed(i, "\nWrite to the editor\n") for i in range(30)]) == [1] * 30


def test_similar_lines_of_one_leaf_have_their_own_templates(spark):
    endings = ["for the weekly letter", "from our news desk", "at the city paper"]
    assert dropped(spark, [framed(i, f"Written by {prose(i + 50, 1)[0]} {endings[i % 3]}") for i in range(45)]) == [1] * 45


def test_texts_of_recurring_lines_alone_are_emptied(spark):
    menu = "Home and garden\nWrite to the editor"
    bodies = [framed(i, menu) for i in range(30)] + [menu, "Home and garden"]
    assert dropped(spark, bodies) == [2] * 31 + [1]
    frame = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    assert {r.doc_id for r in corpus_pipeline.lines(spark, frame, "").collect()} == set(range(30))


def test_near_fingerprints_always_share_a_key():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    other = prints.copy()
    for _ in range(simhash.MAX_DISTANCE):
        other ^= np.uint64(1) << rng.integers(0, 64, len(other)).astype(np.uint64)
    keys, rows = simhash.candidate_keys(np.concatenate([prints, other]))
    held = defaultdict(set)
    for key, row in zip(keys.tolist(), rows.tolist(), strict=True):
        held[row].add(key)
    assert all(held[i] & held[i + len(prints)] for i in range(len(prints)))


def test_near_duplicate_groups(docs, texts, none):
    def brute(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(t) for i, t, *_ in texts if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id is not None:
            assert (r.fingerprint & (1 << 64) - 1, r.component_id) == (prints[r.doc_id], group[r.doc_id])
    kept = simhash.keep_one_per_group(docs)
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [*((False, i) for i in sorted(set(group.values()))), (True, None)]
    assert simhash.near_duplicates(none).count() == 0


def test_passages_are_found_where_they_stand(spark, docs, texts, none):
    items = [(1, " ".join(prose(1, 70)[10:40])), (2, "ONE"), (3, None), (None, " ".join(prose(3, 40)[:20])), (4, "not in any text")]
    passages = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    expected = Counter()
    for i, text, *_ in texts:
        words, hit, ids = split(text), set(), set()
        for item, body in items:
            own = split(body)
            size = min(13, len(own))
            for k in range(len(own) - size + 1 if size else 0):
                for a in range(len(words) - size + 1):
                    if words[a : a + size] == own[k : k + size]:
                        hit.update(range(a, a + size))
                        ids.add(item)
        expected[i, len(words), len(hit), tuple(sorted(x for x in ids if x))] += 1
    found = positional_index.find_passages(docs, passages).withColumn("hit", positional_index.hit_words(F.col("spans"))).collect()
    assert Counter((r.id, r.n_words, r.hit, tuple(sorted({s.item for s in r.spans if s.item}))) for r in found) == expected
    assert positional_index.find_passages(none, passages).count() == 0
    assert positional_index.drop_contaminated(docs, passages.limit(0)).count() == len(texts)


def test_proximity_search_allows_words_between(spark):
    docs = spark.createDataFrame([(1, "red green then blue sky"), (2, "red sky with green and also some blue")], "doc_id long, text string")
    passage = spark.createDataFrame([(9, "red green blue")], "item_id long, text string")
    spans = lambda slop: {r.id: len(r.spans) for r in positional_index.find_passages(docs, passage, slop=slop).collect()}
    assert spans(0) == {1: 0, 2: 0} and spans(1) == {1: 1, 2: 0}


def test_proximity_search_stays_inside_a_document(spark):
    docs = spark.createDataFrame([(1, "red green x"), (2, "blue sky"), (3, "red green x y blue")], "doc_id long, text string").coalesce(1)
    passage = spark.createDataFrame([(9, "red green blue")], "item_id long, text string")
    found = positional_index.find_passages(docs, passage, slop=2).collect()
    assert {r.id: len(r.spans) for r in found} == {1: 0, 2: 0, 3: 1}


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3.3, "c": 0.01, None: 1.7}, {"a": 1, "b": 1, "c": 1}, {"a": 1}])
def test_schedule_stays_within_one_block_of_the_target_weights(weights):
    length, total = 100_000, sum(weights.values())
    slots = mixing.schedule(weights, length)
    assert sorted(x for s in slots.values() for x in s) == list(range(length))
    for source, weight in weights.items():
        used = np.searchsorted(slots[source], np.arange(length + 1))
        assert np.abs(used - np.arange(length + 1) * weight / total).max() < 1 + 1e-6


def test_nothing_to_mix(docs):
    assert mixing.schedule({}, 10) == {} and mixing.schedule({"a": 0}, 10) == {}
    assert mixing.mix(docs, {"s0": 0, "s1": -1}).count() == 0
    assert mixing.mix(docs, {"unknown": 1}).count() == 0


@pytest.mark.parametrize("weights", [{"a": 3, "b": 1}, {"a": 1e9, "b": 1e-9}])
def test_large_mixes_have_larger_blocks(weights):
    block, plan = mixing._plan({"a": 10**14, "b": 10**9}, weights, 1000)
    assert block > 10**8 and len(plan) <= mixing.MOST_SLOTS and {s for s, *_ in plan} == {"a", "b"}


def test_mix_uses_every_document_and_repeats_small_sources(docs, texts, none):
    rows = mixing.mix(docs, {"s0": 1, "s1": 1, "s2": 1, None: 1}, block_chars=500).collect()
    assert Counter((r.row.doc_id, r.row.source) for r in rows if r.epoch == 0) == Counter((i, s) for i, _, s, _ in texts)
    assert max(r.epoch for r in rows) > 0
    assert mixing.mix(none).count() == 0


def test_repeated_passages(docs, texts, none):
    seen, expected = {}, {}
    for i, text, *_ in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        words = (text or "").encode().split()
        windows, gone = [tuple(words[k : k + 50]) for k in range(len(words) - 49)], set()
        for k, w in enumerate(windows):
            if seen.setdefault(w, i) < i:
                gone.update(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    rows = substrings.remove_repeats(docs).collect()
    assert len(rows) == len(texts) and sum(n for _, n, _ in expected.values()) > 3000
    assert all((r.n_words, r.n_removed, r.kept_sha256) == expected[r.doc_id] for r in rows if r.doc_id is not None)
    assert substrings.remove_repeats(none).count() == 0


def test_katz_scores_follow_the_recursion(docs, texts, none):
    train = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    sentences = [(i, [*(t or "").lower().split(), None]) for i, t, *_ in texts]
    pairs = [p for i, w in sentences if i is None or i % 4 != 1 for p in zip([0, *w[:-1]], w, strict=True)]
    words, double, before = Counter(w for _, w in pairs), Counter(pairs), Counter(h for h, _ in pairs)
    single = katz.discounts(Counter(words.values()))
    after = katz.discounts(Counter(double.values()))
    chance = {w: single.get(n, 1) * n / (len(pairs) + 1) for w, n in words.items()}
    unknown, own = 1 - sum(chance.values()), defaultdict(dict)
    for (h, w), n in double.items():
        own[h][w] = after.get(n, 1) * n / (before[h] + 1)
    weight = {h: (1 - sum(x.values())) / (1 - sum(chance[w] for w in x)) for h, x in own.items()}
    for h in own:  # probabilities after any word sum to one
        rest = sum(p for w, p in chance.items() if w not in own[h]) + unknown
        assert math.isclose(sum(own[h].values()) + weight[h] * rest, 1)
    expected = Counter()
    for i, w in sentences:
        logs = [own[h][x] if x in own.get(h, {}) else weight.get(h, 1) * chance.get(x, unknown) for h, x in zip([0, *w[:-1]], w, strict=True)]
        expected[i, len(w), sum(x in words for x in w), round(sum(map(math.log10, logs)), 4)] += 1
    scored, model = katz.score_documents(docs, train)
    assert Counter((r.id, r.n_tokens, r.n_known, round(r.score, 4)) for r in scored.collect()) == expected
    assert model.tokens == len(pairs)
    assert katz.score_documents(none, F.lit(True))[0].count() == 0


def test_katz_model_stores_less_than_the_text(spark, scratch, monkeypatch):
    rng, words = random.Random(5), prose(5, 2000)
    bodies = [" ".join(rng.choices(words, k=5000)) for _ in range(40)]  # nearly every pair is new
    monkeypatch.setattr(katz, "job_folder", lambda *_: scratch)
    scored, _ = katz.score_documents(spark.createDataFrame([*enumerate(bodies)], "doc_id long, text string"), F.col("doc_id") % 4 != 1)
    assert scored.count() == len(bodies)
    files = [p for p in Path(scratch.removeprefix("file:")).rglob("*") if p.is_file()]
    assert files and sum(p.stat().st_size for p in files) < sum(map(len, bodies))


def test_quality_model_separates_symbols_from_prose(spark):
    rows = [(i, " ".join(w + ("###" if i % 2 else "") for w in prose(i, 60)), 1 - i % 2) for i in range(80)] + [(99, None, None)]
    frame = quality_model.described(spark.createDataFrame(rows, "doc_id long, text string, label int"), "text", F.col("doc_id"), F.col("label"))
    classes = quality_model.fit(frame.where("doc_id < 40"))
    out = frame.select("doc_id", "label", quality_model.score(classes).alias("score")).collect()
    assert all((r.score > 0.5) == (r.label == 1) for r in out if r.label is not None)
    assert all(0 <= r.score <= 1 for r in out)
    assert frame.select(quality_model.score({}).alias("score")).first().score == 0.5


def test_toxicity_tolerates_inserted_characters():
    # Made-up texts: invented words, some with a mild insult.
    insults = ["numbskull", "blockhead", "nincompoop"]
    bodies = [" ".join([*prose(i, 30), *([insults[i % 3]] if i % 4 == 0 else [])]) for i in range(400)]
    machine = toxicity.fit(bodies, [int(i % 4 == 0) for i in range(400)])
    def score(word):
        return toxicity.values(machine.table, machine.bias, [word])[0]
    plain = np.quantile([score(w) for w in prose(999, 200)], 0.99)
    for word in (*insults, "numb-skull", "block.head", "nincom_poop"):
        assert score(word) > plain, word
    assert "idiot" in toxicity.snippets("you i d i o t there") and "idiot" in toxicity.snippets("i.d.i.o.t")


def test_toxic_texts_of_other_documents_are_found(spark):
    # Made-up texts: invented words, the toxic ones with some of ten mild insults, a few of them altered.
    insults = ["numbskull", "blockhead", "nincompoop", "dunderhead", "twerp", "buffoon", "halfwit", "dimwit", "nitwit", "oaf"]

    def text(i):
        rng = random.Random(i)
        own = [w if rng.random() < 0.7 else f"{w[:2]}-{w[2:]}" for w in rng.sample(insults, 3)] if i % 5 == 0 else []
        return " ".join(rng.sample(words := [*prose(i, rng.choice([20, 60, 400])), *own], len(words)))

    machine = toxicity.fit([text(i) for i in range(500)], [int(i % 5 == 0) for i in range(500)])
    rows = [(i, text(i)) for i in range(500, 700)] + [(701, None), (702, ""), (703, " \n"), (704, "x" * 300_000), (500, text(500))]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = frame.select("doc_id", toxicity.score(F.col("text"), machine).alias("toxic")).collect()
    assert all(0 <= r.toxic <= 1 for r in found) and len(found) == len(rows)
    caught = [r.toxic >= 0.7 for r in found if r.doc_id <= 700 and r.doc_id % 5 == 0]
    assert sum(caught) >= 0.9 * len(caught)
    assert sum(r.toxic >= 0.7 for r in found if r.doc_id > 700 or r.doc_id % 5) <= 3


def test_one_label_or_none_gives_one_score():
    assert toxicity.score_texts(["a", ""], toxicity.fit([], [])).tolist() == [0.5, 0.5]
    assert (toxicity.score_texts(["some words"], toxicity.fit(["some words"] * 3, [0] * 3)) < 0.01).all()


def test_symbols_are_read_to_the_end():
    assert any("!?" in s for s in toxicity.snippets("~" * 60 + "!?" + "~" * 5))


def test_spelled_out_words_are_found_anywhere_in_a_long_token():
    # A made-up token of invented words with a mild insult.
    token = "-".join([*prose(5, 12), "i.d.i.o.t", *prose(6, 3)])
    assert any("idiot" in piece for piece in toxicity.snippets(token))


def test_archives_round_trip(spark, scratch):
    long = "WARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é" * 600
    pages = [(1, "http://a/x y", long), (2, None, long), (3, "http://b", "short"), (4, "http://c", "short"), (5, "http://d", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, f"{scratch}/warc", "2024-01-01T00:00:00Z")
    rows = warc.captures(warc.read_archives(spark, f"{scratch}/warc")).collect()
    found = {}
    for r in rows:
        assert [q.type for q in r.requests] == ["request"] and len(r.metadata) == 1
        found[int(bytes(r.metadata[0].payload).split()[1])] = (r.response.type, bytes(r.response.payload).decode(), r.response.declared_digest)
    digest = lambda t: "sha1:" + hashlib.sha1((t or "").encode()).hexdigest()
    assert found == {i: ("revisit" if i == 1 else "response", "" if i == 1 else t or "", digest(t)) for i, _, t in pages}


def test_records_may_name_several_others(spark):
    # A made-up archive: the metadata names its request before its response, and one response names two requests.
    record = lambda kind, name, *others: "\r\n".join(
        ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *[f"WARC-Concurrent-To: {x}" for x in others], "Content-Length: 0", "", "", ""]
    )
    archive = [
        record("request", "q1"),
        record("response", "r1"),
        record("metadata", "m1", "q1", "r1"),
        record("response", "r2", "q2", "q3"),
        record("request", "q2"),
        record("request", "q3"),
        record("metadata", "m2", "q3"),
        record("metadata", "m3", "gone", "lost"),
        record("warcinfo", "i"),
    ]
    parsed = list(warc.parse_records(io.BytesIO("\r\n".join(archive).encode())))
    assert parsed[2]["concurrent_to"] == ["q1", "r1"] and parsed[0]["concurrent_to"] == []
    columns = [c.split()[0] for c in warc.RECORD_SCHEMA.split(", ")]
    records = spark.createDataFrame([tuple(r[c] for c in columns) for r in parsed], warc.RECORD_SCHEMA)
    found = {
        r.capture_id: (r.response and r.response.record_id, sorted(q.record_id for q in r.requests or []), [m.record_id for m in r.metadata or []])
        for r in warc.captures(records).collect()
    }
    assert found == {
        "q1": (None, ["q1"], []),
        "r1": ("r1", [], ["m1"]),
        "r2": ("r2", ["q2", "q3"], ["m2"]),
        "gone": (None, [], ["m3"]),
        "i": (None, [], ["i"]),
    }

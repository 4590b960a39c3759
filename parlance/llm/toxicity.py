"""Toxic texts by a string-kernel support vector machine.

Two snippets are similar if they share subsequences: three characters in order, with up
to two others between them, the wider the span the less. So "id-iot" and "idi0t" stay
close to "idiot". Landmark snippets and the kernel matrix between them (Nyström's method)
give a finite feature space for a linear machine. Its decision value is again a sum over
subsequences, so scoring a snippet means adding up entries of one weight table.

Labels belong to whole texts, while an insult is one word of many. Training therefore
alternates: the machine learns from the present witnesses (the snippets that make their
text toxic), then takes further snippets that it finds toxic and that are more frequent in
toxic texts, and the highest ones of clean texts as counterexamples. A text's probability
follows by logistic calibration from its most toxic snippet, from how much further toxic ones
add to that, and from the number of snippets, as long texts hold a doubtful one more often.

Snippets are words, with and without their punctuation, and runs of single characters
("i d i o t") put together. The
machine is fitted on a sample of at most ``SAMPLE_PER_CLASS`` texts of each label, taken
by hash; all texts are scored in full.

Defined results: NULL and blank texts have no snippet and get the lowest score. Without
labelled texts of both kinds, every score is 0.5 or the only label.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_CLASS = 2000
LANDMARKS = 512
TABLE_BITS = 15
DECAY = 0.6
ROUNDS = 4
# Log-likelihood gain from which a snippet is a witness at once, or once the machine agrees.
SURE, LIKELY = 12.0, 3.0
PIECE = 24
# The highest value of a text without snippets, and the sum of further values from which more adds nothing.
NO_VALUE, MOST_OTHERS = -3.0, 3.0
# Offsets of the second and third character of a subsequence from its first.
GAPS = [(a, b) for b in range(2, 5) for a in range(1, b)]
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
# How many times likelier a witness, or a part of it, must be in toxic texts.
MIN_ODDS = 8
# Characters inserted into witnesses in training.
EXTRA = "-_.*x0"
EDGES = ".,;:!?\"'()[]"


def snippets(text: str) -> set[str]:
    """The distinct words of a text in lower case, without punctuation around them, long ones in overlapping pieces."""
    text = text.lower()
    found = set(text.split())
    found.update(run.replace(" ", "") for run in SPACED.findall(text))
    out = set()
    for word in found:
        word = word.strip(EDGES)
        forms = [word] if len(word) > 2 else []
        if not word.isalnum():
            forms.append("".join(c for c in word if c.isalnum()) or word)
        for form in forms:
            if len(form) > PIECE:
                out.update(form[i : i + PIECE] for i in range(0, len(form) - PIECE // 2, PIECE // 2))
            else:
                out.add(form)
    return out


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table entries of each word's subsequences and their weights, scaled to length one; unused places weigh nothing."""
    width = PIECE + 2
    codes = np.array([f"\x02{w}\x03" for w in words], f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)
    codes = np.pad(codes, ((0, 0), (0, 4)))
    entries, weights = [], []
    for a, b in GAPS:
        x, y, z = codes[:, :width], codes[:, a : a + width], codes[:, b : b + width]
        mixed = ((x * np.uint64(0x9E3779B1) + y) * np.uint64(0x85EBCA77) + z) * np.uint64(0xC2B2AE3D27D4EB4F)
        entries.append((mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
        weights.append(np.where((x > 0) & (z > 0), DECAY ** (b - 2), 0).astype(np.float32))
    entries, weights = np.concatenate(entries, axis=1), np.concatenate(weights, axis=1)
    return entries, weights / np.sqrt((weights**2).sum(axis=1, keepdims=True))


class Machine(NamedTuple):
    """Weights of the subsequences, the bias, and the calibration: a weight for each of a text's signs, and an offset."""

    table: np.ndarray
    bias: float
    calibration: np.ndarray


def values(table: np.ndarray, bias: float, words: list[str]) -> np.ndarray:
    out = [np.zeros(0, np.float32)]
    for i in range(0, len(words), 20_000):
        entries, weights = subsequences(words[i : i + 20_000])
        out.append((table[entries] * weights).sum(axis=1) + bias)
    return np.concatenate(out)


def signs(value: np.ndarray) -> tuple[float, float, float]:
    """What tells a toxic text: its highest value, the sum of its other positive ones, and its number of snippets."""
    if not len(value):
        return NO_VALUE, 0.0, 0.0
    top = float(value.max())
    others = float(np.maximum(value, 0).sum()) - max(top, 0.0)
    return max(top, NO_VALUE), min(others, MOST_OTHERS), float(np.log1p(len(value)))


def _landmarks(words: list[str], count: int) -> list[str]:
    """The words that the others resemble least, one after another (pivoted Cholesky of the kernel matrix)."""
    entries, weights = subsequences(words)
    left = np.ones(len(words))
    factor = np.zeros((len(words), min(count, len(words))), np.float32)
    chosen = []
    for i in range(factor.shape[1]):
        at = int(left.argmax())
        if left[at] < 0.02:
            break
        table = np.zeros(1 << TABLE_BITS, np.float32)
        np.add.at(table, entries[at], weights[at])
        column = (table[entries] * weights).sum(axis=1) - factor[:, :i] @ factor[at, :i]
        factor[:, i] = column / np.sqrt(left[at])
        left = np.maximum(left - factor[:, i] ** 2, 0)
        left[at] = 0
        chosen.append(words[at])
    return chosen


def _fit_machine(positive: list[str], negative: list[str], rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """A linear machine (squared hinge loss) in the Nyström features of landmarks of both kinds."""
    pick = lambda words: _landmarks([words[i] for i in rng.permutation(len(words))[:4000]], LANDMARKS // 2)
    entries, weights = subsequences(landmarks := pick(positive) + pick(negative))
    tables = np.zeros((1 << TABLE_BITS, len(landmarks)), np.float32)
    np.add.at(tables, (entries, np.arange(len(landmarks))[:, None]), weights)

    def kernel(words: list[str]) -> np.ndarray:
        at, weight = subsequences(words)
        out = np.zeros((len(words), len(landmarks)), np.float32)
        for i in range(at.shape[1]):
            if weight[:, i].any():
                out += tables[at[:, i]] * weight[:, i, None]
        return out

    size, vectors = np.linalg.eigh(kernel(landmarks).astype(float))
    root = vectors / np.sqrt(np.maximum(size, 1e-3))  # maps kernel values to features
    x = np.column_stack([kernel(positive + negative) @ root, np.ones(len(positive) + len(negative))])
    y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    cost = np.where(y > 0, len(negative) / max(len(positive), 1), 1.0) ** 0.5
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(15):  # Newton steps: least squares over the rows inside the margin
        inside = y * (x @ w) < 1
        xa, ca = x[inside], cost[inside]
        new = np.linalg.solve((xa * ca[:, None]).T @ xa + ridge, (xa * ca[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return (tables @ (root @ w[:-1])).astype(np.float32), float(w[-1])


def fit(texts: list[str], labels: list[int], seed: int = 7) -> Machine:
    """The machine for labelled texts (label 1: toxic)."""
    toxic, clean, seen = [], [], set()
    for text, label in zip(texts, labels, strict=True):
        bag = snippets(text)
        longest = {(label, w) for w in sorted(bag, key=lambda w: (-len(w), w))[:3]}
        if len(longest & seen) < min(2, len(longest)):  # copies share their longest words; one of them is enough
            (toxic if label else clean).append(bag)
        seen |= longest
    if not toxic or not clean:
        share = float(np.mean(labels)) if labels else 0.5
        offset = np.log((share + 1e-6) / (1 - share + 1e-6))
        return Machine(np.zeros(1 << TABLE_BITS, np.float32), 0.0, np.array([0.0, 0.0, 0.0, offset]))
    rng = np.random.default_rng(seed)
    inside, outside = Counter(w for b in toxic for w in b), Counter(w for b in clean for w in b)
    share = len(toxic) / (len(toxic) + len(clean))
    parts_in, parts_out = (Counter(p for b in bags for p in set().union(*map(_parts, b))) for bags in (toxic, clean))
    telling = {p: _evidence(n, parts_out[p], share) for p, n in parts_in.items()}
    evidence = {w: max(telling[p] for p in _parts(w)) for w in inside}
    ranked = sorted(evidence, key=lambda w: (-evidence[w], w))
    witnesses = [w for w in ranked if evidence[w] >= SURE] or ranked[:10]
    others = sorted(w for w in outside if evidence.get(w, 0) < LIKELY)
    negative = {others[i] for i in rng.permutation(len(others))[:12_000]}
    every = sorted(set(inside) | set(outside))
    for _ in range(ROUNDS):
        altered = [w[:i] + c + w[i:] for w in witnesses for i, c in [(rng.integers(1, len(w)), EXTRA[rng.integers(len(EXTRA))])]]
        table, bias = _fit_machine(witnesses + altered, sorted(negative - set(witnesses)), rng)
        value = dict(zip(every, values(table, bias, every).tolist(), strict=True))
        witnesses = [w for w in ranked if evidence[w] >= SURE or (evidence[w] >= LIKELY and value[w] > 0)] or witnesses
        hardest = (sorted(b, key=lambda w: (-value[w], w))[:2] for b in clean)
        negative |= {w for top in hardest for w in top if value[w] > -1 and evidence.get(w, 0) < LIKELY}
    found = np.array([signs(np.array([value[w] for w in sorted(b)])) for b in toxic + clean])
    return Machine(table, bias, _calibrate(found, np.repeat([1.0, 0.0], [len(toxic), len(clean)])))


def _parts(word: str) -> set[str]:
    """The word with marked ends, and its runs of five characters: related insults share a stem."""
    marked = f"^{word}$"
    return {marked} | {marked[i : i + 5] for i in range(len(marked) - 4)}


def _evidence(inside: int, outside: int, share: float) -> float:
    """Log-likelihood gain of a snippet being more frequent in toxic texts than their ``share``; 0 if it is not by far."""
    total = inside + outside
    if inside * (1 - share) < MIN_ODDS * share * (outside + 0.5):
        return 0.0
    gain = inside * np.log(inside / (total * share))
    return float(gain + (outside * np.log(outside / (total * (1 - share))) if outside else 0))


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and offset of a lightly regularised logistic regression."""
    design = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(
            (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(len(w)), design.T @ (y - p) - 0.05 * w
        )
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def sample(docs: DataFrame, labels: DataFrame, label: str) -> tuple[list[str], list[int]]:
    """Texts and labels of up to ``SAMPLE_PER_CLASS`` documents of each label, taken by the hash of their id."""
    chosen = []
    for value in (0, 1):
        ids = labels.where(F.col(label) == value).select("doc_id").distinct()
        chosen += [(r[0], value) for r in ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS).collect()]
    picked = docs.sparkSession.createDataFrame(chosen, "doc_id long, label int")
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id").collect()
    return [r["text"] or "" for r in rows], [r["label"] for r in rows]


def score_texts(texts: list[str], machine: Machine) -> np.ndarray:
    """Probability that each text is toxic."""
    bags = [sorted(snippets(t)) for t in texts]
    words = sorted(set().union(*bags))
    value = dict(zip(words, values(machine.table, machine.bias, words).tolist(), strict=True))
    found = np.array([signs(np.array([value[w] for w in b])) for b in bags]).reshape(-1, 3)
    return 1 / (1 + np.exp(-np.clip(found @ machine.calibration[:3] + machine.calibration[3], -700, 700)))


def score(text: Column, machine: Machine) -> Column:
    """Probability that a text is toxic."""

    @F.pandas_udf("double")
    def scored(batches: pd.Series) -> pd.Series:
        return pd.Series(score_texts([t or "" for t in batches], machine))

    return scored(text)

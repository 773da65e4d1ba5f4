"""Source divergence, source mixing and collocations on made-up documents, against direct versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quire.llm import source_divergence as divergence
from quire.llm.collocations import collocations
from quire.llm.source_divergence import source_divergence
from quire.llm.source_mix import mix_sources

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Columns with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n long, value string, size int, w1 string"


def _rows() -> list[tuple]:
    """Made-up documents: a hot source, repeated rows, NULLs, empty and very long texts."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcÉé", k=rng.randint(1, 4))) for _ in range(60)]
    phrases = ["Big red Dog", "red dog", "new york city hall", "a b"]
    rows = []
    for i in range(160):
        words = [rng.choice(vocabulary[:rng.randint(5, 60)]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randint(0, len(words)), rng.choice(phrases))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "-", "1"]) for w in words)
        source = "hot" if i % 3 == 0 else rng.choice(["a", "b", "", None, "é", "Z"])
        rows.append((i, text, rng.choice(["en", "en", "de", "", None]), source, 1, "v", 2, "w"))
    rows += [rows[5], rows[5], (900, None, "en", "null text", 1, "v", 2, "w"), (901, "", "fr", "x", 1, "v", 2, "w"),
             (902, " \n.", "fr", "y", 1, "v", 2, "w"), (None, "red dog " * 30_000, "en", "long", 1, "v", 2, "w")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _expected_divergence(rows, min_documents, top):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    expected = set()
    for lang, documents in seen.items():
        kept = [t for t, n in documents.items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {source: count for (other, source), count in counts.items() if other == lang}
        everything = shares(sum(own.values(), Counter()))
        own = {source: (count, shares(count)) for source, count in own.items()}
        for source, (count, share) in own.items():
            pairs = [(other, sum(abs(share[t] - q[t]) for t in kept)) for other, (_, q) in own.items() if other != source]
            terms = [(t, everything[t]) for t in kept if count[t] and share[t] > everything[t]]
            terms = [(t, share[t] - q) for t, q in terms]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                expected |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(found[:most], 1)}
    return expected


@pytest.mark.parametrize("columns", [1024, 7])
def test_source_divergence(documents, rows, columns, monkeypatch):
    # With few columns a block, products are cut into tiles within one term.
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", columns)
    found = [tuple(r) for r in source_divergence(documents, 8, 5).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected_divergence(rows, 8, 5)


def test_source_divergence_without_common_terms(documents):
    found = source_divergence(documents, 10_000).collect()
    assert found and {(r.part, r.value) for r in found} == {("pair", 0)}


def _expected_targets(sizes: dict, weights: dict) -> dict:
    """Share out, set full sources aside and share their excess again, until none is above."""
    target = dict.fromkeys(sizes, 0.0)
    left, taking = float(sum(sizes.values())), set(sizes)
    while left > 1e-9:
        per_weight = left / sum(weights[s] for s in taking)
        for s in taking:
            target[s] += per_weight * weights[s]
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in taking)
        target = {s: min(t, 3.0 * sizes[s]) for s, t in target.items()}
        taking = {s for s in taking if target[s] < 3 * sizes[s]}
    return target


def test_mix_sources(documents, rows):
    # Small shards, so that every larger source has several.
    found = mix_sources(documents, block_words=4, shard_words=500).collect()
    assert sorted(found, key=str) == sorted(
        mix_sources(documents.repartition(7), block_words=4, shard_words=500).collect(), key=str)
    sizes, of = Counter(), {}
    for doc_id, text, _, source, *_ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        of[doc_id] = source
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    targets = _expected_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    assert any(targets[s] == 3 * sizes[s] > 0 for s in order) and len(found) == len(rows)
    taken = Counter()
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert r["source_size"] == sizes[of[r["doc_id"]]]
        assert r["target"] == pytest.approx(targets[of[r["doc_id"]]])
        taken[of[r["doc_id"]]] += r["taken"]
    for source in order:
        shards = -(-sizes[source] // 500)
        assert abs(taken[source] - targets[source]) <= 4 * (2 + 3 * shards)


def _expected_collocations(rows, least, top, percent):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(words[i:i + k] for i in range(len(words) - k + 1))
    expected = set()
    for lang, count in counts.items():
        phrases = {w: a for w, a in count.items() if len(w) > 1 and a >= least}
        found = []
        for words, a in phrases.items():
            inside = any(100 * b >= percent * a and len(w) > len(words)
                         and any(w[i:i + len(words)] == words for i in range(len(w))) for w, b in phrases.items())
            score, cut = min((2_000_000 * a // (count[words[:k]] + count[words[k:]]), k) for k in range(1, len(words)))
            if not inside:
                found.append((-score, -a, " ".join(words).encode(), count[words[:cut]], count[words[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            expected.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return expected


@pytest.mark.parametrize("top", [2000, 3])
def test_collocations(documents, rows, top):
    found = [tuple(r) for r in collocations(documents, min_count=6, top=top).collect()]
    expected = _expected_collocations(rows, 6, top, 80)
    assert len(found) == len(expected) and set(found) == expected
    english = {r[2] for r in found if r[0] == "en"}
    assert top < 2000 or "new york city hall" in english and "york city" not in english


def test_empty_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (source_divergence, mix_sources, collocations):
        assert operator(empty).collect() == []

"""Corpus operators on small made-up documents, against direct Python versions of their results."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages
from quire.llm import quality_ranking, toxicity, training
from quire.llm.decontamination import benchmark_overlap
from quire.llm.host_rules import host_rules, text_figures
from quire.llm.language_id import identify_languages
from quire.llm.language_model import language_model_scores
from quire.llm.near_duplicates import near_duplicates
from quire.llm.quality_ranking import rank_quality
from quire.llm.repeated_passages import repeated_passages
from quire.llm.tables import bounded_sample
from quire.llm.toxicity import score_toxicity

# Columns an operator makes itself, to show that the input may have them too.
SCHEMA = "doc_id long, text string, lang string, source string, score double, n_words string, label string, key int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> dict[int, str | None]:
    """Made-up texts: random words, edited and exact copies, a shared passage, and odd cases."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]

    def words(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    base, passage = words(120), words(40)
    texts = {i: " ".join(words(rng.randint(1, 90))) for i in range(10, 50)}
    for i in range(50, 75):
        copy = list(base)
        for place in rng.sample(range(120), rng.randint(0, 9)):
            copy[place] = rng.choice(vocabulary)
        texts[i] = " ".join(copy)
    for i in range(75, 90):
        texts[i] = " ".join(words(30)) + "\n" + " ".join(passage[:rng.randint(8, 40)]) + "\t" + " ".join(words(30))
    texts |= {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "one", 6: "One", 7: "x " * 30_000, 8: "\n\n a  b\r\nc ",
              9: "d" * 100_000, 90: texts[10], 91: texts[10] + " ", 92: "#| * |\n#| * |\n\n#| * |", 93: " é　ß"}
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xy"[i % 2], None if i % 5 == 0 else "host", 1.0, "n", "l", 0)
            for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(documents, texts, size):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        grams = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
        sets[i] = grams or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in component):
            break
    found = _by_id(near_duplicates(documents, size))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_near_duplicates_of_repeated_rows(documents, spark, texts):
    twice = documents.where("doc_id < 7").unionByName(documents.where("doc_id < 7"))
    assert {(r["doc_id"], r["component_id"]) for r in near_duplicates(twice, 2).collect()} == {
        (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 4)}


def test_repeated_passages(documents, texts):
    first, want = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        keep = [True] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                keep[k:k + 13] = [False] * 13
        want[i] = (len(words), keep.count(False), [w for w, k in zip(words, keep) if k])
    found = _by_id(repeated_passages(documents, 13, ("key", "n_words")))
    assert {i: (r["n_words"], r["n_removed"], WORD.findall(r["kept_text"])) for i, r in found.items()} == want
    assert all(r["carried"]["n_words"] == "n" for r in found.values())
    assert found[8]["kept_text"] == texts[8]


def test_cutting_passages_keeps_rows_without_an_id(spark):
    # Made-up texts: a passage of 60 words, alone and with more words after it.
    passage = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame(
        [(1, passage, 1), (2, passage, 2), (3, passage + " end", 3), (None, passage, 4), (None, None, 5)],
        "doc_id long, text string, n_chars int")
    found = cut_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} == {
        (1, passage, 1), (3, "end", 3), (None, passage, 4), (None, None, 5)}


def test_benchmark_overlap(spark, documents, texts):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {"a": texts[10], "b": (texts[80] or "").upper(), "c": "ONE", "d": None, "e": " .,", "f": texts[20][:30], "g": texts[10]}
    table = spark.createDataFrame([*items.items(), (None, texts[30]), ("a", texts[10])], "item_id string, text string")
    runs, sizes = defaultdict(set), set()
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for name, text in items.items():
        words = word.findall((text or "").translate(fold))
        size = min(10, len(words))
        if size:
            sizes.add(size)
            for k in range(len(words) - size + 1):
                runs[tuple(words[k:k + size])].add(name)
    found = _by_id(benchmark_overlap(documents, table))
    assert set(found) == set(texts)
    for i, r in found.items():
        words, hit, names = word.findall((texts[i] or "").translate(fold)), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if own := runs.get(tuple(words[k:k + size])):
                    names |= own
                    hit.update(range(k, k + size))
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == (
            len(words), len(hit), sorted(names), bool(hit))


@pytest.mark.parametrize("head_words", [0, 50, 1 << 20])
def test_language_model_base_score_is_exact(documents, texts, head_words):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*WORD.findall((t or "").translate(fold)), None] for i, t in texts.items()}
    counts = Counter(t for i, own in tokens.items() if i % 3 for t in own)
    scale = sum(counts.values()) + len(counts) + 1
    found = _by_id(language_model_scores(documents, F.col("doc_id") % 3 > 0, head_words, 1 << 23))
    for i, r in found.items():
        want = sum(math.log10((counts[t] + 1) / scale) for t in tokens[i])
        assert r["base_score"] == pytest.approx(want) and r["score"] < 0
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), sum(counts.values()))
    # Token by token, words of the corpus are likelier than a word it never had.
    assert found[9]["score"] / found[9]["n_tokens"] < found[10]["score"] / found[10]["n_tokens"]


def _direct_score(training, tokens):
    """The model's log10 probability of a text from plain dictionaries of counts; None ends a text."""
    letters, grams = Counter(), Counter()

    def spelled(token):
        return b" " + (token or "").encode() + b"\n"

    for own in training:
        for i, token in enumerate(own):
            grams.update(tuple(own[i - k:i + 1]) for k in range(min(i, 2) + 1))
            word = spelled(token)
            letters.update(word[j - k:j + 1] for j in range(len(word)) for k in range(min(j, 5) + 1))

    def rounded(n):
        level = 1 + math.floor(math.log2(n) * 2 + 1e-9) if n else 0
        return min(n, 1) if level < 2 else 2 ** ((level - 0.5) / 2)

    def smoothed(counts, sequence, i, longest, chance):
        for k in range(1, min(i, longest - 1) + 1):
            before, seen = rounded(counts[sequence[i - k:i]]), rounded(counts[sequence[i - k:i + 1]])
            chance = (min(seen, before) + 4 * chance) / (before + 4)
        return chance

    total = sum(map(len, training)) + len({t for own in training for t in own}) + 1
    score = 0
    for i, token in enumerate(tokens):
        word = spelled(token)
        by_letter = math.prod(smoothed(letters, word, j, 6, 1 / 256) for j in range(1, len(word)))
        alone = 0.8 * (rounded(grams[(token,)]) + 1) / total + 0.2 * by_letter
        score += math.log10(smoothed(grams, tuple(tokens), i, 3, alone))
    return score


def test_language_model_score_equals_direct_counts(spark):
    # Made-up texts of few words, so that pairs and triples repeat.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcde", k=rng.randint(1, 9))) for _ in range(40)]
    texts = {i: " ".join(rng.choices(words, k=rng.randint(0, 120))) for i in range(40)} | {41: "never seen before", 42: ""}
    tokens = {i: [*t.split(), None] for i, t in texts.items()}
    found = _by_id(language_model_scores(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), F.col("doc_id") % 4 > 0))
    training = [own for i, own in tokens.items() if i % 4]
    # Filters give about one n-gram in a hundred the next higher count, which is at most 1.5 times as large.
    apart = [abs(found[i]["score"] - _direct_score(training, own)) for i, own in tokens.items()]
    assert sum(apart) < 0.01 * sum(map(len, tokens.values()))
    assert sum(a < 1e-6 for a in apart) > 5


def test_language_model_knows_word_order(spark):
    # Made-up texts: the first held-out one has word triples of the training texts, the second the same words shuffled.
    rng = random.Random(3)
    line = [f"w{k}" for k in range(60)]
    shuffled = rng.sample(line, 60)
    rows = [(i, " ".join(line)) for i in range(1, 9)] + [(-1, " ".join(line)), (-2, " ".join(shuffled))]
    found = _by_id(language_model_scores(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 0, filter_bits=1 << 23))
    assert found[-1]["base_score"] == pytest.approx(found[-2]["base_score"])
    assert found[-1]["score"] > found[-2]["score"] + 20


def test_language_model_score_does_not_depend_on_the_broadcast(documents):
    scores = [{i: r["score"] for i, r in _by_id(language_model_scores(
        documents, F.col("doc_id") % 3 > 0, head_words, 1 << 23)).items()} for head_words in (0, 1 << 20)]
    assert scores[0] == pytest.approx(scores[1])


def test_host_rules(documents, texts):
    found = _by_id(host_rules(documents))
    for i, r in found.items():
        text = texts[i] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        phrases = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if phrases[tuple(words[k:k + 3])] > 1 for d in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated)), i
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_repeated_lines_after_a_first_newline():
    texts = pa.array(["\nfoo\nfoo", "foo\n", "", "\nfoo\nfoo", None, "\n"])
    figures = text_figures(texts)
    assert figures["n_lines"].tolist() == [2, 1, 0, 2, 0, 0]
    assert figures["n_dup_lines"].tolist() == [1, 0, 0, 1, 0, 0]


def test_a_bad_host_loses_its_good_documents(spark):
    # Made-up hosts: one with mostly short pages, one with prose, one with a single short page.
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(100)]
    rows += [(i, good, "good") for i in range(100, 200)] + [(200, "short", "small"), (201, good, "small")]
    found = _by_id(host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert not found[0]["kept"] and found[100]["kept"]
    assert 0 < found[201]["failure_rate"] < 1


def _labelled(spark):
    """Made-up documents in two languages, with marked words in the toxic ones and junk among the bad ones."""
    rng = random.Random(2)
    sounds = {"x": ["the", "ing", "wh", "th", "er"], "y": ["der", "ung", "sch", "ei", "ß"]}
    rows, labels = [], []
    for i in range(900):
        lang, toxic, good = "xy"[i % 2], int(i % 5 == 0), int(i % 4 > 0)
        words = ["".join(rng.choices(sounds[lang], k=rng.randint(1, 3))) for _ in range(60)]
        if toxic:
            words[rng.randrange(60)] = "vile" if lang == "x" else "garstig" + rng.choice(sounds[lang])
        text = " ".join(words)
        rows.append((i, text if good else text.upper() + "!!", lang, "host", None, None, None, None))
        labels.append((i, toxic, good))
    rows += [(1000, None, "x", None, None, None, None, None), (1001, "", None, None, None, None, None, None),
             (1002, "12 !", None, None, None, None, None, None), (1002, "12 !", None, None, None, None, None, None)]
    labels.append((None, None, 1))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")


def test_classifiers_on_held_out_documents(spark):
    docs, labels = _labelled(spark)
    trained = F.coalesce(F.col("doc_id") % 3 > 0, F.lit(False))
    want = {r["doc_id"]: r for r in labels.collect()}
    for rows, column, kind in ((score_toxicity(docs, labels, trained), "toxic_pred", "toxic"),
                               (rank_quality(docs, labels, trained), "good", "quality")):
        rows = rows.collect()
        held_out = [r for r in rows if not r["trained"] and r["doc_id"] < 900]
        assert len(rows) == 904 and len(held_out) == 300
        assert sum(r[column] == want[r["doc_id"]][kind] for r in held_out) >= 285
        assert all(0 <= r["score"] <= 1 and r[column] == (r["score"] >= 0.3) for r in rows)
    rows = identify_languages(docs, trained).collect()
    assert all(r["lang_pred"] == "xy"[r["doc_id"] % 2] for r in rows if r["doc_id"] < 900)
    assert {r["lang_pred"] for r in rows if r["doc_id"] >= 1000} == {"und"} and len(rows) == 904


@pytest.mark.parametrize("module, setting, size, run, column, kind", [
    (toxicity, "PART_BYTES", 1 << 15, score_toxicity, "toxic_pred", "toxic"),
    (quality_ranking, "PART_TEXTS", 200, rank_quality, "good", "quality"),
])
def test_classifiers_learn_from_every_label(spark, monkeypatch, module, setting, size, run, column, kind):
    docs, labels = _labelled(spark)
    sizes = []

    def watched(parts, work, shapes):
        field = "labels" if module is toxicity else "good"
        sizes.append([len(r[0]) // 4 for r in parts.select(field).collect()])
        return training.summed(parts, work, shapes)

    # No part holds more than some of the texts.
    monkeypatch.setattr(module, setting, size)
    monkeypatch.setattr(module, "summed", watched)
    rows = run(docs, labels, F.coalesce(F.col("doc_id") % 3 > 0, F.lit(False))).collect()
    assert sizes and all(len(own) > 2 and sum(own) == 600 for own in sizes)
    want = {r["doc_id"]: r[kind] for r in labels.collect()}
    assert sum(r[column] == want[r["doc_id"]] for r in rows if r["doc_id"] < 900 and not r["trained"]) >= 285


def test_sums_travel_compressed(spark, monkeypatch):
    sizes = []

    class Watched:
        """The session's rows, whose longest piece is noted before the pieces are added up."""

        def __init__(self, rows):
            self.rows = rows

        def mapInArrow(self, run, schema):
            pieces = self.rows.mapInArrow(run, schema)
            sizes.extend(r[0] for r in pieces.select(F.length("sums")).collect())
            return pieces

    def work(row):
        sparse = np.zeros((3, 1 << 16))
        sparse[:, row["id"]] = row["id"] + 0.5
        return {"sparse": sparse, "one": np.ones(1)}

    found = training.summed(Watched(spark.range(0, 40, 1, 4)), work, {"sparse": (3, 1 << 16), "one": (1,)})
    assert found["one"] == [40] and (found["sparse"][:, :40] == np.arange(40) + 0.5).all()
    assert not found["sparse"][:, 40:].any() and len(sizes) == 16 and max(sizes) < 2000


def test_classifiers_without_labels(documents, spark, texts):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r["toxic_pred"] for r in score_toxicity(documents, labels, F.lit(True)).collect()} == {0}
    assert {r["good"] for r in rank_quality(documents, labels, F.lit(True)).collect()} == {1}
    assert {r["lang_pred"] for r in identify_languages(documents, F.lit(False)).collect()} == {"und"}


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    yes = F.lit(True)
    for df in (near_duplicates(nothing), repeated_passages(nothing), benchmark_overlap(nothing, items),
               language_model_scores(nothing, yes, filter_bits=1 << 23), host_rules(nothing),
               identify_languages(nothing, yes), score_toxicity(nothing, labels, yes), rank_quality(nothing, labels, yes)):
        assert df.collect() == []


def test_bounded_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(10_000).withColumnRenamed("id", "doc_id")
    picked = [r[0] for r in bounded_sample(rows, 100).collect()]
    assert len(picked) == 100 and picked == [r[0] for r in bounded_sample(rows.repartition(7), 100).collect()]

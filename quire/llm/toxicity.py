"""Toxicity scores from a convolutional text classifier.

Words are hashed into an embedding table, once whole and once for each of a few lengths of their beginning,
so inflected and compound forms of a word share what was learned.  Filters over one, two and three words slide along the text, the
strongest answer of each is kept, and a logistic unit scores them.  Embeddings start from how much more
often a word occurs in toxic texts, and are then trained together with the filters.

All labelled texts take part.  They are dealt into parts of a bounded size.  In every round each part is
trained on from the same weights, and the weights of all parts are averaged.

How a score separates the classes differs by language, so a threshold is found for each one, and scores are
shifted until all thresholds lie at the same value.  The language is told from the text by its
most frequent words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored
from quire.llm.training import Adam, packed, sigmoid, summed, unpacked
from quire.llm.words import FOLDED_CODES, PUNCTUATION, hash_spans, mix, ranges, slices, split_words

BUCKETS = 1 << 20
EMBEDDING = 4
FILTERS = 4
WIDTHS = (1, 2, 3)
# Bytes of a word's beginning that are hashed besides the whole word.
BEGINNINGS = (4, 5, 6, 7)
# Rounds of averaging, and passes over a part in each round.
ROUNDS = 3
EPOCHS = 2
# Text bytes that are searched for the labelled texts of one part.
PART_BYTES = 16 << 20
# Text bytes, and texts of a part, that are worked on at once.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 512
# Frequent words that tell languages apart, and toxic texts that a language needs for a threshold of its own.
LANGUAGE_WORDS = 2000
LEAST_TOXIC = 20
# Answers are counted in steps of this size to find the thresholds.
LOGIT_STEP = 0.002
THRESHOLD = 0.3
_PAD = max(WIDTHS) - 1


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of every word of all texts, each text followed by empty places, and the texts' starts.

    The places behind a text keep filters from reaching into the next; bucket 0 holds nothing.
    """
    words = split_words(texts, fold_case=True, separators=PUNCTUATION)
    counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + np.arange(len(counts)) * (_PAD + 1)
    out = np.zeros((len(words.hashes) + len(counts) * (_PAD + 1), 1 + len(BEGINNINGS)), np.int32)
    places = ranges(starts, counts)
    out[places, 0] = 1 + (words.hashes % np.uint64(BUCKETS - 1)).astype(np.int64)
    for k, size in enumerate(BEGINNINGS, 1):
        long = np.flatnonzero(words.ends - words.starts >= size)
        begins = words.starts[long]
        hashes = mix(hash_spans(words.data, begins, begins + size, FOLDED_CODES) + np.uint64(k))
        out[places[long], k] = 1 + (hashes % np.uint64(BUCKETS - 1)).astype(np.int64)
    return out, starts


def _embedded(buckets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Every word's embedding: the sum over its buckets."""
    out = words[buckets[:, 0]]
    for k in range(1, buckets.shape[1]):
        out += words[buckets[:, k]]
    return out


def _answers(embedded: np.ndarray, weights: dict[str, np.ndarray], width: int) -> np.ndarray:
    n = len(embedded) - width + 1
    return sum(embedded[k:n + k] @ weights[f"w{width}"][k] for k in range(width))


def _logits(buckets: np.ndarray, starts: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """The classifier's answer to every text before calibration."""
    embedded = _embedded(buckets, weights["words"])
    pooled = [np.maximum.reduceat(_answers(embedded, weights, w), starts) for w in WIDTHS]
    return np.maximum(np.concatenate(pooled, 1), 0) @ weights["out"] + weights["bias"][0]


_PACKED = pa.schema([("part", pa.int64())] + [
    (name, pa.binary()) for name in ("distinct", "words", "starts", "labels", "languages")])


def _pack(names: list[str]):
    """One part of the training set as a row: its distinct words' buckets, and the texts as numbers of these words.

    Both are compressed.  A text's language is its place in ``names``, or one place further if it is not among them.
    """
    def run(texts: pa.Table, marks: pa.Table) -> pa.Table:
        # Each label takes the texts of its document; only their places are joined.
        places = texts.select(["doc_id", "key"]).append_column("place", pa.array(np.arange(len(texts))))
        marked = places.join(marks, "doc_id", join_type="inner").sort_by([("key", "ascending"), ("label", "ascending")])
        if not len(marked):
            return pa.table([pa.array([], t) for t in _PACKED.types], schema=_PACKED)
        group = texts.select(["part", "text", "language"]).take(marked["place"]).append_column("label", marked["label"])
        group = group.combine_chunks()
        parts = [_buckets(p.column("text")) for b in group.to_batches() for p in slices(b, max_bytes=SLICE_BYTES)]
        before = np.cumsum([0] + [len(own) for own, _ in parts])
        starts = np.concatenate([own + at for (_, own), at in zip(parts, before)])
        buckets = np.concatenate([own for own, _ in parts])
        del parts
        codes = np.zeros(len(buckets), np.uint64)
        for column in buckets.T:
            codes = mix(codes + column.astype(np.uint64))
        _, first, words = np.unique(codes, return_index=True, return_inverse=True)
        place = {name: k for k, name in enumerate(names)}
        languages = np.array([place.get(x, len(names)) for x in group["language"].to_pylist()])
        arrays = {"starts": starts, "labels": group["label"].to_numpy(), "languages": languages}
        columns = {"distinct": packed(buckets[first]), "words": packed(words.astype(np.int32))}
        columns |= {name: x.astype(np.int32).tobytes() for name, x in arrays.items()}
        return pa.table([group["part"].slice(0, 1), *(pa.array([x], pa.binary()) for x in columns.values())],
                        names=["part", *columns])

    return run


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    """The buckets of a part's words, and its texts' starts, labels and languages."""
    distinct, words = (unpacked(row[c], np.int32) for c in ("distinct", "words"))
    starts, labels, languages = (np.frombuffer(row[c], np.int32) for c in ("starts", "labels", "languages"))
    return distinct.reshape(-1, 1 + len(BEGINNINGS))[words], starts.astype(np.int64), labels, languages


def _count_words(row: dict) -> dict[str, np.ndarray]:
    """For each bucket of one part: the texts and the positive texts that have it, and the whole words in it."""
    buckets, starts, labels, _ = _unpack(row)
    positive, every = np.zeros(BUCKETS), np.zeros(BUCKETS)
    ends = np.append(starts[1:], len(buckets))
    for begin in range(0, len(starts), 256):
        # A few texts at a time, each of which counts a word once.
        low, high = starts[begin], ends[begin:begin + 256][-1]
        texts = np.repeat(np.arange(begin, min(begin + 256, len(starts))), (ends - starts)[begin:begin + 256])
        for column in buckets[low:high].T:
            seen = np.unique(texts * BUCKETS + column)
            np.add.at(positive, seen % BUCKETS, labels[seen // BUCKETS])
            np.add.at(every, seen % BUCKETS, 1)
    return {"positive": positive, "every": every, "uses": np.bincount(buckets[:, 0], minlength=BUCKETS).astype(float)}


def _first_weights(positive: np.ndarray, every: np.ndarray, share: float, seed: int = 5) -> dict[str, np.ndarray]:
    """Weights before training: words start from how much likelier they are in a positive text; rare ones near 0."""
    rng = np.random.default_rng(seed)
    odds = np.log((positive + 4 * share) / (every - positive + 4 * (1 - share))) - np.log(share / (1 - share))
    known = np.flatnonzero(every)
    words = np.zeros((BUCKETS, EMBEDDING), np.float32)
    words[:, 0] = odds
    words[known, 1:] = rng.normal(0, 0.05, (len(known), EMBEDDING - 1))
    words[0] = 0
    dense = {"out": np.full(len(WIDTHS) * FILTERS, 0.3), "bias": np.array([-3.0])}
    for w in WIDTHS:
        dense[f"w{w}"] = rng.normal(0, 0.1, (w, EMBEDDING, FILTERS))
        dense[f"w{w}"][:, 0] = np.abs(dense[f"w{w}"][:, 0]) + 0.5 / w
    return {k: v.astype(np.float32) for k, v in dense.items()} | {"words": words}


def train(weights: dict[str, np.ndarray], buckets: np.ndarray, starts: np.ndarray, labels: np.ndarray, share: float,
          rng: np.random.Generator) -> None:
    """Train the weights on one part, in place; ``share`` is how many of all labels are positive."""
    words = weights["words"]
    ends = np.append(starts[1:], len(buckets))
    adam = Adam({k: v for k, v in weights.items() if k != "words"}, 0.01)
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(EPOCHS):
        order = rng.permutation(len(starts))
        for begin in range(0, len(order), 64):
            rows = order[begin:begin + 64]
            sizes = ends[rows] - starts[rows]
            x, own = buckets[ranges(starts[rows], sizes)], np.cumsum(sizes) - sizes
            embedded, n = _embedded(x, words), len(rows)
            pooled, places = [], []
            for w in WIDTHS:
                answers = _answers(embedded, weights, w)
                last = np.minimum(own + sizes, len(answers))
                places.append(np.stack([a + answers[a:b].argmax(0) for a, b in zip(own, last)]))
                pooled.append(np.take_along_axis(answers, places[-1], 0))
            features = np.maximum(np.concatenate(pooled, 1), 0)
            error = (sigmoid(features @ weights["out"] + weights["bias"][0]) - labels[rows]) * balance[rows] / n
            back = np.outer(error, weights["out"]) * (features > 0)
            gradients = {"out": features.T @ error, "bias": error.sum(keepdims=True)}
            for i, w in enumerate(WIDTHS):
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                gradients[f"w{w}"] = np.zeros_like(weights[f"w{w}"])
                for k in range(w):
                    seen = x[places[i] + k]
                    gradients[f"w{w}"][k] = np.einsum("nf,nfe->ef", part, words[seen].sum(2))
                    # Words move by plain gradient steps, only where a filter answered; no word stays 0.
                    change = (-0.1 * part[:, :, None] * weights[f"w{w}"][k].T).astype(np.float32)
                    np.add.at(words, seen, change[:, :, None])
            words[0] = 0
            adam.step(gradients)


def _train_part(shared, share: float, number: int):
    """How far one part moves the weights in a round, and which words it moves."""
    def run(row: dict) -> dict[str, np.ndarray]:
        buckets, starts, labels, _ = _unpack(row)
        weights = {k: v.copy() for k, v in shared.value.items()}
        train(weights, buckets, starts, labels, share, np.random.default_rng([number, row["part"]]))
        for name, values in weights.items():
            values -= shared.value[name]
        return weights | {"moved": weights["words"].any(1).astype(np.float32)}

    return run


def _train_rounds(parts: DataFrame, n_parts: int, weights: dict[str, np.ndarray], share: float) -> dict[str, np.ndarray]:
    """Train on all parts; a word's embedding is averaged over the parts that moved it."""
    context = parts.sparkSession.sparkContext
    shapes = {k: v.shape for k, v in weights.items()} | {"moved": (BUCKETS,)}
    for number in range(ROUNDS):
        shared = context.broadcast(weights)
        change = summed(parts, _train_part(shared, share, number), shapes)
        shared.unpersist()
        moved = np.maximum(change.pop("moved"), 1)[:, None]
        for name, values in change.items():
            values /= moved if name == "words" else n_parts
            values += weights[name]
            weights[name] = values.astype(np.float32)
    return weights


def _language_table(parts: DataFrame, uses: np.ndarray, classes: int) -> dict:
    """For the most frequent words, the log share that each language has in their use."""
    uses[0] = 0
    chosen = np.argsort(-uses, kind="stable")[:LANGUAGE_WORDS]
    chosen = chosen[uses[chosen] > 0]
    row = np.zeros(BUCKETS, np.int16)
    row[chosen] = 1 + np.arange(len(chosen))
    shape = len(chosen) + 1, classes

    def count(part: dict) -> dict[str, np.ndarray]:
        buckets, starts, _, languages = _unpack(part)
        spoken = np.repeat(languages, np.diff(np.append(starts, len(buckets))))
        places = row[buckets[:, 0]].astype(np.int64) * classes + spoken
        return {"use": np.bincount(places, minlength=shape[0] * classes).astype(float)}

    use = summed(parts, count, {"use": shape})["use"]
    logs = np.log((use + 0.5) / (use.sum(0) + 0.5 * len(use)))
    logs[0] = 0
    return {"row": row, "logs": logs.astype(np.float32)}


def _language(buckets: np.ndarray, starts: np.ndarray, table: dict) -> np.ndarray:
    return np.add.reduceat(table["logs"][table["row"][buckets[:, 0]]], starts).argmax(1)


def _answered(shared):
    """The language told from every text of the training set, its answer in steps, and its label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                buckets, starts, labels, _ = _unpack({c: batch.column(c)[i].as_py() for c in batch.schema.names})
                bounds = np.append(starts, len(buckets))
                for begin in range(0, len(starts), SLICE_TEXTS):
                    edges = bounds[begin:begin + SLICE_TEXTS + 1]
                    words, own = buckets[edges[0]:edges[-1]], edges[:-1] - edges[0]
                    steps = np.round(_logits(words, own, model["weights"]) / LOGIT_STEP).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(_language(words, own, model["table"])), pa.array(steps),
                         pa.array(labels[begin:begin + SLICE_TEXTS])], names=["told", "step", "label"])

    return run


def _thresholds(parts: DataFrame, shared, classes: int) -> np.ndarray:
    """The logit that separates the labels best in each language; all languages' where too few are toxic."""
    found = parts.mapInArrow(_answered(shared), "told long, step long, label int").groupBy("told", "step").agg(
        F.sum("label").alias("positive"), F.count("*").alias("n")).orderBy("step", "told").toArrow()
    told, steps, positive, n = (found[c].to_numpy() for c in ("told", "step", "positive", "n"))

    def best(own: np.ndarray) -> float:
        x, y, every = steps[own] * LOGIT_STEP, positive[own], n[own]
        # Errors if everything from place k on is called toxic.
        errors = np.append(0, np.cumsum(y)) + np.append(np.cumsum((every - y)[::-1])[::-1], 0)
        # A cut between equal answers of different languages is none.
        errors[1:-1][x[1:] == x[:-1]] = errors.max() + 1
        cuts = np.flatnonzero(errors == errors.min())
        edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
        return float(edges[cuts[len(cuts) // 2]])

    out = np.full(classes, best(np.ones(len(n), bool)))
    for k in range(classes):
        if positive[told == k].sum() >= LEAST_TOXIC:
            out[k] = best(told == k)
    return out


def score_toxicity(documents: DataFrame, labels: DataFrame, trained: Column, label: str = "toxic",
                   language: str = "lang") -> DataFrame:
    """Score every text with a classifier trained on all labelled rows where ``trained`` is true.

    ``documents`` needs ``doc_id``, ``text`` and the column named by ``language``; ``labels`` needs ``doc_id`` and
    the 0/1 column named by ``label``.  Labels and languages serve training only.  Returns one row per input
    row: ``doc_id``, ``trained``, ``score`` from 0 to 1 and ``toxic_pred``, 1 from a score of 0.3 on.  NULL and empty texts have no words and get a low score.
    Without labels of both kinds every score is 0.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", trained.alias("trained"),
                            F.col(language).cast("string").alias("language"))
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), trained.alias("trained"),
                          F.col(label).cast("int").alias("label"))
    texts, marks = rows.where("trained").drop("trained"), marks.where("trained AND label IN (0, 1)").drop("trained")
    spoken = stored(texts.select("doc_id", F.coalesce("language", F.lit("")).alias("language")).join(marks, "doc_id").groupBy(
        "language").agg(F.sum("label").alias("positive"), F.count("*").alias("n")), "languages")
    positive, n = spoken.agg(F.sum("positive"), F.sum("n")).first()
    context, model = documents.sparkSession.sparkContext, None
    if n and 0 < positive < n:
        names = sorted(r["language"] for r in spoken.where(F.col("positive") >= LEAST_TOXIC).select("language").collect())
        n_parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
        part = F.pmod(F.xxhash64("doc_id"), F.lit(n_parts)).alias("part")
        # Texts are shuffled once, to where their labels are.
        parts = texts.select(part, "doc_id", "text", F.coalesce("language", F.lit("")).alias("language"),
                             F.xxhash64("doc_id", "text").alias("key")).groupBy("part").cogroup(
            marks.select(part, "doc_id", "label").groupBy("part"))
        parts = stored(parts.applyInArrow(
            _pack(names), "part long, distinct binary, words binary, starts binary, labels binary, languages binary"),
            "training-parts")
        counts = summed(parts, _count_words, {name: (BUCKETS,) for name in ("positive", "every", "uses")})
        weights = _first_weights(counts["positive"], counts["every"], positive / n)
        model = {"weights": _train_rounds(parts, n_parts, weights, positive / n),
                 "table": _language_table(parts, counts["uses"], len(names) + 1)}
        shared = context.broadcast(model)
        model["thresholds"] = _thresholds(parts, shared, len(names) + 1)
        shared.unpersist()
    shared = context.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                score = np.zeros(part.num_rows)
                if model:
                    buckets, starts = _buckets(part.column("text"))
                    limit = model["thresholds"][_language(buckets, starts, model["table"])]
                    shift = np.log(THRESHOLD / (1 - THRESHOLD))
                    score = sigmoid(_logits(buckets, starts, model["weights"]) - limit + shift)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("trained"), pa.array(score),
                     pa.array((score >= THRESHOLD).astype(np.int32))],
                    names=["doc_id", "trained", "score", "toxic_pred"])

    return rows.select("doc_id", "text", "trained").mapInArrow(
        run, "doc_id long, trained boolean, score double, toxic_pred int")

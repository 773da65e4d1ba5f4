"""Document quality learned by pairwise ranking.

A Bradley-Terry model gives every document a score such that the chance of one document being preferred to
another is the logistic function of their difference.  The scores are linear in the document's
features and are fitted to preference pairs: a good document against a bad one, by logistic loss on
the difference of their features.  A document is accepted if its score lies above the quantile that
matches the share of bad documents in training.

All labelled documents take part.  They are dealt into parts, each of which forms pairs of its own and trains on
from the same weights; after every round the weights of all parts are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.host_rules import text_figures
from quire.llm.tables import stored
from quire.llm.training import Adam, sigmoid, summed
from quire.llm.words import slices, text_buffer

# Labelled texts in one part of the training set, and preference pairs that a part forms of them.
PART_TEXTS = 8000
PAIRS = 40_000
# Rounds of averaging, and passes over a part's pairs in each round.
ROUNDS = 2
EPOCHS = 2
# Every feature is cut at its quantiles into so many steps, each with a weight of its own.
STEPS = 12
# Some cuts lie beyond the bulk, where rare kinds of junk are.
QUANTILES = [k / (STEPS + 1) for k in range(1, STEPS + 1)] + [0.01, 0.03, 0.97, 0.99]
# Quantiles are exact to one part in so many.
ACCURACY = 100_000
THRESHOLD = 0.3

_KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digits": range(48, 58), "stops": b".,;:", "marks": b"!?",
    "brackets": b"()[]{}\"'", "links": b"/\\@_=+~^`-", "newlines": b"\n", "other": range(128, 256),
}


FEATURES = ["words", "word_size", "symbols", "dup_lines", "repeat_words", "line_words", *_KINDS]


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares and lengths that tell prose from junk, one row per text."""
    figures = text_figures(texts)
    data, bounds = text_buffer(texts)
    size = np.maximum(np.diff(bounds), 1)
    words, lines = np.maximum(figures["n_words"], 1), np.maximum(figures["n_lines"], 1)
    columns = [
        np.log1p(figures["n_words"]), figures["word_chars"] / words, figures["n_symbols"] / words,
        figures["n_dup_lines"] / lines, figures["n_repeat_words"] / words, figures["n_words"] / lines,
    ]
    for kind in _KINDS.values():
        flags = np.zeros(256, bool)
        flags[list(kind)] = True
        counts = np.append(0, np.cumsum(flags[data], dtype=np.int64))[bounds]
        columns.append(np.diff(counts) / size)
    return np.stack(columns, 1)


def _steps(features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One column per feature and cut: whether the feature reaches it."""
    return (features[:, :, None] >= cuts[None]).reshape(len(features), -1).astype(np.float32)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            features = text_features(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("trained"), part.column("key"), *map(pa.array, features.T)],
                names=["doc_id", "trained", "key", *FEATURES])


def _features(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(name).to_numpy() for name in FEATURES], 1)


def _pack(group: pa.Table) -> pa.Table:
    """One part of the training set as a row."""
    group = group.sort_by([("key", "ascending"), ("label", "ascending")])
    columns = [pa.array([x.tobytes()], pa.binary()) for x in (_features(group), group["label"].to_numpy().astype(np.int32))]
    return pa.table([group["part"].slice(0, 1), *columns], names=["part", "features", "good"])


def _train_part(weights: np.ndarray, cuts: np.ndarray, number: int):
    """How far one part moves the weights in a round; without texts of both kinds it has no pairs."""
    def run(row: dict) -> dict[str, np.ndarray]:
        x = _steps(np.frombuffer(row["features"]).reshape(-1, len(FEATURES)), cuts)
        good = np.frombuffer(row["good"], np.int32)
        if good.min() == good.max():
            return {}
        rng, own = np.random.default_rng([number, row["part"]]), {"w": weights.copy()}
        # All texts of a kind in turn, each time in another order, so every text is in a pair.
        pairs = max(PAIRS, len(good))
        better, worse = (np.concatenate([rng.permutation(texts) for _ in range(-(-pairs // len(texts)))])[:pairs]
                         for texts in (np.flatnonzero(good == 1), np.flatnonzero(good == 0)))
        adam = Adam(own, 0.01)
        for _ in range(EPOCHS):
            for start in range(0, pairs, 200):
                difference = x[better[start:start + 200]] - x[worse[start:start + 200]]
                chance = sigmoid(difference @ own["w"])
                adam.step({"w": -difference.T @ (1 - chance) / len(chance) + 1e-3 * own["w"]})
        return {"change": own["w"] - weights, "parts": np.ones(1)}

    return run


def _train(known: DataFrame) -> dict[str, np.ndarray] | None:
    """Fit the ranking to all labelled feature rows; also its acceptance threshold.  None without both kinds."""
    found = known.agg(F.count("*").alias("n"), F.sum("label").alias("good"), *[
        F.percentile_approx(name, QUANTILES, ACCURACY).alias(name) for name in FEATURES]).first()
    n, good = found["n"], found["good"]
    if not n or not 0 < good < n:
        return None
    cuts = np.array([found[name] for name in FEATURES])
    parts = stored(known.withColumn("part", F.pmod("key", F.lit(n // PART_TEXTS + 1))).groupBy("part").applyInArrow(
        _pack, "part long, features binary, good binary"), "training-parts")
    weights = np.zeros(cuts.size, np.float32)
    for number in range(ROUNDS):
        moved = summed(parts, _train_part(weights, cuts, number), {"change": weights.shape, "parts": (1,)})
        weights = (weights + moved["change"] / max(moved["parts"][0], 1)).astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array((_steps(_features(batch), cuts) @ weights).astype(float))], names=["score"])

    scores = known.select(*FEATURES).mapInArrow(score, "score double")
    low = scores.agg(F.percentile_approx("score", 1 - good / n, ACCURACY)).first()[0]
    high = scores.where(F.col("score") > low).agg(F.min("score")).first()[0]
    return {"w": weights, "cuts": cuts, "limit": low if high is None else (low + high) / 2}


def rank_quality(documents: DataFrame, labels: DataFrame, trained: Column, label: str = "quality") -> DataFrame:
    """Score every text's quality with a ranking trained on all labelled rows where ``trained`` is true.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and the 0/1 column named by
    ``label``, which only training reads.  Returns one row per input row: ``doc_id``, ``trained``, ``score``
    from 0 to 1 and ``good``, 1 from a score of 0.3 on, which is where the acceptance quantile lies.  A NULL text is scored as an empty one.  Without labels of
    both kinds there is nothing to compare, and every document gets a score of 1.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", trained.alias("trained"),
                            F.xxhash64("doc_id", "text").alias("key"))
    # Texts are read once; training and scoring both take the features.
    features = stored(rows.mapInArrow(_measure, "doc_id long, trained boolean, key long, " + ", ".join(
        f"{name} double" for name in FEATURES)), "text-features")
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), trained.alias("trained"),
                          F.col(label).cast("int").alias("label")).where("trained AND label IN (0, 1)")
    model = _train(stored(features.drop("trained").join(marks.drop("trained"), "doc_id"), "labelled-features"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.ones(batch.num_rows)
            if model:
                x = _steps(_features(batch), model["cuts"])
                score = sigmoid(x @ model["w"] - model["limit"] + np.log(THRESHOLD / (1 - THRESHOLD)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("trained"), pa.array(score.astype(np.float64)),
                 pa.array((score >= THRESHOLD).astype(np.int32))], names=["doc_id", "trained", "score", "good"])

    return features.mapInArrow(run, "doc_id long, trained boolean, score double, good int")

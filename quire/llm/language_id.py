"""Language identification with a convolutional network over bytes.

A text is cut into windows of a fixed number of bytes.  Filters of several widths slide over each window's
byte embeddings, the strongest answer of each filter is kept, and a softmax turns those into
language probabilities.  A text's language is the one with the best mean log-probability over all windows.

The network is trained in numpy on a bounded sample.  For prediction, each filter's answer to every pair of
bytes is tabulated, so a convolution is a few table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import bounded_sample
from quire.llm.training import Adam
from quire.llm.words import slices, text_buffer

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
# Labelled texts in the training sample, and windows taken from each.
SAMPLE = 4000
SAMPLE_WINDOWS = 3
EPOCHS = 4
UNDETERMINED = "und"


def _windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts (short ends filled with zeros), each one's text and its byte count."""
    lengths = np.diff(bounds)
    counts = -(-lengths // WINDOW)
    texts = np.repeat(np.arange(len(lengths)), counts)
    within = np.arange(len(texts)) - (np.cumsum(counts) - counts)[texts]
    starts = bounds[:-1][texts] + within * WINDOW
    sizes = np.minimum(bounds[1:][texts] - starts, WINDOW)
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    return np.where(np.arange(WINDOW) < sizes[:, None], windows, 0).astype(np.uint8), texts, sizes


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def train(windows: np.ndarray, labels: np.ndarray, classes: int, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the network to labelled windows.

    Only the place where a filter answers strongest passes a gradient back.
    """
    rng = np.random.default_rng(seed)
    weights = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING)), "out": np.zeros((len(WIDTHS) * FILTERS, classes)),
               "bias": np.zeros(classes)}
    weights |= {f"w{w}": rng.normal(0, 0.5 / np.sqrt(w), (w, EMBEDDING, FILTERS)) for w in WIDTHS}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    adam = Adam(weights, 0.01)
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 64):
            rows = order[start:start + 64]
            x, n = windows[rows], len(rows)
            embedded = weights["bytes"][x]
            pooled, places = [], []
            for w in WIDTHS:
                answers = sum(embedded[:, k:WINDOW - w + 1 + k] @ weights[f"w{w}"][k] for k in range(w))
                places.append(answers.argmax(1))
                pooled.append(np.take_along_axis(answers, places[-1][:, None], 1)[:, 0])
            features = np.maximum(np.concatenate(pooled, 1), 0)
            error = np.exp(_log_softmax(features @ weights["out"] + weights["bias"]))
            error[np.arange(n), labels[rows]] -= 1
            error /= n
            back = (error @ weights["out"].T) * (features > 0)
            gradients = {"out": features.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(weights["bytes"])}
            for i, w in enumerate(WIDTHS):
                own = back[:, i * FILTERS:(i + 1) * FILTERS]
                gradients[f"w{w}"] = np.zeros_like(weights[f"w{w}"])
                for k in range(w):
                    seen = np.take_along_axis(x, places[i] + k, 1)
                    gradients[f"w{w}"][k] = np.einsum("nf,nfe->ef", own, weights["bytes"][seen])
                    np.add.at(gradients["bytes"], seen, own[:, :, None] * weights[f"w{w}"][k].T)
            adam.step(gradients)
    return weights


def _pair_tables(weights: dict[str, np.ndarray]) -> list[list[tuple[int, np.ndarray]]]:
    """Per filter width: offsets and every filter's answer to each byte pair (or byte) there."""
    tables = []
    for w in WIDTHS:
        single = [weights["bytes"] @ weights[f"w{w}"][k] for k in range(w)]
        own = [(k, (single[k][None] + single[k + 1][:, None]).reshape(1 << 16, FILTERS)) for k in range(0, w - 1, 2)]
        if w % 2:
            own.append((w - 1, single[w - 1]))
        tables.append(own)
    return tables


def window_log_chances(windows: np.ndarray, weights: dict[str, np.ndarray], tables=None) -> np.ndarray:
    """Log-probability of every language for every window."""
    tables = tables or _pair_tables(weights)
    out = np.empty((len(windows), len(weights["bias"])))
    for start in range(0, len(windows), 64):
        x = windows[start:start + 64]
        pairs = x[:, :-1] + x[:, 1:].astype(np.int64) * 256
        pooled = []
        for w, parts in zip(WIDTHS, tables):
            n = WINDOW - w + 1
            answers = None
            for k, table in parts:
                seen = np.take(table, (pairs if len(table) > 256 else x)[:, k:k + n], axis=0)
                answers = seen if answers is None else np.add(answers, seen, out=answers)
            pooled.append(answers.max(1))
        features = np.maximum(np.concatenate(pooled, 1), 0)
        out[start:start + 64] = _log_softmax(features @ weights["out"] + weights["bias"])
    return out


def identify_languages(documents: DataFrame, trained: Column, label: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """Predict the language of every text with a network trained on rows where ``trained`` is true.

    ``documents`` needs ``doc_id``, ``text`` and the column named by ``label``, which only training reads.
    ``sample`` bounds the texts that training uses.  Returns one row per input row: ``doc_id``,
    ``trained``, ``lang_pred`` and ``score``, the probability of that language.  A text without a
    letter, an empty or a NULL text gives ``und`` with score 0, as does every text if nothing is labelled.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", trained.alias("trained"),
                            F.col(label).cast("string").alias("label"))
    labelled = bounded_sample(rows.where("trained AND label IS NOT NULL AND text != ''"), sample).toArrow()
    languages, labels = np.unique(np.array(labelled["label"].to_pylist(), object).astype(str), return_inverse=True)
    weights = None
    if len(languages):
        windows, texts, _ = _windows(*text_buffer(labelled["text"]))
        # Windows spread over each text, the same number for short and long ones where possible.
        order = np.random.default_rng(3).permutation(len(texts))
        order = order[np.argsort(texts[order], kind="stable")]
        rank = np.arange(len(order)) - np.searchsorted(texts[order], texts[order])
        chosen = order[rank < SAMPLE_WINDOWS]
        weights = train(windows[chosen], labels[texts[chosen]], len(languages))
    names = languages.tolist()
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        tables = _pair_tables(weights) if weights else None
        for batch in batches:
            for part in slices(batch):
                n = part.num_rows
                chosen, score = np.full(n, -1), np.zeros(n)
                has_letter = np.array(part.column("has_letter").to_pylist(), bool)
                if weights and has_letter.any():
                    windows, texts, sizes = _windows(*text_buffer(part.column("text")))
                    logs = window_log_chances(windows, weights, tables) * sizes[:, None]
                    total = np.stack([np.bincount(texts, logs[:, k], n) for k in range(len(names))], 1)
                    mean = total / np.maximum(np.bincount(texts, sizes, n), 1)[:, None]
                    chances = np.exp(_log_softmax(mean))
                    chosen = np.where(has_letter, chances.argmax(1), -1)
                    score = np.where(has_letter, chances.max(1), 0.0)
                languages = [names[k] if k >= 0 else UNDETERMINED for k in chosen.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("trained"), pa.array(languages, pa.string()), pa.array(score)],
                    names=["doc_id", "trained", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return rows.select("doc_id", "text", "trained", letters).mapInArrow(
        run, "doc_id long, trained boolean, lang_pred string, score double")

"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles.  Two collections of short MinHash bands are computed,
and every pair of a band from the first with one from the second is the key of one hash table.
Ten and ten bands give a hundred tables for the MinHash work of twenty.

Documents that share a key are candidates.  Every link is confirmed on the full shingle sets:

1. equal sets collapse to their smallest document, so a large group of copies costs one document;
2. in each bucket every document is compared with the bucket's smallest document;
3. buckets that still hold several components compare all pairs between different components, so a
   link that avoids the smallest document is found too.

Two sketches reject dissimilar pairs inside the joins, before they become rows: the parity of the number of
shingles in each of 1,024 hash ranges, which bounds how much two sets differ, and 256 MinHash bits for
sets too large for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.tables import stored
from quire.llm.words import mix, slices, split_words, window_hashes

# Bands in each collection, and MinHash values in each band: a pair at similarity 0.8 shares none
# of the 10 x 10 tables with probability 7e-5.
BANDS = 10
BAND_VALUES = 2
SKETCH_BITS = 256
PARITY_BITS = 1024

_MULTIPLIERS = mix(np.arange(1, 2 * BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCHES = [f"s{k}" for k in range(SKETCH_BITS // 64)]
_PARITIES = [f"p{k}" for k in range(PARITY_BITS // 64)]
_SIGNATURE = (
    "doc_id long, n_shingles long, set_a long, set_b long, left_bands array<long>, right_bands array<long>, "
    + ", ".join(f"{name} long" for name in _SKETCHES + _PARITIES)
)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and each text's offsets in them."""
    words = split_words(texts, fold_case=True)
    hashes = window_hashes(words.hashes, size)
    parts = []
    for start, end in zip(words.offsets[:-1], words.offsets[1:]):
        if end - start >= size:
            part = np.sort(hashes[start:end - size + 1])
            keep = np.ones(len(part), bool)
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            parts.append(part[keep])
        elif end > start:
            # Fewer words than a shingle: the whole sequence is the only one.
            parts.append(window_hashes(words.hashes[start:end], end - start))
        else:
            parts.append(np.zeros(0, np.uint64))
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), offsets


def _sketch(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One bit per text and hash range: the lowest bit of the range's smallest shingle.

    An empty range borrows from another one, chosen in the same order for all texts.
    """
    n = len(offsets) - 1
    slot = np.repeat(np.arange(n), np.diff(offsets)) * SKETCH_BITS + (values >> np.uint64(56)).astype(np.int64)
    first = np.ones(len(slot), bool)
    np.not_equal(slot[1:], slot[:-1], out=first[1:])
    bits = np.full(n * SKETCH_BITS, -1, np.int8)
    bits[slot[first]] = (values[first] & np.uint64(1)).astype(np.int8)
    own = bits.reshape(n, SKETCH_BITS)
    filled = own.copy()
    columns = np.arange(SKETCH_BITS, dtype=np.uint64)
    for attempt in range(1, 65):
        empty = filled < 0
        if not empty.any():
            break
        source = (mix(columns + np.uint64(attempt << 10)) & np.uint64(255)).astype(np.int64)
        filled = np.where(empty, own[:, source], filled)
    lowest = (values[offsets[:-1]] & np.uint64(1)).astype(np.int8)
    filled = np.where(filled < 0, lowest[:, None], filled)
    return np.packbits(filled.astype(np.uint8), axis=1).view(np.int64)


def _parities(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One bit per text and hash range: whether an odd number of shingles falls there."""
    n = len(offsets) - 1
    slot = np.repeat(np.arange(n), np.diff(offsets)) * PARITY_BITS
    slot += ((values >> np.uint64(20)) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(slot, minlength=n * PARITY_BITS) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, PARITY_BITS), axis=1).view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, offsets = shingle_sets(part.column("text"), size)
                counts = np.diff(offsets)
                some = counts > 0
                n = int(some.sum())
                n_sketch = len(_SKETCHES) + len(_PARITIES)
                out = np.zeros((len(counts), 2 + 2 * BANDS + n_sketch), np.int64)
                if n:
                    starts = offsets[:-1][some]
                    out[some, 0] = np.add.reduceat(mix(values), starts).view(np.int64)
                    out[some, 1] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), starts).view(np.int64)
                    low = np.stack([np.minimum.reduceat(values * m, starts) for m in _MULTIPLIERS], 1)
                    bands = mix(low[:, 0::2] * np.uint64(3) + mix(low[:, 1::2]))
                    out[some, 2:2 + 2 * BANDS] = bands.view(np.int64)
                    bounds = np.append(starts, len(values))
                    out[some, -n_sketch:] = np.hstack([_sketch(values, bounds), _parities(values, bounds)])
                lists = [
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS),
                        pa.array(np.ascontiguousarray(out[:, k:k + BANDS]).ravel()),
                    )
                    for k in (2, 2 + BANDS)
                ]
                columns = [part.column("doc_id"), pa.array(counts), pa.array(out[:, 0]), pa.array(out[:, 1]), *lists]
                columns += [pa.array(out[:, k]) for k in range(-n_sketch, 0)]
                names = ["doc_id", "n_shingles", "set_a", "set_b", "left_bands", "right_bands"]
                yield pa.RecordBatch.from_arrays(columns, names=names + _SKETCHES + _PARITIES)

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, offsets = shingle_sets(part.column("text"), size)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "shingles"])

    return run


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether set sizes and sketches allow the similarity.

    Sizes and parities never refuse a pair that reaches it: sets with that similarity differ in at most
    ``(1 - s) / (1 + s)`` of their summed sizes, and parities differ in no more places than sets do.  The MinHash
    bits are wrong about one time in 100,000 at the limit.  Texts with few shingles fill few hash ranges,
    so these bits get a wider margin there.
    """
    low = F.least(F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles"))
    high = F.greatest(F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles"))

    def distance(names: list[str]) -> Column:
        return sum(F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))) for name in names)

    margin = F.lit((1 - percent / 100) / 2) + 1.6 / F.sqrt(F.least(low, F.lit(SKETCH_BITS)))
    return (
        (low * 100 >= high * percent)
        & (distance(_PARITIES) * (100 + percent) <= (low + high) * (100 - percent))
        & (distance(_SKETCHES) <= SKETCH_BITS * margin)
    )


def _confirmed(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    sets = stored(
        documents.join(ids, "doc_id", "left_semi").mapInArrow(_sets(size), "doc_id long, shingles array<long>")
        .dropDuplicates(["doc_id"]), "candidate-sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right_set"))
    common = F.size(F.array_intersect("left_set", "right_set"))
    union = F.size("left_set") + F.size("right_set") - common
    return pairs.join(left, "a").join(right, "b").where(common * 100 >= union * percent).select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a shingle-set similarity of at least ``percent`` / 100.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.  Returns one row
    per document with ``n_shingles`` (set size), ``component_id`` (smallest reachable doc_id) and
    ``kept`` (true for that smallest document).  A text with fewer words than a shingle is one shingle.
    A NULL or wordless text has none and stays alone.  Rows without a doc_id are left out.
    Rows that repeat a doc_id are one document: its text with the most shingles counts.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signatures = stored(documents.mapInArrow(_signatures(shingle_words), _SIGNATURE), "signatures")
    filled = signatures.where("n_shingles > 0")
    same = ["set_a", "set_b", "n_shingles"]
    groups = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("first_copy")), "copy-groups")
    firsts = stored(
        filled.join(groups.select(F.col("first_copy").alias("doc_id")), "doc_id", "left_semi"), "first-copies")
    keys = F.transform("left_bands", lambda a, i: F.transform(
        "right_bands", lambda b, j: F.xxhash64(a, b, i * BANDS + j)))
    in_bucket = Window.partitionBy("key").orderBy("doc_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    buckets = stored(
        firsts.select("doc_id", F.explode(F.flatten(keys)).alias("key"))
        .select("key", "doc_id", F.first("doc_id").over(in_bucket).alias("lowest"),
                F.count("doc_id").over(in_bucket).alias("members"))
        .where("members > 1"), "buckets")
    marks = firsts.select("doc_id", "n_shingles", *_SKETCHES, *_PARITIES)

    stars = buckets.where("doc_id != lowest").select(F.col("lowest").alias("a"), F.col("doc_id").alias("b")).distinct()
    likely = stored(
        stars.join(marks.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(marks.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(_may_be_similar("x", "y", percent)).select("a", "b"), "star-pairs")
    links = stored(_confirmed(likely, documents, shingle_words, percent), "star-links")
    labels = connected_components(links)

    # With two members the star was the only pair.
    open_buckets = (
        buckets.where("members > 2").join(labels, F.col("doc_id") == F.col("node"), "left")
        .select("key", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    )
    whole = Window.partitionBy("key")
    mixed = stored(
        open_buckets.withColumn("low", F.min("label").over(whole)).withColumn("high", F.max("label").over(whole))
        .where("low < high").select("key", "doc_id", "label").join(marks, "doc_id"), "mixed-buckets")
    across = (
        mixed.alias("x").join(mixed.alias("y"), (F.col("x.key") == F.col("y.key"))
                              & (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.label") != F.col("y.label"))
                              & _may_be_similar("x", "y", percent))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    )
    more = stored(across.join(likely, ["a", "b"], "left_anti"), "cross-pairs")
    if not more.isEmpty():
        found = stored(_confirmed(more, documents, shingle_words, percent), "cross-links")
        if not found.isEmpty():
            labels = connected_components(links.unionByName(found))

    linked = groups.join(labels, F.col("first_copy") == F.col("node"), "left").select(
        *same, F.coalesce("label", "first_copy").alias("component"))
    linked = stored(linked, "components")
    component = F.coalesce("component", "doc_id")
    return signatures.join(linked, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))

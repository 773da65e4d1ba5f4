"""Language-model scores from log-frequency Bloom filters.

The model takes every word in the context of the two words before it.  It backs off from triples to pairs
of words, to single words, and to an n-gram model of the letters within words, which also gives a sensible
probability to words that the corpus never had.  All of them are counted over the whole corpus.  The counts
are stored in Bloom filters: an n-gram seen c times is entered once for every level up to ``log(c)``, and a
reader finds the level by asking for level 1, 2, 3, ... until an answer is no.  False answers can
only raise a level, and each further level makes them rarer.

As in the plain score below, any word that training never had gets the share of one occurrence, so scores
compare texts over one vocabulary; they do not sum to one over all conceivable words.

Letter n-grams are few, so one filter for them, of a bounded size, is broadcast.  Word n-grams grow with the corpus.
Their filter is split into blocks by the n-gram's hash, each sized by the counts that it holds; no
machine needs more than one block at a time.  Texts are read in groups: a group sends its distinct n-grams
to their blocks and gets the levels back.  Each order's probability is smoothed with the next lower one:
``(c(context, next) + K * lower) / (c(context) + K)``.

Beside it stands the plain word-frequency score, with exact counts.  The most frequent words, whose number
is bounded, are broadcast; the occurrences of all others are joined with the word table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored
from quire.llm.words import Words, mix, ranges, slices, split_words, window_hashes

ORDER = 6
# Levels per doubling of a count, and membership probes per level.
LEVELS_PER_DOUBLING = 2
PROBES = 2
FILTER_BITS = 1 << 31
SEGMENT_BITS = 1 << 23
SMOOTHING = 4.0
# Weight of the letter model beside the word frequencies.
LETTER_SHARE = 0.2
# Words whose exact counts are broadcast (16 bytes each).
HEAD_WORDS = 1 << 20
# Words whose letters a worker scores only once (16 bytes each).
KNOWN_WORDS = 1 << 20
# Longest word n-gram, and the weight of the next lower order beside its counts.
WORD_ORDER = 3
WORD_SMOOTHING = 4.0
# Text bytes for one group of texts and for one block of the word filter; filter bits for each level entered.
GROUP_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20
BITS_PER_LEVEL = 16

_START, _END = 32, 10
# The end of a text counts as one more token; as letters it is the empty word.
END_OF_TEXT = np.uint64(0x9AE16A3B2F90404F)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def _tokens(texts: pa.Array):
    """The words of a batch, all tokens (each text's words and its end) and each token's text."""
    words = split_words(texts, fold_case=True)
    tokens = np.insert(words.hashes, words.offsets[1:], END_OF_TEXT)
    return words, tokens, np.repeat(np.arange(len(texts)), np.diff(words.offsets) + 1)


def _sorted_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal hashes together, upper bits rising, and the start of every run of equal ones.

    Rarely a hash has more than one run, when another one shares its upper bits.
    """
    if len(codes) <= 1 << 24:
        # Sorting numbers that end in their own position is much faster than an argsort.
        low = np.uint64((1 << 24) - 1)
        order = (np.sort(codes & ~low | np.arange(len(codes), dtype=np.uint64)) & low).astype(np.int64)
    else:
        order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(codes)])


def _places(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every element, the number of its run."""
    place = np.empty(len(order), np.int64)
    place[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    return place


def _letters(words: Words, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of some tokens of a batch and where each token begins in them.

    They come as one array with a start mark before and an end mark after every word.
    """
    starts = np.insert(words.starts, words.offsets[1:], 0)[tokens]
    lengths = np.insert(words.ends - words.starts, words.offsets[1:], 0)[tokens]
    begins = np.append(0, np.cumsum(lengths + 2))
    letters = np.full(begins[-1], _END, np.uint64)
    letters[begins[:-1]] = _START
    letters[ranges(begins[:-1] + 1, lengths)] = _LOWER[words.data[ranges(starts, lengths)]]
    return letters, begins


def _depths(begins: np.ndarray) -> np.ndarray:
    """Each letter's position within its word, the start mark being 0."""
    return np.arange(begins[-1]) - np.repeat(begins[:-1], np.diff(begins))


def _grams(letters: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` letters that end at every position, as one number with the order on top."""
    code = letters.copy()
    for back in range(1, order):
        code[back:] |= letters[:-back] << np.uint64(8 * back)
    return code | np.uint64(order << 56)


def _longest_grams(letters: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The longest n-gram within its word that ends at every position, of ``ORDER`` letters at most."""
    depths = _depths(begins)
    code = letters | (np.minimum(depths, ORDER - 1) + 1).astype(np.uint64) << np.uint64(56)
    for back in range(1, ORDER):
        code[back:] |= (letters[:-back] << np.uint64(8 * back)) * (depths[back:] >= back)
    return code


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of the longest letter n-gram at every position."""
    for batch in batches:
        for part in slices(batch):
            words, tokens, _ = _tokens(part.column("text"))
            order, starts = _sorted_runs(tokens)
            hashes, counts = tokens[order[starts]], np.diff(np.append(starts, len(tokens)))
            letters, begins = _letters(words, order[starts])
            codes = _longest_grams(letters, begins)
            weights = np.repeat(counts, np.diff(begins))
            order, starts = _sorted_runs(mix(codes))
            grams, totals = codes[order[starts]], np.add.reduceat(weights[order], starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(np.zeros(len(hashes), bool), np.ones(len(grams), bool))),
                 pa.array(np.append(hashes, grams).view(np.int64)), pa.array(np.append(counts, totals))],
                names=["is_gram", "code", "n"])


def _with_lower_orders(grams: DataFrame) -> DataFrame:
    """Counts of n-grams of every order, summed from the longest ones."""
    codes = F.expr(
        "transform(sequence(1, cast(shiftright(code, 56) as int)), "
        "k -> (code & (shiftleft(1L, 8 * k) - 1)) | shiftleft(cast(k as bigint), 56))")
    return grams.select(F.explode(codes).alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n"))


def _levels(counts: np.ndarray) -> np.ndarray:
    """The quantised logarithm of a count, 1 for a count of one."""
    return 1 + np.floor(np.log2(counts) * LEVELS_PER_DOUBLING + 1e-9).astype(np.int64)


def _bit_positions(codes: np.ndarray, level: int | np.ndarray, probe: int, bits: int) -> np.ndarray:
    step = np.atleast_1d(np.asarray(level, np.uint64)) * np.uint64(PROBES) + np.uint64(probe)
    return (mix(codes + step * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(bits - 1)).astype(np.int64)


def _filter_bits(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("code").to_numpy().view(np.uint64)
            levels = _levels(batch.column("n").to_numpy())
            codes, steps = np.repeat(codes, levels), ranges(np.ones(len(levels), np.int64), levels)
            found = np.unique(np.concatenate([_bit_positions(codes, steps, p, bits) for p in range(PROBES)]))
            segment = found // SEGMENT_BITS
            cuts = np.flatnonzero(np.diff(segment, prepend=-1))
            parts = np.split((found % SEGMENT_BITS).astype(np.int32), cuts[1:]) if len(cuts) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(segment[cuts].astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["segment", "positions"])

    return run


def _segment(table: pa.Table) -> pa.Table:
    """One segment of the filter from the bit positions of all tasks."""
    bits = np.zeros(SEGMENT_BITS, bool)
    for positions in table["positions"].to_pylist():
        bits[np.frombuffer(positions, np.int32)] = True
    return pa.table([table["segment"].slice(0, 1), pa.array([np.packbits(bits).tobytes()], pa.binary())],
                    names=["segment", "bits"])


def build_filter(grams: DataFrame, most_bits: int = FILTER_BITS) -> np.ndarray:
    """The Bloom filter of all counts (``code``, ``n``), as bytes.

    It has ``BITS_PER_LEVEL`` bits or more for each level entered, but ``most_bits`` at most.
    """
    levels = grams.agg(F.sum(1 + F.floor(F.log2("n") * LEVELS_PER_DOUBLING + 1e-9))).first()[0] or 0
    bits = max(SEGMENT_BITS, min(most_bits, 1 << (levels * BITS_PER_LEVEL).bit_length()))
    segments = (
        grams.mapInArrow(_filter_bits(bits), "segment int, positions binary")
        .groupBy("segment").applyInArrow(_segment, "segment int, bits binary")
    )
    out = np.zeros(bits // 8, np.uint8)
    size = SEGMENT_BITS // 8
    for row in segments.toLocalIterator():
        out[row["segment"] * size:(row["segment"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return out


def _filter_levels(filter_bytes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The level of every n-gram, found by asking for one after the other; 0 for an unknown one."""
    levels = np.zeros(len(codes), np.int64)
    active, level = np.arange(len(codes)), 0
    # No count of 64 bits has a higher level, so the search ends on a full filter too.
    while len(active) and level < 64 * LEVELS_PER_DOUBLING:
        level += 1
        for probe in range(PROBES):
            at = _bit_positions(codes[active], level, probe, len(filter_bytes) * 8)
            active = active[(filter_bytes[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0]
        levels[active] = level
    return levels


def _middle_counts(levels: np.ndarray) -> np.ndarray:
    """The count that each level stands for."""
    middle = 2.0 ** ((levels - 0.5) / LEVELS_PER_DOUBLING)
    return np.where(levels == 0, 0.0, np.where(levels == 1, 1.0, middle))


def filter_counts(filter_bytes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The quantised count of every n-gram."""
    return _middle_counts(_filter_levels(filter_bytes, codes))


def word_scores(filter_bytes: np.ndarray, letters: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """log10 probability of every word, letter by letter, including its end mark."""
    depths = _depths(begins)
    chance = np.full(len(letters), 1.0 / 256)
    context = np.zeros(len(letters))
    for order in range(1, ORDER + 1):
        at = np.flatnonzero(depths >= max(order - 1, 1))
        grams = _grams(letters, order)[at]
        by_gram, runs = _sorted_runs(mix(grams))
        seen = filter_counts(filter_bytes, grams[by_gram[runs]])[_places(by_gram, runs)]
        if order > 1:
            before = context[at - 1]
            chance[at] = (np.minimum(seen, before) + SMOOTHING * chance[at]) / (before + SMOOTHING)
        # The n-grams just read are the contexts of the next order.
        context[:] = 0
        context[at] = seen
        starts = begins[:-1]
        if order == 1:
            context[starts] = filter_counts(filter_bytes, np.array([_START | 1 << 56], np.uint64))[0]
    logs = np.log10(chance)
    logs[begins[:-1]] = 0
    return np.add.reduceat(logs, begins[:-1])


def _word_grams(tokens: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of all word n-grams, shortest first, and for each order the tokens at which they end."""
    first = np.flatnonzero(np.diff(texts, prepend=-1))
    depths = np.arange(len(tokens)) - first[texts]
    ends = [np.flatnonzero(depths >= order) for order in range(WORD_ORDER)]
    return np.concatenate([window_hashes(tokens, k + 1)[at - k] if len(at) else tokens[:0]
                           for k, at in enumerate(ends)]), ends


def _by_block(codes: np.ndarray, blocks: int) -> np.ndarray:
    """The hashes with their block on top, followed by the lower half, which tells the n-grams of a block apart."""
    block = (codes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    bits = blocks.bit_length()
    return block << np.uint64(64 - bits) | (codes & np.uint64(0xFFFFFFFF)) << np.uint64(32 - bits)


def _packed(values: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then all next bytes, and so on: small numbers compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _in_order(group: pa.Table) -> pa.Table:
    """The rows of a group in an order that does not depend on how they arrived."""
    return group.sort_by("key").combine_chunks()


def _ask(blocks: int):
    """The distinct word n-grams of a group of texts and their counts in training texts, block by block."""
    def run(group: pa.Table) -> pa.Table:
        group = _in_order(group)
        _, tokens, texts = _tokens(group["text"])
        codes, ends = _word_grams(tokens, texts)
        codes = _by_block(codes, blocks)
        trained = group["trained"].fill_null(False).to_numpy()[texts]
        order, starts = _sorted_runs(codes)
        counts = np.add.reduceat(np.concatenate([trained[at] for at in ends])[order].astype(np.uint32), starts)
        codes, bits = codes[order[starts]], blocks.bit_length()
        block = (codes >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        # Within a block the n-grams rise, so their steps are smaller numbers.
        codes = (codes >> np.uint64(32 - bits)).astype(np.uint32)
        packed = [pa.array([_packed(x) for x in values], pa.binary()) for values in (
            [np.diff(x, prepend=np.uint32(0)) for x in np.split(codes, cuts[1:])], np.split(counts, cuts[1:]))]
        part = pa.array(np.full(len(cuts), group["part"][0].as_py()), pa.int64())
        return pa.table([part, pa.array(block[cuts]), *packed], names=["part", "block", "codes", "counts"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Build one block of the word filter from the counts of all groups, and read every group's levels from it."""
    codes = [np.cumsum(_unpacked(x), dtype=np.uint32) for x in asked["codes"].to_pylist()]
    cuts = np.cumsum([len(x) for x in codes])[:-1]
    codes = np.concatenate(codes).astype(np.uint64)
    counts = np.concatenate([_unpacked(x) for x in asked["counts"].to_pylist()]).astype(np.uint64)
    ordered = np.sort(codes << np.uint64(32) | np.arange(len(codes), dtype=np.uint64))
    order = (ordered & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ordered >>= np.uint64(32)
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    codes, totals = ordered[starts], np.add.reduceat(counts[order], starts)
    known, levels = codes[totals > 0], _levels(totals[totals > 0])
    bits = 1 << max(10, int(levels.sum() * BITS_PER_LEVEL - 1).bit_length())
    filled = np.zeros(bits, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for probe in range(PROBES):
            filled[_bit_positions(known[levels >= level], level, probe, bits)] = True
    found = np.empty(len(order), np.uint8)
    found[order] = np.repeat(_filter_levels(np.packbits(filled), codes), np.diff(np.append(starts, len(order))))
    return pa.table([asked["part"], asked["block"], pa.array([x.tobytes() for x in np.split(found, cuts)], pa.binary())],
                    names=["part", "block", "levels"])


def _letter_chances(model: dict, words: Words, tokens: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The letter model's probability of some tokens of a batch.

    ``model`` remembers up to ``KNOWN_WORDS`` words between the groups that one worker scores.
    """
    known, chances = model.get("known", (np.zeros(1, np.uint64), np.zeros(1)))
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    out = chances[at]
    new = np.flatnonzero((known[at] != hashes) | (out == 0))
    if len(new):
        out[new] = 10.0 ** np.maximum(word_scores(model["letters"], *_letters(words, tokens[new])), -300)
        fresh = hashes[new], out[new]
        if len(known) + len(new) <= KNOWN_WORDS:
            fresh = np.append(known, fresh[0]), np.append(chances, fresh[1])
        order = np.argsort(fresh[0])
        model["known"] = fresh[0][order], fresh[1][order]
    return out


def _score(shared, blocks: int, total: float):
    def run(group: pa.Table, answers: pa.Table) -> pa.Table:
        model = shared.value
        head, head_counts = model["head"]
        group = _in_order(group)
        n = group.num_rows
        words, tokens, texts = _tokens(group["text"])
        order, starts = _sorted_runs(tokens)
        hashes, place, first = tokens[order[starts]], _places(order, starts), order[starts]
        in_head, base = np.zeros(len(hashes), bool), np.zeros(len(hashes))
        if len(head):
            at = np.minimum(np.searchsorted(head, hashes), len(head) - 1)
            in_head = head[at] == hashes
            base[in_head] = np.log10(head_counts[at[in_head]] + 1.0)

        codes, ends = _word_grams(tokens, texts)
        order, starts = _sorted_runs(_by_block(codes, blocks))
        levels = np.frombuffer(b"".join(answers.sort_by("block")["levels"].to_pylist()), np.uint8)
        seen = np.empty(len(codes))
        seen[order] = np.repeat(_middle_counts(levels.astype(np.int64)), np.diff(np.append(starts, len(codes))))
        seen = np.split(seen, np.cumsum([len(at) for at in ends])[:-1])
        letters_chance = _letter_chances(model, words, first, hashes)
        chance = (1 - LETTER_SHARE) * (seen[0] + 1) / total + LETTER_SHARE * letters_chance[place]
        context = seen[0]
        for at, count in zip(ends[1:], seen[1:]):
            before = context[at - 1]
            chance[at] = (np.minimum(count, before) + WORD_SMOOTHING * chance[at]) / (before + WORD_SMOOTHING)
            # The n-grams just read are the contexts of the next order.
            context = np.zeros(len(place))
            context[at] = count

        sums = [np.bincount(texts, weights, n) for weights in (
            np.ones(len(place)), in_head[place].astype(float), base[place], np.log10(chance))]
        rest = np.flatnonzero(~in_head[place])
        offsets = np.append(0, np.cumsum(np.bincount(texts[rest], minlength=n)))
        others = pa.ListArray.from_arrays(
            pa.array(offsets.astype(np.int32)), pa.array(hashes[place[rest]].view(np.int64)))
        row = (group["part"][0].as_py() << 32) + np.arange(n)
        return pa.table(
            [pa.array(row), group["doc_id"], group["trained"],
             pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]),
             pa.array(sums[3]), others],
            names=["row", "doc_id", "trained", "n_tokens", "n_head", "head_log", "score", "others"])

    return run


def language_model_scores(documents: DataFrame, trained: Column, head_words: int = HEAD_WORDS,
                          filter_bits: int = FILTER_BITS) -> DataFrame:
    """Score every text with a model of the rows for which ``trained`` is true.

    ``documents`` needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``, ``trained``,
    ``n_tokens`` (words and one end of text), ``n_known`` (tokens that training had), ``train_tokens``,
    ``base_score`` (log10 probability by exact word frequencies, each count raised by one) and ``score``
    (log10 probability by the model).  A NULL text is an empty one: only its end counts.
    ``head_words`` bounds the exact counts that are broadcast, ``filter_bits`` the size of the letter model.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", trained.alias("trained"))
    counts = stored(
        rows.where("trained").select("text").mapInArrow(_count_tokens, "is_gram boolean, code long, n long")
        .groupBy("is_gram", "code").agg(F.sum("n").alias("n")), "token-counts")
    vocabulary = counts.where("NOT is_gram").select("code", "n")
    grams = stored(_with_lower_orders(counts.where("is_gram").select("code", "n")), "letter-counts")
    band = F.floor(F.log2("n") * 8)
    bands = vocabulary.groupBy(band.alias("band")).agg(
        F.count("n").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least")).collect()
    n_tokens, n_words = sum(b["tokens"] for b in bands), sum(b["words"] for b in bands)
    # The lowest count at which all words that reach it still fit the broadcast.
    held, least = 0, 1 << 62
    for b in sorted(bands, key=lambda b: -b["band"]):
        held += b["words"]
        if held > head_words:
            break
        least = b["least"]
    head = vocabulary.where(F.col("n") >= least).toArrow()
    codes, numbers = head["code"].to_numpy().view(np.uint64), head["n"].to_numpy()
    order = np.argsort(codes)
    shared = spark.sparkContext.broadcast(
        {"head": (codes[order], numbers[order]), "letters": build_filter(grams, filter_bits)})

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = rows.withColumn("key", F.xxhash64("doc_id", "text")).withColumn(
        "part", F.pmod("key", F.lit(size // GROUP_BYTES + 1))).groupBy("part")
    blocks = size // BLOCK_BYTES + 1
    answers = groups.applyInArrow(
        _ask(blocks), "part long, block long, codes binary, counts binary"
    ).groupBy("block").applyInArrow(_answer, "part long, block long, levels binary")
    scored = stored(groups.cogroup(answers.groupBy("part")).applyInArrow(
        _score(shared, blocks, float(n_tokens + n_words + 1)),
        "row long, doc_id long, trained boolean, n_tokens long, n_head long, head_log double, score double, "
        "others array<long>"), "scores")
    rest = (
        scored.select("row", F.explode("others").alias("code"))
        .join(vocabulary.where(F.col("n") < least), "code")
        .groupBy("row").agg(F.count("n").alias("n_rest"), F.sum(F.log10(F.col("n") + 1)).alias("rest_log"))
    )
    scale = float(np.log10(n_tokens + float(n_words + 1)))
    return scored.drop("others").join(rest, "row", "left").select(
        "doc_id", "trained", "n_tokens",
        (F.col("n_head") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("head_log") + F.coalesce("rest_log", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        "score")

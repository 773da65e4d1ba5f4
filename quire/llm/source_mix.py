"""Mix sources to target weights, in DataFrame functions only.

Every source has a target number of words.  Targets are handed out as blocks of equal length by the
Sainte-Laguë method: each next block goes to the source with the highest quotient of its target and 1, 3, 5, ...
A source's blocks are handed on to its shards in the same way, so each shard has a whole number of blocks to give
and can be worked off alone.

Within a shard the documents stand in a seeded random order, one behind the other, cut into blocks.  A quota of
more than all blocks takes the shard as often as it fits; the blocks of the rest are chosen at equal steps
from a seeded start.  How many words a document gives follows from the place of its first and last word, so
no block is ever a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored

# Words of one block, and words of a shard, which one task puts in order.
BLOCK_WORDS = 16
SHARD_WORDS = 1 << 20
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Starts that the choice of blocks can have.
_STEPS = 1 << 16


def capped_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Share the sum of all ``size`` by weight, with no source above ``max_repeats`` times its size.

    ``sources`` has one row per source: ``source`` and ``size``.  Weights go round in source order, NULL last.  What a
    full source cannot take is shared among the others by weight.  In the order of size by weight,
    the sources that end up full come first, so one running sum finds them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    most = F.col("size") * max_repeats
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fuller = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, on = fuller.rowsBetween(Window.unboundedPreceding, -1), fuller.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    level = left / F.sum("weight").over(on)
    full = most <= level * F.col("weight")
    # The first source that is not full fixes the level for all that follow.
    levels = weighted.withColumns({"level": level, "full": full})
    shared = F.min(F.when(~F.col("full"), F.struct(most / F.col("weight"), "level"))).over(everything)["level"]
    return levels.withColumn("target", F.when(F.col("full"), most.cast("double")).otherwise(shared * F.col("weight"))).select(
        "source", "size", "target")


def highest_quotients(cells: DataFrame, seats: Column, group: list[str], order: list[str]) -> DataFrame:
    """Apportion whole seats to cells by highest quotients; adds ``quota``.

    ``cells`` has ``want``, a cell's share in seats, and ``most``, the seats it can take.  The seats of a group, by default
    all cells, go to ``want / 1, want / 3, want / 5, ...`` from the highest down; ``order`` settles ties.
    All quotients above a safe bound win without being listed; those near the last winner are few per cell.
    """
    own = Window.partitionBy(*group)
    cells = cells.withColumns({"_seats": seats, "_sum": F.sum("want").over(own), "_n": F.count("*").over(own)})
    # With the divisor d a cell gets round(want / d) seats, and all cells together differ by at most half a seat each.
    def at(divisor: Column) -> Column:
        return F.least(F.col("most"), F.floor(F.col("want") / divisor + 0.5))

    many = F.col("_seats") - F.col("_n") / 2 - 1
    sure = F.when(many > 0, at(F.col("_sum") / many)).otherwise(0).cast("long")
    possible = F.when(F.col("_sum") > 0, at(F.col("_sum") / (F.col("_seats") + F.col("_n") / 2 + 1))).otherwise(0).cast("long")
    cells = cells.withColumns({"_sure": sure, "_possible": F.greatest(sure, possible)})
    open_seats = F.col("_seats") - F.sum("_sure").over(own)
    cells = cells.withColumn("_open", open_seats)
    near = cells.where("_possible > _sure").select(
        *group, *[c for c in order if c not in group], "want", "_open",
        F.explode(F.sequence(F.col("_sure"), F.col("_possible") - 1)).alias("_k"))
    quotient = F.col("want") / (2 * F.col("_k") + 1)
    won = near.withColumn("_rank", F.row_number().over(
        own.orderBy(quotient.desc(), *[F.col(c).asc_nulls_last() for c in order], "_k"))).where("_rank <= _open")
    keys = list(dict.fromkeys([*group, *order]))
    won = won.groupBy(*keys).agg(F.count("*").alias("_won")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], "_won")
    same = [cells[k].eqNullSafe(won[f"_{k}"]) for k in keys]
    quota = F.col("_sure") + F.coalesce("_won", F.lit(0))
    joined = cells.join(won, same, "left").withColumn("quota", quota)
    return joined.select(*[c for c in joined.columns if not c.startswith("_")])


def _words_before(place: Column) -> Column:
    """Words that the mix takes from the first ``place`` words of a shard, each whole round left out.

    ``rest`` of ``blocks`` blocks are taken, at equal steps from ``start``.
    """
    def chosen(block: Column) -> Column:
        # Blocks taken among the first ``block`` ones.
        scaled = (block * F.col("rest") * _STEPS + F.col("start") * F.col("blocks")).cast("decimal(38,0)")
        return F.call_function("div", scaled, (F.col("blocks") * _STEPS).cast("decimal(20,0)"))

    block = F.floor(place / F.col("block_words"))
    return chosen(block) * F.col("block_words") + (chosen(block + 1) - chosen(block)) * (place % F.col("block_words"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """How many words of each document a mix with weighted sources takes, repeats counted.

    ``documents`` needs ``doc_id``, ``text`` and ``source``.  Words are runs without white space; a NULL text has none.
    The mix is as long as all documents together.  ``weights`` go round over the sources in code point order, NULL
    last, as a source of its own.  No document is taken more than ``max_repeats`` times.  Returns one row
    per input row: ``doc_id``, ``size``, ``source_size``, ``target`` (words wanted of the source) and
    ``taken``.  A source's taken words miss its target by about one block for itself and one per shard.
    Runs agree, whatever the order of rows.  Rows that repeat a doc_id are documents of their own.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = stored(documents.select(
        "doc_id", F.col("source").cast("string").alias("source"), draw.alias("draw"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")

    sources = sized.groupBy("source").agg(F.sum("size").alias("size"))
    targets = capped_targets(sources, weights, max_repeats).withColumn(
        "shards", F.ceil(F.greatest("size", F.lit(1)) / shard_words))
    targets = stored(targets.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target", "shards"),
                     "targets")
    dealt = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod("draw", "shards")).drop("of")

    blocks = F.ceil(F.sum("size") / block_words)
    shards = dealt.groupBy("source", "shard", "source_size", "target").agg(blocks.alias("blocks"))
    # The block at a shard's end may be short, so wants are in the source's own blocks.
    per_source = shards.groupBy("source", "source_size", "target").agg(F.sum("blocks").alias("blocks"))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("blocks")).otherwise(0.0)
    per_source = per_source.select("source", wanted.alias("want"), (F.col("blocks") * max_repeats).alias("most"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    quotas = highest_quotients(per_source, F.round(F.sum("want").over(everything)).cast("long"), [], ["source"])
    quotas = quotas.select(F.col("source").alias("of"), F.col("quota").alias("source_quota"))
    shards = shards.join(quotas, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "shard", "blocks", (F.col("blocks") * max_repeats).alias("most"), "source_quota",
        (F.col("source_quota") * F.col("blocks")
         / F.greatest(F.sum("blocks").over(Window.partitionBy("source")), F.lit(1))).alias("want"))
    shards = highest_quotients(shards, F.col("source_quota"), ["source"], ["source", "shard"])
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.lit(_STEPS))
    shards = stored(shards.select(
        F.col("source").alias("of"), F.col("shard").alias("part"), "blocks", F.lit(block_words).alias("block_words"),
        F.when(F.col("blocks") > 0, F.floor(F.col("quota") / F.col("blocks"))).otherwise(0).alias("rounds"),
        F.when(F.col("blocks") > 0, F.col("quota") % F.col("blocks")).otherwise(0).alias("rest"), start.alias("start")),
        "quotas")

    line = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("end", end).join(
        shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
    extra = F.when(F.col("size") > 0, _words_before(F.col("end")) - _words_before(F.col("end") - F.col("size"))).otherwise(0)
    return placed.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("rounds") + extra).cast("long").alias("taken"))

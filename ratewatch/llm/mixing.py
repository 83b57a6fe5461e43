"""Mixing sources to target weights, block by block.

The words of each source stand end to end, cut into blocks of BLOCK words.  The
mix is a row of slots, SHARD of them to an output shard, each taking one block.
How many slots a source gets follows from its target; which slots they are is a
random deal, so each shard's source counts are a multinomial draw that keeps
the overall totals.  The slots of a source take its blocks through a
pseudorandom permutation, and go through all of them before any comes again.
Everything depends on the rows' content alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.llm.ranks import running_total
from ratewatch.llm.scratch import Scratch

BLOCK = 64
SHARD = 4096
#: How often a source may be repeated.
REPEATS = 3
SPACES = " \t\n\v\f\r"
ROUNDS = 24


def word_count(text: str) -> Column:
    """Runs of characters other than SPACES; 0 for a null."""
    trimmed = F.btrim(F.col(text), F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, f"[{SPACES}]+"))).otherwise(0).cast("bigint")


def shuffled(index: Column, n: Column, seed: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. n - 1 puts `index`: a swap-or-not shuffle.

    Each round pairs x with key - x and swaps both or neither.
    """

    def swap(x: Column, step: Column) -> Column:
        other = F.pmod(F.xxhash64(seed, step) - x, n)
        return F.when(F.xxhash64(seed, step, F.greatest(x, other)) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), index.cast("bigint"), swap)


def targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """(source, source_size, target) for a table with one row per source.

    Sources in code-point order, null last, weigh `weights` in turn and share all words.  No source gets over
    REPEATS times its size; the rest goes to the others by weight.  That is a common level, times the weight, cut off
    at each source's limit: the highest level that any number of the tightest sources at their limits leaves.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))).cast("int") + 1)
    limit = REPEATS * F.col("source_size")
    tightest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    taken = F.coalesce(F.sum(limit).over(tightest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(tightest.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = sizes.withColumn("weight", weight).withColumn("level", (F.sum("source_size").over(everything) - taken) / open_weight)
    return levels.select("source", "source_size", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def deal(sources: DataFrame, seed: int) -> DataFrame:
    """The slots of the mix: (source, block, shard, slot)."""
    blocks = F.ceil(F.col("source_size") / BLOCK)
    quota = F.round(F.col("target") * blocks / F.col("source_size")).cast("bigint")
    filled = sources.where(F.col("source_size") > 0).select("source", blocks.alias("blocks"), F.least(quota, REPEATS * blocks).alias("quota"))
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    placed = filled.select("*", F.coalesce(F.sum("quota").over(before), F.lit(0)).alias("first"), F.sum("quota").over(Window.partitionBy()).alias("slots"))
    # by number, as few rows stand for many slots and would else be gathered in one partition
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = placed.where("quota > 0").withColumn("run", F.explode(F.expr(f"sequence(0L, (quota - 1) div {SHARD})"))).repartition(tasks, "source", "run")
    turns = runs.withColumn("turn", F.explode(F.expr(f"sequence(run * {SHARD}, least((run + 1) * {SHARD}, quota) - 1)")))
    slot = shuffled(F.col("first") + F.col("turn"), F.col("slots"), F.lit(seed))
    block = shuffled(F.col("turn") % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source"))
    return turns.select("source", block.alias("block"), slot.alias("slot")).withColumn("shard", F.expr(f"slot div {SHARD}"))


def mix(documents: DataFrame, seed: int = 1, text: str = "text", key: str = "doc_id", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """What the mix takes of each document, and its slots.

    The first table has a row per document: key, mark (a hash of its text), size and source_size in words, target (the words
    its source should get), taken (the words taken of it, repeats counted) and pieces, an array of (start, n, uses):
    n words from start on are taken `uses` times.  The second is that of `deal`.  A null or empty text has no words
    and nothing taken.  Repeated rows count each.  Other columns are not read.
    """
    scratch = Scratch(documents.sparkSession)
    sized = documents.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"), F.xxhash64(text).alias("mark"))
    sized = scratch.store("sizes", sized.withColumn("row", F.monotonically_increasing_id()))
    sources = scratch.store("sources", targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    slots = scratch.store("slots", deal(sources, seed))

    placed = running_total(sized, "source", ["key", "mark"], F.col("size"), "start")
    spread = placed.where("size > 0").withColumn("block", F.explode(F.expr(f"sequence(start div {BLOCK}, (start + size - 1) div {BLOCK})")))
    first, last = F.greatest("start", F.col("block") * BLOCK), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK)
    parts = spread.select("row", "source", "block", (first - F.col("start")).alias("start"), (last - first).alias("n"))
    uses = slots.groupBy(F.col("source").alias("_source"), F.col("block").alias("_block")).agg(F.count("*").alias("uses"))
    used = parts.join(uses, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    taken = used.groupBy("row").agg(F.sum(F.col("n") * F.col("uses")).alias("taken"), F.array_sort(F.collect_list(F.struct("start", "n", "uses"))).alias("pieces"))

    known = sources.select(F.col("source").alias("_source"), "source_size", "target")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "row", "left")
    return rows.select(F.col("key").alias(key), "mark", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "pieces"), slots


def mixed_documents(documents: DataFrame, seed: int = 1, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mix as documents, with the same columns: what is taken of a document once, then what is taken twice, and so on.

    A document taken whole keeps its text as it is.  Of others each unbroken run of taken words is a row of its own, with
    the white space that follows them, so no text continues across a gap.  Documents nothing is taken of are left out.
    """
    taken, _ = mix(documents, seed, text, key, source)
    found = taken.where("taken > 0").select(F.col(key).alias("_key"), F.col("mark").alias("_mark"), F.col("size").alias("_size"), "pieces").dropDuplicates(["_key", "_mark"])
    turns = found.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.array_max("pieces.uses").cast("int"))))
    turns = turns.withColumn("_held", F.filter("pieces", lambda piece: piece["uses"] >= F.col("_turn"))).drop("pieces")
    # a run starts where no piece ends, and ends where none starts
    starts, ends = F.col("_held.start"), F.transform("_held", lambda piece: piece["start"] + piece["n"])
    turns = turns.select("_key", "_mark", "_size", F.arrays_zip(F.array_except(starts, ends).alias("start"), F.array_except(ends, starts).alias("end")).alias("_runs"))
    own, runs = documents[text], turns["_runs"]
    rows = documents.join(turns, documents[key].eqNullSafe(turns["_key"]) & (F.xxhash64(own) == turns["_mark"]))
    # cut before each word, so that white space stays with the word it follows
    words = F.split(F.ltrim(own, F.lit(SPACES)), f"(?<=[{SPACES}])(?=[^{SPACES}])")
    cut = lambda words: F.transform(runs, lambda run: F.array_join(F.slice(words, (run["start"] + 1).cast("int"), (run["end"] - run["start"]).cast("int")), ""))
    # as the one element of an array, the words are split once for all runs
    parts = F.flatten(F.transform(F.array(words), cut))
    whole = (runs[0]["start"] == 0) & (runs[0]["end"] == turns["_size"])
    return rows.select(*[F.explode(F.when(whole, F.array(own)).otherwise(parts)).alias(c) if c == text else documents[c] for c in documents.columns])

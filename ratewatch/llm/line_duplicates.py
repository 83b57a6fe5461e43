"""Lines that repeat an earlier line of the corpus, give or take a few edits.

Lines within EDITS edits are found by a segment join.  Cut into EDITS + 1
segments, a line keeps at least one of them unchanged in any such variant, and
only a few places of the variant can hold it, depending on the two lengths.  So
each line is indexed under its segments and probes for those of lines of its own
length or a little less.  What meets is verified with a banded edit distance.

Where many lines share a segment, they don't all meet.  One of them, the hub,
stands for the rest: an edit changes GRAM runs of GRAM characters at most, so two
lines within EDITS edits either share one of the rarest runs that they have more
often than the hub, or both have hardly any such run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.llm.scratch import Scratch

EDITS = 2
#: Shorter lines only repeat lines equal to them: edits would soon make another line of them.
LEAST = 24
#: Lines up to which all that share a segment meet.
CROWD = 32
#: Characters in the runs that tell the lines of a crowd apart.
GRAM = 2
#: The most line ids sent to every executor (8 bytes each).
SENT = 1_000_000


def _cut(length: Column, i: int) -> Column:
    """Where segment i of a line of this length begins (from 0)."""
    return F.floor(length * i / (EDITS + 1)).cast("int")


def index_keys(line: Column, length: Column) -> Column:
    """A line's own segments, each hashed with its number and the line's length."""
    keys = [F.xxhash64(length, F.lit(i), F.substring(line, _cut(length, i) + 1, _cut(length, i + 1) - _cut(length, i))) for i in range(EDITS + 1)]
    return F.array(*keys)


def probe_keys(line: Column, length: Column) -> Column:
    """What the segments of a line within EDITS edits and no longer than this one can be, hashed alike.

    Of all matching segments one has as many edits before it as segments, and the rest after it; so its shift is
    bounded from both ends.
    """
    keys = []
    for less in range(EDITS + 1):
        other = length - less
        for i in range(EDITS + 1):
            for shift in range(max(-i, less - (EDITS - i)), min(i, less + EDITS - i) + 1):
                start = _cut(other, i)
                piece = F.substring(line, start + shift + 1, _cut(other, i + 1) - start)
                keys.append(F.when(start + shift >= 0, F.xxhash64(other, F.lit(i), piece)))
    return F.array_compact(F.array(*keys))


def _lines(documents: DataFrame, text: str, key: str) -> DataFrame:
    """Every line with a character other than white space: its place and two hashes that tell it from all others."""
    lines = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"), F.posexplode(F.split(F.col(text), "\n")).alias("at", "line"))
    place = F.struct(F.col("key").isNull().alias("last"), "key", "mark", "at").alias("place")
    return lines.where(F.col("line").rlike(r"\S")).select(place, F.xxhash64("line").alias("id"), F.hash("line").alias("more"), "line")


def _crowd_pairs(crowds: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (id, by) that hold all lines within EDITS edits of one another in a crowd; `crowds` has each line (by) with its hub (id)."""
    members = crowds.select(F.col("id").alias("hub"), F.col("by").alias("id"))
    runs = F.regexp_extract_all("line", F.lit(f"(?s)(?=(.{{{GRAM}}}))."), F.lit(1))
    runs = texts.join(members.select("id").distinct(), "id", "left_semi").select("id", F.explode(runs).alias("run")).groupBy("id", "run").agg(F.count("*").alias("n"))
    # a run that a line has several times counts once for each time
    runs = runs.select("id", "run", F.explode(F.sequence(F.lit(1).cast("bigint"), "n")).alias("time"))
    runs = runs.groupBy("id").agg(F.collect_list(F.xxhash64("run", "time")).alias("runs"))
    both = members.join(runs, "id").join(runs.select(F.col("id").alias("hub"), F.col("runs").alias("known")), "hub")
    extra = both.select("hub", "id", F.explode(F.array_except("runs", "known")).alias("run"))
    extra = extra.withColumn("lines", F.count("*").over(Window.partitionBy("hub", "run")))
    most = GRAM * EDITS  # runs of one line that another within EDITS edits can lack
    own = extra.groupBy("hub", "id").agg(F.array_sort(F.collect_list(F.struct("lines", "run"))).alias("own"))
    rare = own.select("hub", "id", F.inline(F.slice("own", 1, most + 1))).where("lines > 1").select("hub", "id", "run")
    few = members.join(own.where(F.size("own") > most).select("hub", "id"), ["hub", "id"], "left_anti").withColumn("run", F.lit(None).cast("bigint"))
    meet = rare.unionByName(few).select(F.xxhash64("hub", "run").alias("k"), "id")
    return meet.join(meet.withColumnRenamed("id", "by"), "k").where("id < by").select("id", "by").distinct()


def near_lines(distinct: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (id, by) of different lines within EDITS edits, from a stored table with id, length and line."""
    long = distinct.where(F.col("length") >= LEAST)
    index = long.select("id", F.explode(index_keys(F.col("line"), F.col("length"))).alias("k"))
    alike = Window.partitionBy("k")
    index = index.select("id", "k", (F.count("*").over(alike) > CROWD).alias("crowd"), F.min("id").over(alike).alias("hub")).where("NOT crowd OR id = hub")
    probes = long.select(F.col("id").alias("by"), F.explode(F.array_distinct(probe_keys(F.col("line"), F.col("length")))).alias("k"))
    met = scratch.store("met", index.join(probes, "k").where("crowd OR id <> by").select("id", "by", "crowd").distinct())
    wanted = met.select("id").unionByName(met.select(F.col("by").alias("id"))).distinct()
    # few lines meet another, so their ids are sent round instead of all texts, as long as they are few enough
    if wanted.count() <= SENT:
        wanted = F.broadcast(wanted)
    texts = scratch.store("texts", long.join(wanted, "id").select("id", "line"))
    close = scratch.store("close", met.where("NOT crowd").select("id", "by").unionByName(_crowd_pairs(met.where("crowd"), texts)))
    pairs = close.join(texts, "id").join(texts.select(F.col("id").alias("by"), F.col("line").alias("other")), "by")
    return pairs.where(F.levenshtein("line", "other", EDITS) >= 0).select("id", "by")


def repeats(near: DataFrame, scratch: Scratch) -> DataFrame:
    """The lines (id) within EDITS edits of an earlier one that stays, from pairs (id, by) with `by` the earlier one.

    Each round settles the lines without an undecided earlier one: they stay, and the lines near them go.
    """
    pairs = scratch.store("pairs-0", near.distinct())
    gone, step = pairs.select("id").limit(0), 0
    while not pairs.isEmpty():
        stay = pairs.select("by").distinct().join(pairs.select(F.col("id").alias("by")).distinct(), "by", "left_anti")
        now = scratch.store(f"gone-{step}", pairs.join(stay, "by").select("id").distinct())
        gone = gone.unionByName(now)
        rest = pairs.join(now, "id", "left_anti").join(now.select(F.col("id").alias("by")), "by", "left_anti")
        pairs = scratch.store(f"pairs-{step + 1}", rest.select("id", "by"))
        scratch.drop(f"pairs-{step}")
        step += 1
    return gone


def without_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without lines that repeat an earlier one; two columns are added or replaced, n_lines and n_dropped.

    Lines stand in the order of `key` (null last) and of their texts.  A line goes if an equal line comes earlier, or
    one within EDITS edits that stays itself, if both have LEAST characters.  Blank lines stay and are not counted.  A null text stays
    null.  Rows that repeat both key and text all keep the lines that the first of them keeps.
    """
    scratch = Scratch(documents.sparkSession)
    lines = _lines(documents, text, key)
    distinct = lines.groupBy("id", "more").agg(F.min("place").alias("first"), F.min("line").alias("line"))
    distinct = scratch.store("distinct", distinct.withColumn("length", F.length("line")))
    firsts = distinct.select("id", "first")
    near = near_lines(distinct, scratch).join(firsts, "id").join(firsts.select(F.col("id").alias("by"), F.col("first").alias("other")), "by")
    ahead = F.struct("first", "id") < F.struct("other", "by")
    later = repeats(near.select(F.when(ahead, F.col("by")).otherwise(F.col("id")).alias("id"), F.when(ahead, F.col("id")).otherwise(F.col("by")).alias("by")), scratch)
    known = distinct.select("id", "more", "first").join(later.withColumn("later", F.lit(True)), "id", "left")
    judged = lines.drop("line").join(known, ["id", "more"])
    dropped = F.collect_list(F.when(F.col("later").isNotNull() | (F.col("place") != F.col("first")), F.col("place.at")))
    dropped = judged.groupBy("place.key", "place.mark").agg(F.count("*").alias("n_lines"), dropped.alias("dropped"))
    dropped = scratch.store("dropped", dropped.withColumnRenamed("key", "_key"))
    scratch.drop("met", "close", "texts", "distinct")

    own, gone = documents[text], dropped["dropped"]
    rows = documents.join(dropped, documents[key].eqNullSafe(dropped["_key"]) & (F.xxhash64(own) == dropped["mark"]), "left")
    held = F.filter(F.split(own, "\n"), lambda line, at: ~F.array_contains(gone, at))
    kept = F.when(F.size(gone) > 0, F.array_join(held, "\n")).otherwise(own)
    counts = F.coalesce(dropped["n_lines"], F.lit(0)).alias("n_lines"), F.coalesce(F.size(gone), F.lit(0)).alias("n_dropped")
    return rows.select(*[kept.alias(c) if c == text else documents[c] for c in documents.columns if c not in ("n_lines", "n_dropped")], *counts)

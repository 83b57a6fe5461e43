"""Links between similar sets that share buckets, without comparing all pairs of a bucket.

Sets are linked if they have at least a given share of their union in common.
Of each bucket one set, the hub, is compared with all others (a star).  What the
star leaves open shrinks fast, because of what follows from the distances to
the hub.  Let a and x be in a bucket and not both linked with its hub h:

* If a and x are linked, they have a certain number of elements in common.  At
  most min(|a & h|, |x & h|) of these are in h, so the rest, their share, is
  outside h.
* Sets with k elements outside h that share at least s of them also share one of
  the first k - s + 1 of each, in any order that is the same for both.  Here the
  elements that the fewest members of the star have come first.

So the next buckets hold the members of a star that share one of those elements,
and one more bucket holds those that need share none.  Most changes are a copy's
own, so a family of changed copies falls apart after one star, also where the hub
lacks something that all others have.  Buckets whose members are all linked with
one hub are done.  Hubs are taken in one fixed order, so the search ends; groups
that stay are compared pairwise once they are few for their depth.  No link
between sets that share a first bucket is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.llm.scratch import Scratch

#: Members up to which a bucket is compared pairwise, from the second step on; four times as many at each further step.
PAIRWISE = 24


def shared_buckets(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """The (bucket, id) of buckets with several ids, with each id's weight: how many members all its buckets have."""
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    several = scratch.store("several", entries.join(sizes, "bucket").select("bucket", "id", "members"))
    weights = several.groupBy("id").agg(F.sum("members").alias("weight"))
    return scratch.store("shared", several.join(weights, "id").select("bucket", "id", "weight"))


def open_buckets(entries: DataFrame) -> DataFrame:
    """(bucket, members, hub) of the buckets that still need comparing; of those with the same members, one."""
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.max(F.struct("weight", "id")).alias("hub"),
        F.min("near").alias("done"),
        F.sum(F.hash("id", "near")).alias("mark"),
        F.sum(F.hash("near", "id")).alias("more"),
    )
    return buckets.where("members > 1 AND NOT done").groupBy("members", "hub", "mark", "more").agg(F.min("bucket").alias("bucket")).select("bucket", "members", "hub")


def _pairs(entries: DataFrame, pairwise: int) -> DataFrame:
    """(a, b, star): members to compare, b before a in the order of hubs; star where b is the hub of a whole bucket."""
    rank = F.struct("weight", "id")
    rows = entries.join(open_buckets(entries), "bucket")
    stars = rows.where((F.col("members") > pairwise) & (F.col("id") != F.col("hub.id")))
    stars = stars.select(F.col("id").alias("a"), F.col("hub.id").alias("b"), F.lit(True).alias("star"))
    if pairwise < 2:
        return stars.distinct()
    few = rows.where(F.col("members") <= pairwise).select("bucket", "id", "weight", "near")
    others = few.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("id", "weight", "near")])
    other = F.struct(F.col("other_weight").alias("weight"), F.col("other_id").alias("id"))
    few = few.join(others, "bucket").where((rank < other) & ~(F.col("near") & F.col("other_near")))
    few = few.select(F.col("id").alias("a"), F.col("other_id").alias("b"), F.lit(False).alias("star"))
    return stars.unionByName(few).groupBy("a", "b").agg(F.max("star").alias("star"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each pair with what a and b have in common, and the elements of a outside b if b is a hub."""
    left = sets.select(F.col("id").alias("a"), "weight", F.col("items").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", "star", "weight", F.size("of_a").alias("n"), F.size("of_b").alias("n_b"), F.array_except("of_a", "of_b").alias("outside")
    )
    common = F.col("n") - F.size("outside")
    return both.select(
        "a", "b", "star", "weight", "n", common.alias("common"),
        (common * 100 >= (F.col("n") + F.col("n_b") - common) * percent).alias("linked"),
        F.when(F.col("star"), F.col("outside")).alias("outside"),
    )


def _next(compared: DataFrame, percent: int) -> DataFrame:
    """The buckets that stars leave open."""
    stars, both = compared.where("star"), 100 + percent
    hubs = stars.groupBy("b").agg(
        F.count("*").alias("members"),
        F.min("linked").alias("done"),
        F.min("n").alias("least"),
        F.max(F.when(~F.col("linked"), both * F.col("common") - percent * F.col("n"))).alias("most"),
    )
    # what a shares outside the hub, at least, with a set it is linked with, unless the hub is linked with both
    near = f"ceil(({percent} * n - most) / {both})"
    far = f"ceil({percent} * (n + greatest(least, ceil({percent} * n / 100))) / {both}) - common"
    rows = stars.join(hubs.where("members > 1 AND NOT done").select("b", "least", "most"), "b")
    rows = rows.withColumn("share", F.expr(f"if(linked, {near}, {far})")).withColumn("k", F.size("outside"))
    member = [F.col("a").alias("id"), "weight", F.col("linked").alias("near")]

    items = rows.where("k >= share").select("a", "b", F.explode("outside").alias("item")).select("a", "b", F.xxhash64("b", "item").alias("bucket"))
    items = items.withColumn("members", F.count("*").over(Window.partitionBy("bucket"))).where("members > 1")
    shared = items.groupBy("a", "b").agg(F.array_sort(F.collect_list(F.struct("members", "bucket"))).alias("shared"))
    # the elements that no other member has come before these
    first = F.expr("slice(shared.bucket, 1, int(greatest(0, size(shared) - greatest(share, 1) + 1)))")
    outside = rows.join(shared, ["a", "b"]).select(F.explode(first).alias("bucket"), *member)
    return outside.unionByName(rows.where("share <= 0").select(F.xxhash64("b").alias("bucket"), *member))


def links(entries: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all sets which links between members of a bucket connect.

    `entries` has bucket, id and weight (see shared_buckets), `sets` has id,
    weight and items: distinct bigints in an order that is the same everywhere.
    """
    entries, step, found = entries.withColumn("near", F.lit(False)), 0, []
    while True:
        pairs = _pairs(entries, PAIRWISE * 4 ** (step - 1) if step else 0)
        compared = scratch.store(f"compared-{step}", _compared(pairs, sets, percent))
        found.append(compared.where("linked").select("a", "b"))
        if compared.where("star").isEmpty():
            break
        step += 1
        entries = scratch.store(f"entries-{step}", _next(compared, percent))
        if step > 1:
            scratch.drop(f"entries-{step - 1}")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out

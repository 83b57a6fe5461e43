"""Links to targets that are gone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.sources.sinks import materialize

#: Statuses of a target that is not there: not found, and gone for good.
MISSING = (404, 410)


def broken_links(requests: DataFrame) -> DataFrame:
    """Per referrer and url with a dead hit: hits, clients, the last hit, and whether the target is still missing.

    requests: partition, offset, record_time, ip, url, status, referrer.  The
    newest request to a url, wherever it came from, tells whether it is missing.
    Requests are first counted per link and client, so that neither a popular
    target nor a popular link is as large as its traffic.
    """
    dead = F.col("status").isin(*MISSING) & (F.col("url") != "") & ~F.col("referrer").isin("", "-")
    newest = F.max(F.struct("record_time", "partition", "offset", "status")).alias("newest")
    link = [F.when(dead, F.col(c)).alias(c) for c in ("referrer", "ip")]
    counted = requests.groupBy("url", *link).agg(F.count("*").alias("hits"), F.max("record_time").alias("last_hit"), newest)
    counted = materialize(counted)
    links = counted.where("referrer IS NOT NULL").groupBy("referrer", "url")
    links = links.agg(F.sum("hits").alias("hits"), F.count("*").alias("clients"), F.max("last_hit").alias("last_hit"))
    state = counted.groupBy("url").agg(F.max("newest").alias("newest")).select("url", F.col("newest.status").isin(*MISSING).alias("still_missing"))
    return links.join(state, "url").select("referrer", "url", "hits", "clients", "last_hit", "still_missing")

"""What visitors ran into: broken links, and targets whose errors end visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.operators import links, visits
from ratewatch.plans.common import TIMED_INPUT, requests, timed_requests


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages that link to missing targets, how many visitors ran into each link, and whether it is still broken."""
    return links.broken_links(requests(spark, data_dir, keep=["record_time", "ip", "url", "status", "referrer"]))


def visits_lost_to_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a visit ends at a target after an error there, compared with visits where it worked."""
    return visits.exits_after_errors(timed_requests(spark, data_dir, keep=TIMED_INPUT))

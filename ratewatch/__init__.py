"""ratewatch: HTTP access-log error-rate analytics and alerting on Spark.

Raw access-log records (from a Kafka topic or a table holding its records) are
parsed into typed requests, turned into error statistics overall, per client and
per target, judged against threshold policies to raise severity-graded alerts,
ranked, calibrated from history and backtested.  Everything is expressed with
built-in DataFrame and Structured Streaming operations.
"""

__version__ = "0.1.0"

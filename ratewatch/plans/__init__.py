"""Named jobs over a folder of tables: each takes (spark, data_dir, **parameters).

data_dir holds the tables as <name>.parquet: log_records (the access-log topic),
alert_records (the alert topic) and policy_files (threshold policy versions).
"""

"""DataFrame operators: parsing, statistics, detection, ranking, calibration, alert topics."""

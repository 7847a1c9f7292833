"""Company quality-reporting jobs on Spark: form rollups, roster matching and report exports."""

"""Row-level formulas, built as Spark SQL expression strings."""

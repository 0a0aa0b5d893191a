"""DataFrame-in, DataFrame-out operators. None of them collects rows to the driver except
small, bounded summaries (one row per partition bucket or per report)."""

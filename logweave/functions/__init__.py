"""Column expressions: the log-line parser, word tokens and time buckets."""

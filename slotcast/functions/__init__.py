"""Row-level expressions: SQL helpers, the formula catalogue and target transforms."""

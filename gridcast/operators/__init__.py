"""DataFrame-to-DataFrame operators: summaries, audits, series, splits, models, metrics."""

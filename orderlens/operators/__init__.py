"""DataFrame-to-DataFrame operators: aggregates, windows, preparation, models, metrics."""

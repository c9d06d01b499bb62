"""DataFrame-in, DataFrame-out operators of the outbox pipeline."""

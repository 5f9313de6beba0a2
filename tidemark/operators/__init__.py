"""DataFrame-in, DataFrame-out operators of the change-event pipeline."""

"""DataFrame-in, DataFrame-out operators. Each processes all runs and datasets in its input at once."""

"""Models fitted on the tables. Spark aggregates the data so that NumPy only receives inputs of bounded size."""

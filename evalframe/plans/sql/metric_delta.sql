SELECT * FROM ${metric_deltas}

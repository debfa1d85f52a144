SELECT * FROM ${archived_metrics}

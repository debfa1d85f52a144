SELECT * FROM ${case_scores}

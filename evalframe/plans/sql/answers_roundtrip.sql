SELECT * EXCLUDE (row_id) FROM baseline_answers

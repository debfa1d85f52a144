SELECT run_id, idx, row_id, question
FROM baseline_answers
ANTI JOIN ${entries} USING (run_id, idx)

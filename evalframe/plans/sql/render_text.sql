SELECT run_id, row_id, split, ${training_text} AS text
FROM eval_runs
JOIN chat_templates USING (model)
JOIN ${answered_rows} USING (dataset_id)
WHERE split IN ('train', 'validation')

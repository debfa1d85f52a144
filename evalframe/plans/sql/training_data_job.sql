SELECT run_id, row_id, split,
       row_number() OVER (PARTITION BY run_id, split
                          ORDER BY if(split = 'train', md5('42:' || row_id), ''), row_id) - 1 AS row_position,
       ${training_text} AS text
FROM eval_runs
JOIN chat_templates USING (model)
JOIN ${answered_rows} USING (dataset_id)
WHERE split IN ('train', 'validation')

SELECT run_id, row_id, split,
       [{role: 'user', content: ${user_content}}, {role: 'model', content: trim(answer, ${white_space})}] AS messages
FROM eval_runs
JOIN ${answered_rows} USING (dataset_id)
WHERE split IN ('train', 'validation')

SELECT run_id, idx,
       CASE WHEN model IS NULL THEN 'no_run' WHEN user_marker IS NULL THEN 'no_template'
            WHEN question IS NULL THEN 'no_question' ELSE 'ok' END AS status,
       ${prompt} AS prompt
FROM baseline_answers
LEFT JOIN eval_runs USING (run_id)
LEFT JOIN chat_templates USING (model)

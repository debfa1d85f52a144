SELECT run_id AS archive_id, row_number() OVER (PARTITION BY run_id ORDER BY baseline_answers.idx) - 1 AS idx,
       question, expected_answer, generated_answer,
       CASE WHEN context_list IS NULL THEN context END AS context, context_list,
       [{metric: item.metric, score: printf('%.3f', item.score)::DOUBLE} FOR item IN coalesce(scores, [])] AS scores
FROM baseline_answers
SEMI JOIN eval_runs USING (run_id)
LEFT JOIN (FROM ${case_scores} WHERE stage = 'base') USING (run_id, idx)

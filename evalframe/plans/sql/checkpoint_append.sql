SELECT run_id, idx, left(coalesce(question, ''), 100) AS question,
       [{metric: item.metric, score: printf('%.3f', item.score)::DOUBLE} FOR item IN scores] AS scores
FROM baseline_answers
JOIN ${case_scores} USING (run_id, idx)
WHERE stage = 'base'

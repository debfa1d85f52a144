SELECT row_id, dataset_id, category, first(baseline_answers.question ORDER BY run_id, idx) AS question,
       count(DISTINCT run_id) AS n_runs, avg(score) AS avg_score, max(score) AS best_score
FROM ${current_scores}
JOIN baseline_answers USING (run_id, idx)
LEFT JOIN qa_rows USING (row_id)
WHERE metric = 'Correctness' AND stage = 'post' AND score IS NOT NULL
GROUP BY ALL
HAVING n_runs >= 2 AND best_score < 0.7

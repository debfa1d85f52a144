SELECT run_id, coalesce(category, 'unknown') AS category, ${stage_figures},
       if(abs(post_avg - base_avg) <= 1e-9, 0, post_avg - base_avg) AS avg_score_change
FROM ${current_scores}
JOIN baseline_answers USING (run_id, idx)
LEFT JOIN qa_rows USING (row_id)
WHERE metric = 'Correctness' AND stage IN ('base', 'post') AND score IS NOT NULL
GROUP BY 1, 2

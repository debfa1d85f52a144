SELECT run_id, dataset_id, judge, model,
       row_number() OVER (PARTITION BY dataset_id, judge ORDER BY round(post_avg, 9) DESC, run_id) AS place,
       n_post, post_avg, if(abs(post_avg - base_avg) <= 1e-9, 0, post_avg - base_avg) AS gain, best_eval_loss
FROM eval_runs
JOIN ${run_correctness} USING (run_id)
LEFT JOIN ${best_checkpoints} USING (run_id)
WHERE n_post > 0

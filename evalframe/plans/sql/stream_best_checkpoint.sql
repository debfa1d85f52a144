SELECT run_id, max(step) AS last_step, NOT isfinite(arg_max(eval_loss, step)) AS diverged, best_step, best_eval_loss,
       CASE WHEN best_step IS NOT NULL THEN count(*) FILTER (step > best_step) END AS n_since_best
FROM ${checkpoints}
LEFT JOIN ${best_checkpoints} USING (run_id)
GROUP BY run_id, best_step, best_eval_loss

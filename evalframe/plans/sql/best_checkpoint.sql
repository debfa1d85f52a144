SELECT run_id, count(*) AS n_checkpoints, best_step, best_eval_loss,
       list_sort(list(step ORDER BY step = best_step DESC, step DESC)[:3]) AS kept_steps
FROM ${checkpoints}
LEFT JOIN ${best_checkpoints} USING (run_id)
GROUP BY ALL

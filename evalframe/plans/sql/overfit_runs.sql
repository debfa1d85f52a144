WITH points AS (
    SELECT run_id, step, arg_max(loss, log_id) AS training, arg_max(eval_loss, log_id) AS validation
    FROM trainer_log GROUP BY ALL
    HAVING isfinite(training) AND isfinite(validation))
SELECT run_id, count(*) AS n_points, first(step ORDER BY validation, step) AS best_step, max(step) AS last_step,
       arg_max(validation, step) - min(validation) AS eval_loss_rise,
       first(training ORDER BY validation, step) - arg_max(training, step) AS train_loss_fall,
       arg_max(validation - training, step) AS final_gap,
       eval_loss_rise > 0 AND train_loss_fall > 0 AS overfit
FROM points
GROUP BY run_id

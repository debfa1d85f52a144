(SELECT run_id, step, arg_max(eval_loss, log_id) AS eval_loss
 FROM trainer_log WHERE eval_loss IS NOT NULL GROUP BY ALL)

(SELECT run_id, step AS best_step, eval_loss AS best_eval_loss
 FROM ${checkpoints}
 WHERE isfinite(eval_loss)
 QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY eval_loss, step) = 1)

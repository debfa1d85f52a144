SELECT run_id, n_train, effective_batch, total_steps, warmup_steps, total_steps // 5 AS n_checkpoints,
       total_steps < 5 AS saves_nothing
FROM ${planned_runs}

(SELECT *, coalesce(size, 0) AS n_train,
        CASE WHEN least(epochs, batch_size, grad_accumulation) >= 1
             THEN batch_size::BIGINT * grad_accumulation END AS effective_batch,
        ceil(n_train * epochs / effective_batch)::BIGINT AS total_steps,
        ceil(total_steps * 3 / 100)::BIGINT AS warmup_steps
 FROM eval_runs
 LEFT JOIN (SELECT dataset_id, count(*) AS size FROM ${answered_rows} WHERE split = 'train' GROUP BY ALL)
     USING (dataset_id))

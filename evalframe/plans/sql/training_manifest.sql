WITH visits AS (
    SELECT run_id, epoch::INT AS epoch, row_id,
           row_number() OVER (PARTITION BY run_id ORDER BY epoch, ${shuffle_order}) - 1 AS row_position,
           row_position // batch_size AS micro_batch, micro_batch // grad_accumulation + 1 AS step
    FROM eval_runs JOIN ${answered_rows} USING (dataset_id), range(epochs) AS passes(epoch)
    WHERE split = 'train' AND batch_size >= 1 AND grad_accumulation >= 1)
SELECT *, step <= ceil(max(step) OVER (PARTITION BY run_id) * 3 / 100) AS is_warmup, step % 5 = 0 AS is_checkpoint
FROM visits

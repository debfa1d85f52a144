WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, model ORDER BY started_at, run_id) AS place,
           MAP {'lora_r': lora_r::DOUBLE, 'lora_alpha': lora_alpha, 'epochs': epochs, 'batch_size': batch_size,
                'grad_accumulation': grad_accumulation, 'learning_rate': learning_rate,
                'weight_decay': coalesce(weight_decay, 0)} AS settings
    FROM eval_runs LEFT JOIN ${run_correctness} USING (run_id))
SELECT newer.run_id, older.run_id AS previous_run_id, setting, older.settings[setting] AS old_value,
       newer.settings[setting] AS new_value, older.post_avg AS previous_avg, newer.post_avg,
       if(abs(newer.post_avg - previous_avg) <= 1e-9, 0, newer.post_avg - previous_avg) AS effect
FROM runs AS newer
JOIN runs AS older USING (dataset_id, model, judge, system_prompt), unnest(map_keys(newer.settings)) AS names(setting)
WHERE newer.place = older.place + 1 AND old_value <> new_value
QUALIFY count(*) OVER (PARTITION BY newer.run_id) = 1

WITH scores AS (SELECT * FROM ${current_scores} WHERE stage = 'base'),
figures AS (SELECT run_id, metric, ${figures} FROM scores WHERE score IS NOT NULL GROUP BY ALL),
failures AS (SELECT run_id, idx FROM scores GROUP BY ALL HAVING count(score) = 0 AND count(error) > 0)
SELECT run_id, model, dataset_id, judge, 0.7::DOUBLE AS threshold,
       (SELECT count(*) FROM baseline_answers WHERE run_id = eval_runs.run_id) AS n_samples,
       (SELECT count(*) FROM failures WHERE run_id = eval_runs.run_id) AS n_failed,
       (SELECT coalesce(list({metric: metric, avg_score: avg_score, pass_rate: pass_rate, n: n} ORDER BY metric), [])
        FROM figures WHERE run_id = eval_runs.run_id) AS metrics
FROM eval_runs

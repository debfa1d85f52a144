SELECT run_id, stage, idx, if(count(score) = 0, 'failed', 'partial') AS kind, count(score) AS n_scored,
       list(metric ORDER BY metric) FILTER (failure) AS failed_metrics,
       left(arg_min(error, metric) FILTER (failure), 100) AS error_preview
FROM (SELECT *, score IS NULL AND error IS NOT NULL AS failure FROM ${current_scores})
GROUP BY ALL
HAVING bool_or(failure)

SELECT run_id, stage, metric, ${figures}
FROM ${current_scores}
WHERE score IS NOT NULL
GROUP BY ALL

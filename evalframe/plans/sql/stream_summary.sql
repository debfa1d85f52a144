SELECT run_id, metric, ${figures}
FROM (SELECT run_id, unnest(scores, recursive := true) FROM ${entries})
GROUP BY ALL

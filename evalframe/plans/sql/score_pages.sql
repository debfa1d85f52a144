SELECT run_id, stage, metric, idx >> 16 AS page, list({idx: idx, score: score} ORDER BY idx) AS scores
FROM ${current_scores}
WHERE score IS NOT NULL
GROUP BY ALL

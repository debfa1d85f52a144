(SELECT run_id, stage, idx,
        coalesce(list({metric: metric, score: score} ORDER BY metric) FILTER (score IS NOT NULL), []) AS scores
 FROM ${current_scores}
 GROUP BY ALL)

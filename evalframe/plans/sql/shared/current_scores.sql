(SELECT * REPLACE (CASE WHEN isfinite(score) THEN score END AS score)
 FROM metric_scores
 QUALIFY row_number() OVER (PARTITION BY run_id, stage, idx, metric ORDER BY score_id DESC) = 1)

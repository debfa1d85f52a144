SELECT run_id, metric, threshold_pct,
       coalesce(avg((score >= threshold_pct / 100)::INT) FILTER (stage = 'base'), 0) AS base_pass_rate,
       avg((score >= threshold_pct / 100)::INT) FILTER (stage = 'post') AS post_pass_rate,
       if(abs(post_pass_rate - base_pass_rate) <= 1e-9, 0, post_pass_rate - base_pass_rate) AS pass_rate_change
FROM ${current_scores}, unnest([50, 60, 70, 80, 90]) AS thresholds(threshold_pct)
GROUP BY run_id, metric, threshold_pct
HAVING post_pass_rate IS NOT NULL

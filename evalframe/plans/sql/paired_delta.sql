WITH pairs AS (
    SELECT run_id, metric, idx, max(score) FILTER (stage = 'base') AS base, max(score) FILTER (stage = 'post') AS post
    FROM ${current_scores} GROUP BY ALL)
SELECT * REPLACE (if(abs(mean_change) <= 1e-9, 0, mean_change) AS mean_change,
                  if(std_error <= 1e-9, 0, std_error) AS std_error)
FROM (SELECT run_id, metric, count(*) AS n_pairs, count(*) FILTER (post > base) AS n_better,
             count(*) FILTER (post < base) AS n_worse, count(*) FILTER (post = base) AS n_equal,
             count(*) FILTER (base < 0.7 AND post >= 0.7) AS n_newly_passing,
             count(*) FILTER (base >= 0.7 AND post < 0.7) AS n_newly_failing,
             avg(post - base) AS mean_change, stddev_samp(post - base) / sqrt(count(*)) AS std_error
      FROM pairs WHERE base IS NOT NULL AND post IS NOT NULL GROUP BY ALL)

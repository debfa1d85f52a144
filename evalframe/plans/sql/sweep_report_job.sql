SELECT * EXCLUDE (gain), ${verdict} AS verdict
FROM (SELECT run_id, count(*) AS n_cases, count(finetuned_answer) AS n_answered,
             count(*) FILTER (cluster = 'A') AS n_a, count(*) FILTER (cluster = 'B') AS n_b,
             count(*) FILTER (cluster = 'C') AS n_c,
             first(idx ORDER BY correctness DESC, idx) FILTER (correctness >= 0.6) AS best_idx,
             first(idx ORDER BY correctness, idx) AS worst_idx
      FROM ${triaged_cases} GROUP BY run_id)
LEFT JOIN (SELECT run_id, base_avg AS base_correctness, post_avg AS post_correctness,
                  post_avg - coalesce(base_avg, 0) AS gain
           FROM ${run_correctness}) USING (run_id)

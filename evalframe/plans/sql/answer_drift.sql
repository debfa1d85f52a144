SELECT run_id, count(*) AS n_cases, count(*) FILTER (tuned = base) AS n_identical,
       count(*) FILTER (length(tuned) > length(base)) AS n_longer, count(*) FILTER (tuned = '') AS n_empty,
       avg(length(base)) AS base_avg_length, avg(length(tuned)) AS tuned_avg_length,
       n_identical = n_cases AS unchanged
FROM (SELECT DISTINCT run_id, idx, coalesce(generated_answer, '') AS base, coalesce(finetuned_answer, '') AS tuned
      FROM baseline_answers JOIN tuned_answers USING (run_id, idx))
GROUP BY run_id

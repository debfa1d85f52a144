WITH listed AS (
    SELECT run_id, list(score ORDER BY idx) FILTER (metric = 'AnswerRelevancyMetric') AS relevancies,
           list(score ORDER BY idx) FILTER (metric = 'Correctness') AS correctnesses
    FROM ${current_scores} SEMI JOIN baseline_answers USING (run_id, idx)
    WHERE stage = 'post' AND score IS NOT NULL GROUP BY run_id),
placed AS (SELECT run_id, idx, row_number() OVER (PARTITION BY run_id ORDER BY idx) AS place FROM baseline_answers),
shifted AS (
    SELECT run_id, idx, coalesce(relevancies[place], 0) AS relevancy, coalesce(correctnesses[place], 0) AS correctness,
           ${cluster} AS cluster_by_position
    FROM placed LEFT JOIN listed USING (run_id))
SELECT run_id, idx, cluster, cluster_by_position
FROM ${triaged_cases}
JOIN shifted USING (run_id, idx)
WHERE cluster <> cluster_by_position

WITH finished AS ${entries},
scores AS (
    SELECT run_id, true AS resumed, unnest(scores, recursive := true) FROM finished
    UNION ALL
    SELECT run_id, false, metric, ${overlap}
    FROM (SELECT *, generated_answer AS searched FROM baseline_answers ANTI JOIN finished USING (run_id, idx)),
         LATERAL (VALUES ('AnswerRelevancyMetric', question), ('Correctness', expected_answer))
             AS measurements(metric, sought))
SELECT run_id, metric, count(*) FILTER (resumed) AS n_resumed, count(*) FILTER (NOT resumed) AS n_fresh,
       avg(score) AS avg_score, avg((score >= 0.7)::INT) AS pass_rate
FROM scores
WHERE score IS NOT NULL
GROUP BY ALL

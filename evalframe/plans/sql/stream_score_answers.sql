SELECT run_id, idx, metric, ${overlap} AS score, score IS NULL AS failed
FROM baseline_answers
JOIN (SELECT DISTINCT run_id, idx, finetuned_answer AS searched FROM tuned_answers) USING (run_id, idx),
     LATERAL (VALUES ('AnswerRelevancyMetric', question), ('Correctness', expected_answer))
         AS measurements(metric, sought)

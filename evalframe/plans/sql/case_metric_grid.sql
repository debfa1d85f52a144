SELECT run_id, stage, idx, metric, row_number() OVER (pass ORDER BY idx, metric_no) - 1 AS call_no,
       count(*) OVER pass AS total_calls
FROM ${cases_with_context},
     (VALUES ('base', 1, 'AnswerRelevancyMetric'), ('base', 2, 'Correctness'),
             ('base', 3, 'FaithfulnessMetric'), ('base', 4, 'ContextualRelevancyMetric'),
             ('post', 1, 'AnswerRelevancyMetric'), ('post', 2, 'Correctness')) AS metrics(stage, metric_no, metric)
WHERE metric_no <= 2 OR uses_context
WINDOW pass AS (PARTITION BY run_id, stage)

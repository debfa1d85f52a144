SELECT run_id, idx, metric, ${overlap} AS score, score IS NULL AS failed,
       CASE WHEN failed THEN 'ValueError: ' || field || ' has no words' END AS error
FROM ${cases_with_context},
     LATERAL (VALUES ('AnswerRelevancyMetric', 'input', question, generated_answer, true),
                     ('Correctness', 'expected_output', expected_answer, generated_answer, true),
                     ('FaithfulnessMetric', 'actual_output', generated_answer, context_text, uses_context),
                     ('ContextualRelevancyMetric', 'input', question, context_text, uses_context))
         AS measurements(metric, field, sought, searched, applies)
WHERE applies

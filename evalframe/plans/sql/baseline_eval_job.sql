WITH numbered AS ${sampled_rows},
cases AS (
    SELECT *, array_to_string(regexp_extract_all(question, '[A-Za-z0-9]{4,}'), ' ') AS answer,
           5 * sum(covered::INT) OVER dataset >= 4 * count(*) OVER dataset AS uses_context
    FROM ${picked_fields}
    WHERE usable
    WINDOW dataset AS (PARTITION BY dataset_id)),
scores AS (
    SELECT dataset_id, idx, metric, ${overlap} AS score
    FROM cases,
         LATERAL (VALUES ('AnswerRelevancyMetric', question, answer, true),
                         ('Correctness', answer, expected_answer, true),
                         ('FaithfulnessMetric', answer, context_text, uses_context),
                         ('ContextualRelevancyMetric', question, context_text, uses_context))
             AS measurements(metric, sought, searched, applies)
    WHERE applies),
sizes AS (
    SELECT dataset_id, count(DISTINCT idx) AS n_samples,
           n_samples - count(DISTINCT idx) FILTER (score IS NOT NULL) AS n_failed
    FROM scores GROUP BY dataset_id)
SELECT run_id, metric, n_samples, n_failed, ${figures}
FROM eval_runs JOIN scores USING (dataset_id) JOIN sizes USING (dataset_id)
WHERE score IS NOT NULL
GROUP BY ALL

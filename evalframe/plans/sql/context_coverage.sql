WITH numbered AS ${numbered_rows}
SELECT dataset_id, split, context_field, count(*) AS n_rows, count(*) FILTER (covered) AS n_covered,
       5 * n_covered >= 4 * n_rows AS has_context,
       ['AnswerRelevancyMetric', 'Correctness']
           || if(has_context, ['FaithfulnessMetric', 'ContextualRelevancyMetric'], []) AS metrics
FROM ${picked_fields}
GROUP BY dataset_id, split, context_field

(SELECT run_id, idx, question, expected_answer, generated_answer AS baseline_answer, finetuned_answer,
        coalesce(relevancy, 0) AS relevancy, coalesce(correctness, 0) AS correctness, ${cluster} AS cluster,
        generated_at IS NOT NULL AS answered
 FROM baseline_answers
 LEFT JOIN (SELECT DISTINCT * FROM tuned_answers) USING (run_id, idx)
 LEFT JOIN (SELECT * FROM ${measured_cases} WHERE stage = 'post') USING (run_id, idx))

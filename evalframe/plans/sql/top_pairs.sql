SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY correctness DESC, idx))::INT AS place,
       idx, question, expected_answer, baseline_answer, finetuned_answer, relevancy, correctness,
       count(*) OVER (PARTITION BY run_id) AS n_qualified
FROM ${triaged_cases}
WHERE answered AND correctness >= 0.6
QUALIFY place <= 5

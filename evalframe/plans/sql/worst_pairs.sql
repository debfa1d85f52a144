SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY correctness, idx))::INT AS place,
       idx, question, expected_answer, baseline_answer, finetuned_answer, relevancy, correctness,
       count(*) OVER (PARTITION BY run_id) AS n_cases
FROM ${triaged_cases}
WHERE answered
QUALIFY place <= 5

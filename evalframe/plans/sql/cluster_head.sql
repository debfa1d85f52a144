SELECT run_id, cluster, (row_number() OVER (PARTITION BY run_id, cluster ORDER BY idx))::INT AS place,
       idx, question, expected_answer, finetuned_answer, relevancy, correctness
FROM ${triaged_cases}
WHERE answered
QUALIFY place <= 3

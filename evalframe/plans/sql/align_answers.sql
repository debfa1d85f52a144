SELECT run_id, idx, question, expected_answer, generated_answer AS baseline_answer, finetuned_answer,
       context, context_list
FROM baseline_answers
JOIN (SELECT DISTINCT * FROM tuned_answers) USING (run_id, idx)

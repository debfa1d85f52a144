SELECT row_id, dataset_id, category, question, answer, context, retrieval_context
FROM qa_rows
WHERE split = 'golden_eval'

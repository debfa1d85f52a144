SELECT run_id, idx, coalesce(question, '') AS input, coalesce(generated_answer, '') AS actual_output,
       coalesce(expected_answer, '') AS expected_output,
       CASE WHEN uses_context AND context_text <> '' THEN [context_text] END AS retrieval_context
FROM ${cases_with_context}

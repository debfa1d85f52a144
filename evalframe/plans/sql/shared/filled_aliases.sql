(SELECT *, retrieval_context AS listed,
        CASE WHEN question <> '' THEN 'question' WHEN input <> '' THEN 'input' WHEN query <> '' THEN 'query'
             WHEN prompt <> '' THEN 'prompt' WHEN instruction <> '' THEN 'instruction' END AS question_alias,
        CASE WHEN answer <> '' THEN 'answer' WHEN expected_answer <> '' THEN 'expected_answer'
             WHEN output <> '' THEN 'output' WHEN response <> '' THEN 'response'
             WHEN completion <> '' THEN 'completion' END AS answer_alias,
        CASE WHEN context <> '' THEN 'context' WHEN len(retrieval_context) > 0 THEN 'retrieval_context'
             WHEN reference <> '' THEN 'reference' WHEN passage <> '' THEN 'passage'
             WHEN background <> '' THEN 'background' END AS context_alias
 FROM qa_rows)

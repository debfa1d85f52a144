WITH found AS (
    SELECT dataset_id, split, list(DISTINCT name) AS names
    FROM (UNPIVOT (SELECT * EXCLUDE (row_id, category) REPLACE (retrieval_context::VARCHAR AS retrieval_context)
                   FROM qa_rows)
          ON COLUMNS(* EXCLUDE (dataset_id, split)))
    GROUP BY ALL)
SELECT dataset_id, split, n_rows,
       [name FOR name IN ['question', 'input', 'query', 'prompt', 'instruction',
                          'answer', 'expected_answer', 'output', 'response', 'completion',
                          'context', 'retrieval_context', 'reference', 'passage', 'background']
        IF list_contains(names, name)] AS columns_found,
       n_question, n_answer, n_context
FROM (SELECT dataset_id, split, count(*) AS n_rows, count(question_alias) AS n_question,
             count(answer_alias) AS n_answer, count(context_alias) AS n_context
      FROM ${filled_aliases} GROUP BY ALL)
LEFT JOIN found USING (dataset_id, split)

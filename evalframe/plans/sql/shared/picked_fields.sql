-- The rows of "numbered" with the values of the fields that each split's first row picks
(SELECT row_id, dataset_id, split, idx, question_field, answer_field, context_field,
        CASE question_field WHEN 'question' THEN question WHEN 'input' THEN input WHEN 'query' THEN query
             WHEN 'prompt' THEN prompt WHEN 'instruction' THEN instruction END AS question,
        CASE answer_field WHEN 'answer' THEN answer WHEN 'expected_answer' THEN expected_answer
             WHEN 'output' THEN output WHEN 'response' THEN response
             WHEN 'completion' THEN completion END AS expected_answer,
        coalesce(CASE context_field WHEN 'context' THEN context WHEN 'retrieval_context' THEN ${listed_text}
             WHEN 'reference' THEN reference WHEN 'passage' THEN passage
             WHEN 'background' THEN background END, '') AS context_text,
        coalesce(if(context_field = 'retrieval_context', len(listed) > 0, context_text <> ''), false) AS covered,
        question_field IS NOT NULL AND answer_field IS NOT NULL AS usable
 FROM numbered
 JOIN (SELECT dataset_id, split, question_alias AS question_field, answer_alias AS answer_field,
              context_alias AS context_field
       FROM numbered WHERE idx = 0) USING (dataset_id, split))

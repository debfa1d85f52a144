WITH numbered AS ${numbered_rows}
SELECT row_id, dataset_id, split, idx, question, expected_answer, context_text AS context
FROM ${picked_fields}
WHERE usable

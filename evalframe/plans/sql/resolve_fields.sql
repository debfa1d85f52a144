WITH numbered AS ${numbered_rows}
SELECT dataset_id, split, row_id AS first_row_id, question_field, answer_field, context_field, usable
FROM ${picked_fields}
WHERE idx = 0

SELECT row_id, dataset_id, row_number() OVER (ORDER BY ${shuffle_order}) - 1 AS row_position
FROM qa_rows
WHERE split = 'train'

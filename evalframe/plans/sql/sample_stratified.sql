SELECT row_id, dataset_id, category, (row_number() OVER (stratum ORDER BY ${shuffle_order}))::INT AS draw,
       count(*) OVER stratum AS stratum_size
FROM qa_rows
WHERE split = 'golden_eval'
WINDOW stratum AS (PARTITION BY dataset_id, category)
QUALIFY draw <= 6

(SELECT *, row_number() OVER (PARTITION BY dataset_id, split ORDER BY row_id) - 1 AS idx FROM ${filled_aliases})

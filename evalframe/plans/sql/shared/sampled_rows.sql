(SELECT *, if(count(*) OVER dataset > 54,
              row_number() OVER (dataset ORDER BY ${shuffle_order}),
              row_number() OVER (dataset ORDER BY row_id)) - 1 AS idx
 FROM ${filled_aliases}
 WHERE split = 'golden_eval'
 WINDOW dataset AS (PARTITION BY dataset_id)
 QUALIFY idx < 54)

SELECT *
FROM (SELECT run_id, idx, 'checkpoint' AS source, scores FROM ${entries}
      UNION ALL
      SELECT run_id, idx, 'fresh', scores FROM ${case_scores} WHERE stage = 'base')
QUALIFY row_number() OVER (PARTITION BY run_id, idx ORDER BY source = 'fresh') = 1

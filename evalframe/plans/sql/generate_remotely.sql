SELECT run_id, idx, if(error IS NULL, coalesce(array_to_string(list_reverse(tokens)[:256], ' '), ''), NULL) AS answer,
       error
FROM (SELECT run_id, idx, ${prompt} AS sent, regexp_extract_all(sent, '[A-Za-z0-9]+') AS tokens,
             CASE WHEN length(sent) % 50 = 0 THEN 'TimeoutError: no reply in time'
                  WHEN len(tokens) > 1024 THEN 'ValueError: the prompt is too long' END AS error
      FROM baseline_answers JOIN eval_runs USING (run_id) JOIN chat_templates USING (model)
      WHERE question IS NOT NULL)

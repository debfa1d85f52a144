SELECT run_id, idx, coalesce(array_to_string(list_reverse(tokens[:1024])[:256], ' '), '') AS answer,
       len(tokens) AS prompt_tokens, len(tokens) > 1024 AS truncated
FROM (SELECT run_id, idx, regexp_extract_all(${prompt}, '[A-Za-z0-9]+') AS tokens
      FROM baseline_answers JOIN eval_runs USING (run_id) JOIN chat_templates USING (model)
      WHERE question IS NOT NULL)

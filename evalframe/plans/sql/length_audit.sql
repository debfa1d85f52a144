SELECT run_id, split, count(*) AS n_rows, count(*) FILTER (tokens > 1024) AS n_over, n_over / n_rows AS share_over,
       count(*) FILTER (prompt_tokens > 1024) AS n_prompt_over, max(tokens) AS max_tokens,
       sum(greatest(tokens - 1024, 0))::BIGINT AS tokens_lost
FROM (SELECT run_id, split, length(${prompt}) // 4 AS prompt_tokens,
             if(split = 'golden_eval', prompt_tokens, length(${training_text}) // 4) AS tokens
      FROM eval_runs JOIN chat_templates USING (model) JOIN ${answered_rows} USING (dataset_id)
      WHERE split IN ('train', 'validation', 'golden_eval'))
GROUP BY run_id, split

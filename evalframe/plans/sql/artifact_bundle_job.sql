SELECT archive_id, bundle, member, strlen(content) AS n_bytes, content,
       count(*) FILTER (bundle <> 'post') OVER (PARTITION BY archive_id) = 3 AS complete
FROM archive_files
JOIN (VALUES ('baseline_answers.json', 'baseline', 'baseline_answers_v2.json'),
             ('baseline_scores.json', 'baseline', 'baseline_scores_v2.json'),
             ('adapter_config.json', 'adapter', 'adapter_config.json'),
             ('post_eval_scores.json', 'post', 'post_eval_scores.json')) AS layout(file_name, bundle, member)
    USING (file_name)
WHERE content IS NOT NULL

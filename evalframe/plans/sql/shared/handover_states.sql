(SELECT archive_id,
        coalesce(max(state) FILTER (file_name = 'baseline_answers.json'), 'missing') AS answers_state,
        coalesce(max(state) FILTER (file_name = 'baseline_scores.json'), 'missing') AS scores_state,
        bool_or(file_name = 'adapter_config.json') AS has_adapter,
        max(json_array_length(doc)::BIGINT) FILTER (file_name = 'baseline_answers.json') AS n_answers,
        answers_state = 'ok' AND scores_state = 'ok' AND has_adapter AS ready
 FROM (SELECT *, if(doc IS NULL, 'unreadable', 'ok') AS state FROM ${documents})
 GROUP BY archive_id)

(SELECT archive_id, if(file_name = 'baseline_scores.json', 'base', 'post') AS stage, member.key AS metric,
        doc ->> 'model' AS model, doc ->> 'dataset' AS dataset, doc ->> 'judge' AS judge,
        try_cast((doc -> 'n_samples')::VARCHAR || '' AS BIGINT) AS n_samples,
        try_cast((doc -> 'n_failed')::VARCHAR || '' AS BIGINT) AS n_failed,
        try_cast((doc -> 'threshold')::VARCHAR || '' AS DOUBLE) AS threshold,
        try_cast((member.value -> 'avg_score')::VARCHAR || '' AS DOUBLE) AS avg_score,
        try_cast((member.value -> 'pass_rate')::VARCHAR || '' AS DOUBLE) AS pass_rate,
        try_cast((member.value -> 'n')::VARCHAR || '' AS BIGINT) AS n
 FROM ${documents}, json_each(doc -> 'metrics') AS member
 WHERE file_name IN ('baseline_scores.json', 'post_eval_scores.json') AND json_type(doc, '$.metrics') = 'OBJECT')

SELECT run_id, stage, idx, metric, score FROM ${current_scores} WHERE score IS NOT NULL

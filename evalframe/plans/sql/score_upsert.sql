SELECT run_id, stage, idx, metric, score_id, score, error, scored_at FROM ${current_scores}

(SELECT run_id, ${stage_figures}
 FROM ${current_scores}
 WHERE metric = 'Correctness' AND stage IN ('base', 'post')
 GROUP BY run_id)

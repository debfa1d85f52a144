(SELECT run_id, metric, base_avg, post_avg, base_pass_rate, post_pass_rate, ${changes},
        n_base > 0 AS has_baseline, rubric_mismatch
 FROM (SELECT * REPLACE (coalesce(base_avg, 0) AS base_avg, coalesce(base_pass_rate, 0) AS base_pass_rate)
       FROM (SELECT run_id, metric, ${stage_figures}, count(DISTINCT rubric) > 1 AS rubric_mismatch
             FROM ${current_scores}
             WHERE score IS NOT NULL AND stage IN ('base', 'post')
             GROUP BY ALL))
 WHERE n_post > 0)

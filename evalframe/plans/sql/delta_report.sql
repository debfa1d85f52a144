SELECT run_id, metrics, ${verdict} AS verdict
FROM (SELECT run_id, max(avg_score_change) FILTER (metric = 'Correctness') AS gain,
             list({metric: metric,
                   baseline: {avg_score: base_avg, pass_rate: base_pass_rate},
                   fine_tuned: {avg_score: post_avg, pass_rate: post_pass_rate},
                   delta: {avg_score_change: printf('%.4f', round(avg_score_change, 10))::DOUBLE,
                           relative_change_percent: printf('%.2f', round(relative_change_percent, 10))::DOUBLE,
                           pass_rate_change: printf('%.4f', round(pass_rate_change, 10))::DOUBLE}} ORDER BY metric) AS metrics
      FROM ${metric_deltas} GROUP BY run_id)

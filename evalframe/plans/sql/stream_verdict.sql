SELECT run_id, n_base, n_post, base_avg, post_avg, ${verdict} AS verdict
FROM (SELECT *, post_avg - coalesce(base_avg, 0) AS gain FROM ${run_correctness})

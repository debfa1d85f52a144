WITH metrics AS ${archived_metrics},
compared AS (
    SELECT archive_id, metric, coalesce(base.avg_score, 0) AS base_avg, coalesce(base.pass_rate, 0) AS base_pass_rate,
           coalesce(tuned.avg_score, 0) AS post_avg, coalesce(tuned.pass_rate, 0) AS post_pass_rate, ${changes},
           max(avg_score_change) FILTER (metric = 'Correctness') OVER (PARTITION BY archive_id) AS gain
    FROM (SELECT * FROM metrics WHERE stage = 'post') AS tuned
    LEFT JOIN (SELECT * FROM metrics WHERE stage = 'base') AS base USING (archive_id, metric)
    WHERE archive_id IN (SELECT archive_id FROM ${handover_states} WHERE scores_state = 'ok'))
SELECT * EXCLUDE (gain), ${verdict} AS verdict FROM compared

WITH scores AS (
    SELECT archive_id, metric, ${overlap} AS score
    FROM (SELECT *, array_to_string(
                        regexp_extract_all(question || ' ' || generated_answer, '[A-Za-z0-9]{4,}'), ' ') AS searched
          FROM ${archived_cases} JOIN ${handover_states} USING (archive_id) WHERE ready),
         LATERAL (VALUES ('AnswerRelevancyMetric', question), ('Correctness', expected_answer))
             AS measurements(metric, sought)),
compared AS (
    SELECT archive_id, metric, tuned.n, tuned.avg_score AS post_avg, tuned.pass_rate AS post_pass_rate,
           coalesce(base.avg_score, 0) AS base_avg,
           max(post_avg - base_avg) FILTER (metric = 'Correctness') OVER (PARTITION BY archive_id) AS gain
    FROM (SELECT archive_id, metric, ${figures} FROM scores WHERE score IS NOT NULL GROUP BY ALL) AS tuned
    LEFT JOIN (SELECT * FROM ${archived_metrics} WHERE stage = 'base') AS base USING (archive_id, metric))
SELECT * EXCLUDE (gain), ${verdict} AS verdict FROM compared

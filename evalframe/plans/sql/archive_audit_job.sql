WITH summaries AS (FROM ${documents} WHERE file_name = 'baseline_scores.json'),
entries AS (
    SELECT archive_id, item.value -> 'scores' AS scores
    FROM summaries, json_each(doc -> 'per_case') AS item
    WHERE json_type(doc, '$.per_case') = 'ARRAY' AND json_type(item.value, '$.idx') LIKE '%BIGINT'
    QUALIFY row_number() OVER (PARTITION BY archive_id, item.value ->> 'idx' ORDER BY item.id) = 1),
found AS (
    SELECT archive_id, member.key AS metric, count(*) AS n, avg(member.value::DOUBLE) AS avg_score,
           avg((member.value::DOUBLE >= 0.7)::INT) AS pass_rate
    FROM entries, json_each(scores) AS member
    WHERE json_type(scores) = 'OBJECT' AND member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
    GROUP BY ALL),
stated AS (
    SELECT archive_id, member.key AS metric,
           CASE WHEN json_type(member.value, '$.n') LIKE '%BIGINT' THEN try_cast(member.value -> 'n' AS BIGINT) END
               AS stated_n,
           try_cast((member.value -> 'avg_score')::VARCHAR || '' AS DOUBLE) AS stated_avg,
           try_cast((member.value -> 'pass_rate')::VARCHAR || '' AS DOUBLE) AS stated_pass_rate
    FROM summaries, json_each(doc -> 'metrics') AS member
    WHERE json_type(doc, '$.metrics') = 'OBJECT')
SELECT archive_id, metric, coalesce(n, 0) AS n, avg_score, pass_rate, stated_n, stated_avg, stated_pass_rate,
       CASE WHEN stated_n + stated_avg + stated_pass_rate IS NULL THEN 'unstated'
            WHEN coalesce(n, 0) <> stated_n THEN 'count'
            WHEN abs(avg_score - stated_avg) > 0.00055 THEN 'mean'
            WHEN abs(pass_rate - stated_pass_rate) > 0.00055 THEN 'pass_rate'
            ELSE 'ok' END AS status
FROM found FULL JOIN stated USING (archive_id, metric)

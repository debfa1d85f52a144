WITH clusters AS (SELECT *, ${cluster} AS cluster FROM ${measured_cases}),
moves AS (
    SELECT run_id, idx, coalesce(max(cluster) FILTER (stage = 'base'), 'C') AS was,
           coalesce(max(cluster) FILTER (stage = 'post'), 'C') AS became
    FROM baseline_answers LEFT JOIN clusters USING (run_id, idx) GROUP BY ALL)
SELECT run_id, base_cluster, post_cluster, count(*) FILTER (was = base_cluster AND became = post_cluster) AS n_cases,
       n_cases / count(*) AS case_share
FROM moves, unnest(['A', 'B', 'C']) AS sources(base_cluster), unnest(['A', 'B', 'C']) AS targets(post_cluster)
GROUP BY run_id, base_cluster, post_cluster

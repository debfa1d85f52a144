SELECT run_id, name AS cluster, count(*) FILTER (${cluster} = name) AS n_cases
FROM ${measured_cases}, unnest(['A', 'B', 'C']) AS clusters(name)
WHERE stage = 'post'
GROUP BY ALL

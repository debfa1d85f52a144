SELECT run_id, name AS cluster, count(*) FILTER (cluster = name) AS n_cases
FROM ${triaged_cases}, unnest(['A', 'B', 'C']) AS clusters(name)
GROUP BY run_id, name

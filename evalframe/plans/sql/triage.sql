SELECT run_id, idx, relevancy, correctness, cluster, count(*) OVER (PARTITION BY run_id, cluster) AS cluster_size
FROM ${triaged_cases}

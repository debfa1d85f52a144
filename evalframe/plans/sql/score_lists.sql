SELECT run_id, stage, metric, count(*) AS n, list({idx: idx, score: score} ORDER BY idx) AS scores,
       min(place) FILTER (place <> idx) AS first_shift
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, stage, metric ORDER BY idx) - 1 AS place
      FROM ${current_scores} WHERE score IS NOT NULL)
GROUP BY ALL

count(score) AS n, avg(score) AS avg_score, avg((score >= 0.7)::INT) AS pass_rate

WITH points AS (
    SELECT judge, length(prompt) AS x, total_tokens AS y, estimate FROM ${attempts} WHERE total_tokens IS NOT NULL),
lines AS (
    SELECT judge, covar_pop(y, x) / var_pop(x) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM points GROUP BY judge HAVING count(DISTINCT x) > 1)
SELECT judge, count(*) AS n, slope, intercept, sqrt(avg(pow(y - intercept - slope * x, 2))) AS fit_rmse,
       sqrt(avg(pow(y - estimate, 2))) AS rule_rmse, count(*) FILTER (y > estimate) AS n_underestimated
FROM points LEFT JOIN lines USING (judge)
GROUP BY ALL

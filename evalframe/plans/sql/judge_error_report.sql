WITH attempts AS (
    SELECT *, make_timestamp(epoch_us(ts))::DATE AS call_date, left(error, 100) AS short_error,
           count(*) OVER (PARTITION BY judge, call_date, short_error) AS frequency
    FROM ${attempts})
SELECT judge, call_date, count(*) AS n_attempts, count(DISTINCT call_id) AS n_calls,
       count(*) FILTER (kind = 'rate_limit') AS n_rate_limited, count(error) - n_rate_limited AS n_other_errors,
       20 * n_rate_limited + 5 * count(*) FILTER (kind = 'retry') AS wait_seconds,
       first(short_error ORDER BY frequency DESC, short_error) FILTER (error IS NOT NULL) AS top_error
FROM attempts
GROUP BY judge, call_date

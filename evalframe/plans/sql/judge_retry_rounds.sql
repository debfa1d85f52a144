WITH attempts AS ${attempts},
calls AS (
    SELECT call_id, arg_min(judge, attempt) AS judge,
           least(min(attempt) FILTER (error IS NULL AND attempt >= 0), 4) AS last_round
    FROM attempts GROUP BY ALL),
sent AS (SELECT call_id, judge, unnest(range(last_round + 1))::INT AS attempt FROM calls)
SELECT sent.judge, attempt AS round_no, count(*) AS n_sent, count(*) FILTER (kind = 'replied') AS n_replied,
       count(*) FILTER (kind = 'rate_limit') AS n_rate_limited, n_sent - n_replied - n_rate_limited AS n_other_failed,
       if(attempt = 4, n_sent - n_replied, 0) AS n_given_up
FROM sent LEFT JOIN attempts USING (call_id, attempt)
GROUP BY sent.judge, attempt

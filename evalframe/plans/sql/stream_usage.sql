SELECT judge, to_timestamp((floor(epoch_us(ts) / 10000000) - back) * 10) AS window_start, count(*) AS n_calls,
       sum(coalesce(total_tokens, estimate))::BIGINT AS tokens, n_calls > 120 OR tokens > 140000 AS over_budget
FROM ${attempts}, range(6) AS windows(back)
GROUP BY judge, window_start

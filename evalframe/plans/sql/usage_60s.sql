SELECT call_id, attempt, judge, ts, count(*) OVER last_minute AS calls_60s,
       (sum(coalesce(total_tokens, estimate)) OVER last_minute)::BIGINT AS tokens_60s,
       calls_60s > 120 AS over_calls, tokens_60s > 140000 AS over_tokens
FROM ${attempts}
WINDOW last_minute AS (PARTITION BY judge ORDER BY epoch_us(ts) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)

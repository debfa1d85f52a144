(WITH RECURSIVE minutes AS MATERIALIZED (
    SELECT judge, floor(epoch_us(ts) / 60000000)::BIGINT AS minute_no, count(*) AS n_requests,
           sum(estimate)::BIGINT AS estimated_tokens,
           sum(if(total_tokens >= 0, total_tokens, estimate))::BIGINT AS charged_tokens,
           lead(minute_no) OVER (PARTITION BY judge ORDER BY minute_no) AS next_no
    FROM ${attempts} GROUP BY judge, minute_no),
 -- What each minute's own surplus has become in the minutes after it, until it is paid off.
 carried AS (
    SELECT judge, minute_no, 0::BIGINT AS debt FROM minutes
    UNION
    SELECT judge, next_no, debt + charged_tokens - 140000 * (next_no - minute_no) AS left_over
    FROM carried JOIN minutes USING (judge, minute_no) WHERE left_over > 0)
 SELECT judge, to_timestamp(minute_no * 60) AS minute, n_requests, estimated_tokens, charged_tokens, debt,
        greatest(debt + charged_tokens - 140000, 0) AS closing_debt
 FROM minutes JOIN (SELECT judge, minute_no, max(debt) AS debt FROM carried GROUP BY ALL) USING (judge, minute_no))

SELECT run_id, stage, judge, count(*) AS n_attempts, count(reply) AS n_replies,
       count(reply) FILTER (total_tokens IS NULL) AS n_estimated,
       coalesce(sum(coalesce(total_tokens, estimate)) FILTER (reply IS NOT NULL), 0)::BIGINT AS charged_tokens,
       sum(estimate)::BIGINT AS estimated_tokens, charged_tokens + estimated_tokens AS booked_tokens
FROM ${attempts}
GROUP BY run_id, stage, judge

SELECT call_id, attempt, kind, CASE kind WHEN 'rate_limit' THEN 20 WHEN 'retry' THEN 5 ELSE 0 END AS wait_seconds,
       arg_max(outcome_if_last, attempt) OVER (PARTITION BY call_id) AS call_outcome
FROM ${attempts}

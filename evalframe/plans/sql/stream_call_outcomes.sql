SELECT call_id, count(*) AS n_attempts, max(attempt) AS last_attempt, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(outcome_if_last, attempt) AS outcome
FROM ${attempts}
GROUP BY call_id

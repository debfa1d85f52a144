(SELECT DISTINCT *, length(prompt) // 4 + 1024 AS estimate,
        CASE WHEN error IS NULL THEN 'replied'
             WHEN contains(lower(error), '429') OR contains(lower(error), 'rate_limit') THEN 'rate_limit'
             WHEN attempt >= 4 THEN 'terminal' ELSE 'retry' END AS kind,
        CASE WHEN kind IN ('replied', 'terminal') THEN kind
             WHEN kind = 'rate_limit' AND attempt >= 4 THEN 'exhausted' ELSE 'open' END AS outcome_if_last
 FROM judge_calls)

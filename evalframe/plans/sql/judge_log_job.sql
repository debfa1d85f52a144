SELECT call_id, count(*) AS attempts, min(attempt) FILTER (success) AS accepted_attempt,
       first(score ORDER BY attempt) FILTER (success) AS score,
       CASE WHEN accepted_attempt IS NOT NULL THEN 'ok' WHEN max(attempt) < 4 THEN 'open'
            WHEN arg_max(kind, attempt) = 'rate_limit' THEN 'exhausted' ELSE 'terminal' END AS outcome
FROM (SELECT *, error IS NULL AND reply IS NOT NULL AND coalesce(status, 'valid') = 'valid' AS success
      FROM ${attempts} LEFT JOIN ${validated_replies} USING (call_id, attempt))
GROUP BY call_id

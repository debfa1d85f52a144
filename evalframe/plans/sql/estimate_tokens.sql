SELECT call_id, estimate AS estimated_tokens,
       prompt || chr(10) || chr(10)
           || 'CRITICAL INSTRUCTION: Output ONLY valid JSON exactly matching the requested format. '
           || 'Do NOT output conversational text, markdown formatting, or any other extra keys.' AS request_text,
       reply_schema IS NOT NULL AS json_mode, estimate > 140000 AS over_budget
FROM ${attempts}
QUALIFY attempt = min(attempt) OVER (PARTITION BY call_id)

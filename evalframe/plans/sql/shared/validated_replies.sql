(WITH replies AS (
     SELECT *, ${standard_json} AS doc
     FROM (SELECT *, ${escaped_payload} AS raw
           FROM (SELECT call_id, attempt, judge, reply_schema, regexp_extract(reply, '(?s)[{\[].*[}\]]') AS payload
                 FROM ${attempts} WHERE reply IS NOT NULL AND reply_schema IN ('score', 'verdicts')))),
 members AS (
     SELECT call_id, attempt,
            arg_max(member.value, member.id) FILTER (key = 'score') AS mark,
            arg_max(member.value, member.id) FILTER (key = 'reason') AS why,
            arg_max(member.value, member.id) FILTER (key = 'verdicts') AS listed
     FROM replies, json_each(doc) AS member
     GROUP BY ALL),
 decided AS (
     SELECT *, [list_reverse(item -> '$.*')[list_position(list_reverse(json_keys(item)), 'verdict')]
                FOR item IN json_extract(listed, '$[*]')] AS decisions
     FROM replies LEFT JOIN members USING (call_id, attempt))
 SELECT call_id, attempt, judge, reply_schema,
        CASE WHEN payload = '' THEN 'no_payload' WHEN doc IS NULL THEN 'bad_json'
             WHEN reply_schema = 'score' AND json_type(mark) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  AND json_type(why) = 'VARCHAR' THEN 'valid'
             WHEN reply_schema = 'verdicts' AND json_type(listed) = 'ARRAY'
                  AND len([1 FOR item IN decisions IF json_type(item) = 'VARCHAR']) = len(decisions) THEN 'valid'
             ELSE 'bad_shape' END AS status,
        CASE WHEN status = 'valid' AND reply_schema = 'score' THEN mark::DOUBLE END AS score,
        CASE WHEN status = 'valid' AND reply_schema = 'score' THEN why ->> '$' END AS reason,
        CASE WHEN status = 'valid' AND reply_schema = 'verdicts'
             THEN [item ->> '$' FOR item IN decisions] END AS verdicts
 FROM decided)

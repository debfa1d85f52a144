(WITH members AS (
     SELECT run_id, line_id, key, arg_max(member.value, member.id) AS content
     FROM (SELECT *, line AS raw, ${standard_json} AS doc FROM checkpoint_lines), json_each(doc) AS member
     GROUP BY ALL),
 entries AS (
     SELECT run_id, line_id,
            max(try_cast(content AS BIGINT)) FILTER (key = 'idx' AND json_type(content) LIKE '%BIGINT') AS idx,
            max(content ->> '$') FILTER (key = 'question' AND json_type(content) = 'VARCHAR') AS question
     FROM members GROUP BY ALL),
 scores AS (
     SELECT line_id, item.key AS metric, arg_max(item.value, item.id) AS score
     FROM members, json_each(content) AS item
     WHERE members.key = 'scores' AND json_type(content) = 'OBJECT'
     GROUP BY ALL)
 SELECT run_id, idx, line_id, question, coalesce(listed, []) AS scores
 FROM entries
 LEFT JOIN (SELECT line_id, list({metric: metric, score: score::DOUBLE} ORDER BY metric) AS listed
            FROM scores WHERE json_type(score) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
            GROUP BY ALL) USING (line_id)
 WHERE idx IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY run_id, idx ORDER BY line_id) = 1)

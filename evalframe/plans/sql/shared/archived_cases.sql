(WITH fields AS (
     SELECT archive_id, element.key::BIGINT AS idx, name, element.value -> name AS content,
            json_extract_string(content, '$[*]') AS listed
     FROM ${documents}, json_each(doc) AS element,
          unnest(['question', 'expected_answer', 'generated_answer', 'context']) AS names(name)
     WHERE file_name = 'baseline_answers.json')
 SELECT archive_id, idx,
        max(text) FILTER (name = 'question') AS question,
        max(text) FILTER (name = 'expected_answer') AS expected_answer,
        max(text) FILTER (name = 'generated_answer') AS generated_answer,
        max(text) FILTER (name = 'context') AS context
 FROM (SELECT *, if(json_type(content) = 'ARRAY', ${listed_text}, coalesce(content ->> '$', '')) AS text FROM fields)
 GROUP BY ALL)

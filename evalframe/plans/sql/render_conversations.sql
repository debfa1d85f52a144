WITH messages AS (
    SELECT conv_id, replace(role, 'assistant', 'model') AS speaker, trim(text, ${white_space}) AS content,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) AS place
    FROM (SELECT DISTINCT * FROM conversations)
    WHERE turn IS NOT NULL AND text IS NOT NULL AND role IN ('system', 'user', 'assistant', 'model')),
chats AS (
    SELECT conv_id, min(place) FILTER (speaker = 'user') AS first_user,
           string_agg(content || chr(10) || chr(10), '' ORDER BY place) FILTER (speaker = 'system') AS preamble
    FROM messages GROUP BY ALL)
SELECT conv_id, count(*) AS n_messages,
       string_agg(concat('<|turn>', speaker, chr(10), if(place = first_user, preamble, ''), content,
                         '<turn|>', chr(10)), '' ORDER BY place) AS text
FROM messages JOIN chats USING (conv_id)
WHERE speaker <> 'system' AND first_user IS NOT NULL
GROUP BY conv_id

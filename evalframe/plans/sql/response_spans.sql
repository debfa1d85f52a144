-- A tile runs from the end of the last one over a response to the instruction marker that closes it
WITH tiled AS (
    SELECT text_id, unnest(regexp_extract_all(text, tile_pattern)) AS tile,
           unnest(regexp_extract_all(text, tile_pattern, 1)) AS lead_in,
           unnest(regexp_extract_all(text, tile_pattern, 2)) AS span_text,
           generate_subscripts(regexp_extract_all(text, tile_pattern), 1) - 1 AS span_no
    FROM (SELECT *, CASE WHEN contains(text, '<|turn>user') THEN '<\|turn>'
                         WHEN contains(text, '<start_of_turn>user') THEN '<start_of_turn>' END AS opening,
                 '(?s)(.*?' || opening || 'model\n)(.*?)(?:' || opening || 'user\n|$)' AS tile_pattern
          FROM train_texts))
SELECT text_id, span_no::INT AS span_no,
       (sum(length(tile)) OVER (PARTITION BY text_id ORDER BY span_no) - length(tile) + length(lead_in))::INT
           AS span_start,
       length(span_text)::INT AS span_length, span_text
FROM tiled

(SELECT call_id, attempt,
        CASE WHEN span <> '' THEN 'span' WHEN starts_with(stripped, '```') THEN 'fence' ELSE 'plain' END AS method,
        CASE method WHEN 'span' THEN span WHEN 'plain' THEN stripped
             ELSE trim(regexp_replace(split_part(stripped, '```', 2), '^json', ''), ${white_space}) END AS payload
 FROM (SELECT *, trim(reply, ${white_space}) AS stripped, regexp_extract(reply, '(?s)[{\[].*[}\]]') AS span
       FROM ${attempts} WHERE reply IS NOT NULL))

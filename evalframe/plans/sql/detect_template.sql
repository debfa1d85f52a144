SELECT text_id, export_id, family, opening || 'user' || chr(10) AS instruction_marker,
       opening || 'model' || chr(10) AS response_marker,
       first_value(family) OVER (PARTITION BY export_id ORDER BY text_id) AS export_family,
       family = export_family AS agrees
FROM (SELECT *, CASE WHEN contains(text, '<|turn>user') THEN 'turn'
                     WHEN contains(text, '<start_of_turn>user') THEN 'start_of_turn' ELSE 'unknown' END AS family,
             CASE family WHEN 'turn' THEN '<|turn>' WHEN 'start_of_turn' THEN '<start_of_turn>' END AS opening
      FROM train_texts)

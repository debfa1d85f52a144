SELECT text_id, export_id, reason,
       CASE WHEN reason = 'differs' THEN list_position(
           [pair[1] IS DISTINCT FROM pair[2]
            FOR pair IN list_zip(regexp_extract_all(text, '(?s).'), regexp_extract_all(prompt, '(?s).'))], true
       )::INT - 1 END AS common_length
FROM (SELECT *, CASE WHEN user_marker IS NULL THEN 'no_template' WHEN question IS NULL THEN 'no_question'
                     WHEN text IS NULL THEN 'no_text' WHEN NOT starts_with(text, prompt) THEN 'differs' END AS reason
      FROM (SELECT *, ${prompt} AS prompt FROM train_texts LEFT JOIN chat_templates USING (model)))
WHERE reason IS NOT NULL

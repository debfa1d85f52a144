-- Each marker becomes one character of the private use area: system, user, model, end
WITH marked AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(text,
        '((<\|turn>|<start_of_turn>)system|\[\[rule\]\])\n', chr(57344), 'g'),
        '((<\|turn>|<start_of_turn>)user|\[\[ask\]\])\n', chr(57345), 'g'),
        '((<\|turn>|<start_of_turn>)(model|assistant)|\[\[say\]\])\n', chr(57346), 'g'),
        '(<turn\|>|<end_of_turn>|\[\[end\]\])\n', chr(57347), 'g') AS marks,
        '([^\x{E000}-\x{E003}]*)\x{E003}' AS content
    FROM train_texts LEFT JOIN chat_templates USING (model)),
parsed AS (
    SELECT *, regexp_extract_all(marks, '[\x{E001}\x{E002}]' || content, 1) AS turns,
           CASE WHEN user_marker IS NULL THEN 'no_template'
                WHEN question IS NULL THEN 'no_question'
                WHEN regexp_full_match(marks, replace('(<bos>)?(\x{E000}@)?(\x{E001}@\x{E002}@)+', '@', content))
                     IS NOT TRUE THEN 'unparsable' END AS flaw
    FROM marked),
written AS (
    SELECT text_id, text, flaw, CASE WHEN flaw IS NULL THEN array_to_string([
        if(place % 2 = 1, user_marker, model_marker)
        || if(place = 1, ${user_content}, trim(turns[place], ${white_space})) || end_marker
        FOR place IN range(1, len(turns) + 1)], '') END AS new_text
    FROM parsed)
SELECT text_id, coalesce(flaw, if(new_text = text, 'unchanged', 'repaired')) AS status, new_text FROM written

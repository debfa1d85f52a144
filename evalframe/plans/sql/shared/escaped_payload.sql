-- "payload" with the control characters inside its strings escaped
coalesce(array_to_string([
    if(token LIKE '"%' AND regexp_matches(token, '[\x00-\x1f]'),
       array_to_string([if(unicode(part) < 32, printf('\u%04x', unicode(part)), part)
                        FOR part IN regexp_extract_all(token, '(?s)\\.|.')], ''),
       token)
    FOR token IN regexp_extract_all(payload, '(?s)"(?:[^"\\]|\\.)*"|[^"]+|"')], ''), '')

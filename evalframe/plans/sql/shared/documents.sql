(SELECT archive_id, file_name,
        CASE WHEN json_type(doc) = if(file_name = 'baseline_answers.json', 'ARRAY', 'OBJECT') THEN doc END AS doc
 FROM (SELECT *, content AS raw, ${standard_json} AS doc FROM archive_files))

(SELECT *, if(listed IS NULL, coalesce(context, ''), ${listed_text}) AS context_text,
        5 * sum(coalesce(len(listed) > 0, context <> '', false)::INT) OVER run >= 4 * count(*) OVER run AS uses_context
 FROM (SELECT *, context_list AS listed FROM baseline_answers)
 WINDOW run AS (PARTITION BY run_id))

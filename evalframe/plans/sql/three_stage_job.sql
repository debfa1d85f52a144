WITH learned AS (
    SELECT dataset_id, list(word ORDER BY answers DESC, word)[:5] AS words
    FROM (SELECT dataset_id, word, count(DISTINCT row_id) AS answers
          FROM ${answered_rows}, unnest(regexp_extract_all(answer, '[A-Za-z0-9]+')) AS found(word)
          WHERE split = 'train' GROUP BY ALL)
    GROUP BY dataset_id),
cases AS (
    SELECT *, coalesce(regexp_extract_all(question, '[A-Za-z0-9]{4,}'), []) AS keywords
    FROM ${sampled_rows} LEFT JOIN learned USING (dataset_id)),
scores AS (
    SELECT dataset_id, stage, metric, ${overlap} AS score
    FROM cases,
         LATERAL (VALUES ('base', array_to_string(keywords, ' ')),
                         ('post', array_to_string(keywords || coalesce(words, []), ' '))) AS outputs(stage, searched),
         LATERAL (VALUES ('AnswerRelevancyMetric', question), ('Correctness', answer))
             AS measurements(metric, sought))
SELECT run_id, metric, n_post AS n, base_avg, post_avg, ${verdict} AS verdict
FROM eval_runs
JOIN (SELECT *, max(post_avg - base_avg) FILTER (metric = 'Correctness') OVER (PARTITION BY dataset_id) AS gain
      FROM (SELECT dataset_id, metric, ${stage_figures} FROM scores WHERE score IS NOT NULL GROUP BY ALL))
    USING (dataset_id)

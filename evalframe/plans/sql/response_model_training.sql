WITH answers AS (
    SELECT dataset_id, split, regexp_extract_all(answer, '[A-Za-z0-9]+') AS words,
           (row_number() OVER (PARTITION BY dataset_id, split ORDER BY ${shuffle_order}) - 1) // 16 + 1 AS seen_in
    FROM ${answered_rows}),
occurrences AS (SELECT dataset_id, split, seen_in, unnest(words) AS word FROM answers),
steps AS (
    SELECT DISTINCT dataset_id, seen_in AS step FROM answers WHERE split = 'train'
    QUALIFY seen_in % 5 = 0 OR seen_in = max(seen_in) OVER (PARTITION BY dataset_id)),
counts AS (
    SELECT dataset_id, step, word, count(*) FILTER (seen_in <= step) AS seen
    FROM steps JOIN occurrences USING (dataset_id) WHERE split = 'train' GROUP BY ALL),
sizes AS (
    SELECT dataset_id, step, coalesce(sum(seen), 0)::BIGINT AS train_words, count(word) + 1 AS vocabulary
    FROM steps LEFT JOIN counts USING (dataset_id, step) GROUP BY ALL)
SELECT dataset_id, step, train_words,
       avg(-ln((coalesce(seen, 0) + 1) / (train_words + vocabulary))) FILTER (word IS NOT NULL) AS eval_loss
FROM sizes
LEFT JOIN (SELECT * FROM occurrences WHERE split = 'validation') USING (dataset_id)
LEFT JOIN counts USING (dataset_id, step, word)
GROUP BY ALL

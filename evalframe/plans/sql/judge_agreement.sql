WITH ratings AS (
    SELECT row_id, generated_answer, judge, first(score ORDER BY run_id, idx) AS rating
    FROM ${current_scores} JOIN baseline_answers USING (run_id, idx) JOIN eval_runs USING (run_id)
    WHERE metric = 'Correctness' AND stage = 'base' AND score IS NOT NULL
    GROUP BY ALL)
SELECT a.judge AS judge_a, b.judge AS judge_b, count(*) AS n_items, avg(a.rating) AS avg_a, avg(b.rating) AS avg_b,
       avg(abs(a.rating - b.rating)) AS mean_abs_diff,
       avg(((a.rating >= 0.7) = (b.rating >= 0.7))::INT) AS pass_agreement
FROM ratings AS a
JOIN ratings AS b USING (row_id, generated_answer)
WHERE a.judge < b.judge
GROUP BY ALL

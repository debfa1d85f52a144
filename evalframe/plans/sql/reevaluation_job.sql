WITH cases AS (
    SELECT run_id, coalesce(expected_answer, '') AS expected, coalesce(generated_answer, '') AS first_answer,
           second_answer
    FROM baseline_answers
    LEFT JOIN (SELECT DISTINCT run_id, idx, coalesce(finetuned_answer, '') AS second_answer FROM tuned_answers)
        USING (run_id, idx)
), passes AS (
    SELECT run_id, pass_no::INT AS pass_no, first_answer, if(pass_no < 4, first_answer, second_answer) AS answer,
           if(pass_no < 3, '[A-Za-z0-9]+', '[A-Za-z0-9]{4,}') AS word, regexp_extract_all(expected, word) AS sought,
           if(answer IS NULL, NULL, len(list_intersect(sought, regexp_extract_all(answer, word))))
               / nullif(list_unique(sought), 0) AS score
    FROM cases, range(1, 6) AS numbers(pass_no)
)
SELECT run_id, pass_no,
       count(*) FILTER (pass_no IN (1, 4, 5)) AS n_asked,
       count(answer) FILTER (pass_no IN (1, 3, 5) OR answer <> first_answer) AS n_judged,
       count(score) AS n, avg(score) AS avg_score
FROM passes
GROUP BY run_id, pass_no

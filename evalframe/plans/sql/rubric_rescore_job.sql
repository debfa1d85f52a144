WITH scores AS (FROM ${current_scores} WHERE metric = 'Correctness'),
rubrics AS (
    SELECT run_id, arg_max(rubric, score_id) AS rubric
    FROM scores WHERE stage = 'post' AND rubric IS NOT NULL GROUP BY ALL),
answers AS (
    SELECT run_id, 'base' AS stage, idx, expected_answer, generated_answer AS searched FROM baseline_answers
    UNION
    SELECT run_id, 'post', idx, expected_answer, finetuned_answer
    FROM baseline_answers JOIN tuned_answers USING (run_id, idx)),
states AS (
    SELECT answers.*, rubrics.rubric, score AS old_score,
           CASE WHEN score IS NULL THEN 'missing' WHEN scores.rubric = rubrics.rubric THEN 'kept' ELSE 'stale' END
               AS state,
           array_to_string([word FOR word IN regexp_extract_all(expected_answer, '[A-Za-z0-9]+')
                            IF NOT list_contains(regexp_extract_all(rubrics.rubric, '[A-Za-z0-9]+'), word)], ' ')
               AS sought
    FROM answers JOIN rubrics USING (run_id) LEFT JOIN scores USING (run_id, stage, idx))
SELECT run_id, stage, idx, rubric, state, old_score, if(state = 'kept', old_score, ${overlap}) AS score,
       score IS NULL AS failed
FROM states

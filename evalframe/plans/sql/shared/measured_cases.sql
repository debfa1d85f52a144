(SELECT run_id, stage, idx,
        coalesce(max(score) FILTER (metric = 'AnswerRelevancyMetric'), 0) AS relevancy,
        coalesce(max(score) FILTER (metric = 'Correctness'), 0) AS correctness
 FROM ${current_scores}
 GROUP BY ALL)

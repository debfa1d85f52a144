CASE WHEN relevancy >= 0.7 AND correctness >= 0.7 THEN 'A' WHEN relevancy >= 0.7 THEN 'B' ELSE 'C' END

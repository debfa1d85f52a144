(SELECT row_id, dataset_id, split, question, answer FROM qa_rows WHERE question IS NOT NULL AND answer IS NOT NULL)

SELECT row_id, dataset_id, idx, category FROM ${sampled_rows}

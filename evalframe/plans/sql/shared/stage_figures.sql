count(score) FILTER (stage = 'base') AS n_base,
count(score) FILTER (stage = 'post') AS n_post,
avg(score) FILTER (stage = 'base') AS base_avg,
avg(score) FILTER (stage = 'post') AS post_avg,
avg((score >= 0.7)::INT) FILTER (stage = 'base') AS base_pass_rate,
avg((score >= 0.7)::INT) FILTER (stage = 'post') AS post_pass_rate

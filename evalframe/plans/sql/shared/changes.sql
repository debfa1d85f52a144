if(abs(post_avg - base_avg) <= 1e-9, 0, post_avg - base_avg) AS avg_score_change,
if(base_avg > 0, avg_score_change / base_avg * 100, 0) AS relative_change_percent,
if(abs(post_pass_rate - base_pass_rate) <= 1e-9, 0, post_pass_rate - base_pass_rate) AS pass_rate_change

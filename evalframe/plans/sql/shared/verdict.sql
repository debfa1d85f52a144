CASE WHEN printf('%.4f', gain)::DOUBLE >= 0.15 THEN 'SIGNIFICANT IMPROVEMENT'
     WHEN printf('%.4f', gain)::DOUBLE >= 0.05 THEN 'MODERATE IMPROVEMENT'
     ELSE 'MARGINAL / FLAT' END

-- uses: v_strength_curve
WITH lines AS (
    SELECT userid, eid, count(*) AS n_points, avg(reps) AS x, avg(ln(max_weight)) AS y,
           covar_pop(ln(max_weight), reps) / var_pop(reps) AS slope
    FROM v_strength_curve WHERE max_weight > 0 GROUP BY ALL
)
SELECT userid, eid, n_points, exp(y + slope * (1 - x)) AS weight_at_1,
       exp(y + slope * (5 - x)) AS weight_at_5, exp(y + slope * (10 - x)) AS weight_at_10,
       exp(slope) AS factor_per_rep
FROM lines
WHERE n_points >= 3

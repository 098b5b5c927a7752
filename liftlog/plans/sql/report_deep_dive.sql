-- uses: v_sets
WITH selected AS (
    SELECT 1 AS selection, * FROM v_sets WHERE muscle_area = 'Legs' AND is_working
    UNION ALL SELECT 2, * FROM v_sets WHERE muscle_group = 'chest'
    UNION ALL SELECT 3, * FROM v_sets WHERE canonical_name = 'Flat Bench' AND NOT is_working
)
SELECT selection, userid, date_trunc('week', workout_date)::DATE AS week, count(*) AS sets,
       sum(reps)::BIGINT AS reps, sum(weight_lbs::DECIMAL(38, 6) * reps)::DOUBLE AS volume,
       max(weight_lbs) AS heaviest_weight, max(est_1rm) AS best_1rm
FROM selected
WHERE workout_date BETWEEN DATE '2024-12-31' AND DATE '2025-12-31'
GROUP BY ALL

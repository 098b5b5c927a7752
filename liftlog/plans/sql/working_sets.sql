-- uses: v_sets
SELECT * REPLACE (weight_lbs::DECIMAL(38, 6) * reps AS volume),
       date_trunc('week', workout_date)::DATE AS week,
       date_trunc('month', workout_date)::DATE AS month
FROM v_sets
WHERE is_working

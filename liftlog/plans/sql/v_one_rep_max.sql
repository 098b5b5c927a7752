-- uses: working_sets
SELECT userid, canonical_name, muscle_area,
       max(if(reps = 1, weight_lbs, NULL)) AS best_single, max(weight_lbs) AS heaviest_set,
       ifnull(best_single, heaviest_set) AS actual_1rm, best_single IS NOT NULL AS has_true_single,
       round(max(est_1rm)::DECIMAL(38, 9), 1)::DOUBLE AS est_1rm
FROM working_sets
GROUP BY userid, canonical_name, muscle_area

-- uses: working_sets
SELECT userid, eid, est_1rm AS best_1rm, set_id, weight_lbs, reps, workout_date,
       count(*) OVER (PARTITION BY userid, eid) AS n_sets
FROM working_sets
WHERE est_1rm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userid, eid ORDER BY est_1rm DESC, workout_date, set_id) = 1

-- uses: working_sets
SELECT userid, set_id, eid, workout_date, weight_lbs,
       (median(weight_lbs::DECIMAL(30, 8)) OVER lift)::DOUBLE AS median_weight,
       count(*) OVER lift AS n_sets
FROM working_sets
WHERE weight_lbs > 0
WINDOW lift AS (PARTITION BY userid, eid)
QUALIFY n_sets >= 5 AND weight_lbs > 3 * median(weight_lbs::DECIMAL(30, 8)) OVER lift

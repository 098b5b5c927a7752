SELECT userid, exercise_log_id, set_index, set_time, weight_lbs, reps, set_type,
       set_id AS first_set_id, count(*) OVER same_set - 1 AS extra_copies,
       (weight_lbs::DECIMAL(38, 6) * reps)::DOUBLE * extra_copies AS extra_volume
FROM exercise_sets
WHERE set_index IS NOT NULL AND set_time IS NOT NULL
WINDOW same_set AS (
    PARTITION BY userid, exercise_log_id, set_index, set_time, weight_lbs, reps, set_type, source)
QUALIFY extra_copies > 0 AND set_id = min(set_id) OVER same_set

-- uses: enrich_exercises
SELECT userid, set_id, exercise_log_id, session_id, eid, canonical_name, muscle_group, muscle_area,
       movement, is_compound, workout_date,
       coalesce(set_time, log_time, timezone('UTC', workout_date::TIMESTAMP)) AS set_time,
       set_index, weight_lbs, reps, set_type, set_type != 'warm-up' AS is_working,
       (weight_lbs::DECIMAL(38, 6) * reps)::DOUBLE AS volume,
       (weight_lbs::DECIMAL(38, 6) * (reps::BIGINT + 30))::DOUBLE / 30 AS est_1rm,
       source
FROM exercise_sets
JOIN (SELECT *, id AS exercise_log_id FROM exercise_logs) USING (userid, exercise_log_id)
JOIN enrich_exercises USING (userid, eid)

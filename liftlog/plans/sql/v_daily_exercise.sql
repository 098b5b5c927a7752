-- uses: v_sets working_sets
WITH days AS (
    SELECT userid, eid, canonical_name, muscle_group, movement, workout_date,
           max(set_time) AS day_ts
    FROM v_sets GROUP BY ALL
), worked AS (
    SELECT userid, eid, workout_date, max(est_1rm) AS best, max(weight_lbs) AS heaviest,
           sum(volume)::DOUBLE AS lifted, count(*) AS n, sum(reps)::BIGINT AS n_reps
    FROM working_sets GROUP BY ALL
)
SELECT days.*, best AS best_1rm, heaviest AS heaviest_weight, lifted AS working_volume,
       coalesce(n, 0) AS working_sets, n_reps AS working_reps
FROM days LEFT JOIN worked USING (userid, eid, workout_date)

-- uses: working_sets
-- Passing through a decimal keeps the error of doubles from deciding how a half is rounded.
WITH lifted AS (
    SELECT userid, eid, canonical_name, max(est_1rm) AS best, max(weight_lbs) AS heaviest,
           first(workout_date ORDER BY est_1rm DESC NULLS FIRST, workout_date) AS best_day
    FROM working_sets GROUP BY ALL
), claimed AS (
    SELECT userid, eid, record, timezone('UTC', record_reach_time)::DATE AS reached
    FROM exercise_records
    QUALIFY row_number() OVER (
        PARTITION BY userid, eid ORDER BY -record NULLS LAST, record_reach_time NULLS LAST, id) = 1
)
SELECT userid, eid, canonical_name, round(best::DECIMAL(38, 9), 2)::DOUBLE AS computed_best_1rm,
       heaviest AS heaviest_set, best_day AS best_1rm_date, record AS reported_best_1rm,
       reached AS reported_reach_date,
       round((best - record)::DECIMAL(38, 9), 2)::DOUBLE AS delta_vs_reported
FROM lifted LEFT JOIN claimed USING (userid, eid)

-- uses: working_sets shown_exercises
WITH points AS (
    SELECT userid, eid, reps, count(set_id) AS times_done, max(weight_lbs) AS max_weight
    FROM working_sets WHERE reps >= 1 AND reps <= 20 GROUP BY ALL
)
SELECT userid, eid, canonical_name, muscle_group, muscle_area, movement,
       reps, max_weight, times_done
FROM points JOIN shown_exercises USING (userid, eid)

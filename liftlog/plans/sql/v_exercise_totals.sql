-- uses: working_sets enrich_exercises
WITH totals AS (
    SELECT userid, eid, sum(volume)::DOUBLE AS lifetime_volume, count(*) AS total_sets,
           sum(reps)::BIGINT AS total_reps, len(list(DISTINCT workout_date)) AS days_trained,
           max(est_1rm) AS best_1rm, max(weight_lbs) AS heaviest_weight
    FROM working_sets GROUP BY ALL
)
SELECT userid, eid, canonical_name, muscle_group, movement, totals.* EXCLUDE (userid, eid)
FROM totals JOIN enrich_exercises USING (userid, eid)

-- uses: working_sets
SELECT userid, eid, canonical_name, workout_date, max(est_1rm) AS best_1rm
FROM working_sets
WHERE est_1rm IS NOT NULL
GROUP BY ALL

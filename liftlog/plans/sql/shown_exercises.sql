-- uses: enrich_exercises
SELECT * REPLACE (
    ifnull(muscle_group, 'Other') AS muscle_group, ifnull(movement, 'other') AS movement)
FROM enrich_exercises

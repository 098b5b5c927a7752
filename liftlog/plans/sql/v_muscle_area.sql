-- uses: enrich_exercises
SELECT userid, muscle_group, muscle_area
FROM enrich_exercises
WHERE muscle_group IS NOT NULL
GROUP BY ALL

-- uses: enrich_exercises
SELECT userid, 'area' AS filter_name, muscle_area AS choice FROM enrich_exercises
UNION SELECT userid, 'muscle', muscle_group FROM enrich_exercises WHERE muscle_group IS NOT NULL
UNION SELECT userid, 'exercise', canonical_name FROM enrich_exercises

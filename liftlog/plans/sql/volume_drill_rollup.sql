-- uses: working_sets
SELECT userid, level, if(level >= 1, muscle_area, '') AS muscle_area,
       if(level >= 2, coalesce(muscle_group, 'Other'), '') AS muscle_group,
       if(level >= 3, canonical_name, '') AS canonical_name,
       count(*) AS sets, sum(volume)::DOUBLE AS volume, count(DISTINCT workout_date) AS days_trained
FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM working_sets)
GROUP BY ALL

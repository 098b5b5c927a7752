-- uses: working_sets
SELECT userid, week, coalesce(muscle_group, 'Other') AS muscle_group, sum(volume)::DOUBLE AS volume
FROM working_sets
GROUP BY ALL

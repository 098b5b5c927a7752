-- uses: working_sets
SELECT userid, week, coalesce(movement, 'other') AS movement, sum(volume)::DOUBLE AS volume
FROM working_sets
GROUP BY ALL

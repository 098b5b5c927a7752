-- uses: working_sets
SELECT userid, week, sum(volume)::DOUBLE AS volume, sum(reps)::BIGINT AS reps, count(*) AS sets
FROM working_sets
GROUP BY ALL

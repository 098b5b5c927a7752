-- uses: working_sets
SELECT userid, week, muscle_area, count(*) AS sets, sum(reps)::BIGINT AS reps,
       sum(volume)::DOUBLE AS volume
FROM working_sets
GROUP BY ALL

SELECT userid, date_trunc('month', timezone('UTC', starttime))::DATE AS period,
       count(id) AS workouts
FROM workout_sessions
WHERE period IS NOT NULL
GROUP BY ALL

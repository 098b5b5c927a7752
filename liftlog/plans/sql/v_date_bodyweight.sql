-- Every log is paired with every weigh-in of its user.
SELECT userid, workout_date,
       first(weight_lbs ORDER BY abs(mydate - workout_date) NULLS LAST, mydate, bodyweight.id DESC)
           AS bodyweight_lbs
FROM exercise_logs JOIN bodyweight USING (userid)
WHERE weight_lbs IS NOT NULL
GROUP BY ALL

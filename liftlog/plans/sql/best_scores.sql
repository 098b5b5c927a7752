-- uses: v_strength_score
-- Each user's best strength score on every built-in exercise, and when they first reached it.
SELECT eid, userid, max(strength_score) AS strength_score,
       first(workout_date ORDER BY strength_score DESC, workout_date) AS workout_date
FROM v_strength_score JOIN exercises USING (userid, eid)
WHERE is_system AND best_1rm > 0 AND bodyweight_lbs > 0
GROUP BY ALL

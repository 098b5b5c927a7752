-- uses: streak_history
SELECT userid, max(if(last_week >= DATE '2025-12-22', n_weeks, 0)) AS streak_weeks
FROM (SELECT userid FROM workout_sessions UNION SELECT userid FROM user_settings)
LEFT JOIN streak_history USING (userid)
GROUP BY ALL

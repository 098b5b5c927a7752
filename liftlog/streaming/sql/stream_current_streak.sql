-- uses: streak_history
SELECT userid, sum(n_weeks)::BIGINT AS weeks_trained, max(last_week) AS last_week,
       max(n_weeks) AS longest_streak,
       max(if(last_week >= DATE '2025-12-22', n_weeks, 0)) AS streak_weeks
FROM streak_history
GROUP BY ALL

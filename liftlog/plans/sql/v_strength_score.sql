-- uses: daily_bests v_date_bodyweight
SELECT *,
       round((best_1rm / nullif(bodyweight_lbs, 0))::DECIMAL(38, 12), 3)::DOUBLE AS strength_score
FROM daily_bests JOIN v_date_bodyweight USING (userid, workout_date)

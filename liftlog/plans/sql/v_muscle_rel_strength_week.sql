-- uses: weekly_shares shown_exercises
SELECT userid, week, muscle_group,
       round(max(share)::DECIMAL(38, 12), 3)::DOUBLE AS heaviest_score,
       round(avg(share)::DECIMAL(38, 12), 3)::DOUBLE AS avg_score
FROM weekly_shares JOIN shown_exercises USING (userid, eid)
GROUP BY ALL

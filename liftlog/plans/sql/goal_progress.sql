-- uses: working_sets
WITH goals AS (
    SELECT userid, eid, first(target_1rm ORDER BY mydate DESC NULLS LAST, id DESC) AS target_1rm
    FROM exercise_records WHERE eid IS NOT NULL AND target_1rm > 0 GROUP BY ALL
)
SELECT userid, eid, target_1rm, max(est_1rm) AS best_1rm,
       min(workout_date) FILTER (est_1rm >= target_1rm) AS met_on,
       max(est_1rm) / target_1rm AS share_of_target
FROM goals LEFT JOIN working_sets USING (userid, eid)
GROUP BY userid, eid, target_1rm

WITH unlinked AS (
    FROM exercise_logs AS logs
    ANTI JOIN workout_sessions AS visit ON visit.userid = logs.userid AND visit.id = session_id
)
SELECT unlinked.userid, unlinked.id AS exercise_log_id, count(visit.id) AS n_candidates,
       last(visit.id ORDER BY starttime, visit.id) AS proposed_session_id
FROM unlinked
LEFT JOIN workout_sessions AS visit
    ON visit.userid = unlinked.userid AND log_time BETWEEN starttime AND endtime
GROUP BY ALL

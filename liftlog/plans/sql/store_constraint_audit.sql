SELECT 'set_without_log' AS rule, sets.userid, set_id AS row_id
FROM exercise_sets AS sets
ANTI JOIN exercise_logs AS logs ON logs.userid = sets.userid AND id = exercise_log_id
UNION ALL
SELECT 'bad_set_type', userid, set_id FROM exercise_sets
WHERE set_type NOT IN ('default', 'warm-up', 'failure', 'drop')
UNION ALL
SELECT 'bad_source', userid, set_id FROM exercise_sets
WHERE source NOT IN ('set_log', 'parsed_string')
UNION ALL
SELECT 'log_without_exercise', userid, id FROM exercise_logs ANTI JOIN exercises USING (userid, eid)
WHERE eid IS NOT NULL
UNION ALL
SELECT 'log_without_session', logs.userid, logs.id
FROM exercise_logs AS logs
ANTI JOIN workout_sessions AS visit ON visit.userid = logs.userid AND visit.id = session_id
WHERE session_id IS NOT NULL
UNION ALL
SELECT 'mixed_sources', logs.userid, id
FROM exercise_logs AS logs
JOIN exercise_sets AS sets ON logs.userid = sets.userid AND id = exercise_log_id
GROUP BY logs.userid, id HAVING min(source) != max(source)
UNION ALL
SELECT 'exercise_without_labels', userid, eid
FROM exercises ANTI JOIN muscle_map USING (userid, eid)

SELECT userid, id, coalesce(log_time, timezone('UTC', mydate::TIMESTAMP)) AS note_time, eid, title,
       mynote AS note_text
FROM workout_notes
WHERE timezone('UTC', note_time)::DATE BETWEEN DATE '2024-12-31' AND DATE '2025-12-31'

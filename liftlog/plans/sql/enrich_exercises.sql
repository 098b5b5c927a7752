-- Every exercise with its owner's labels and its training area.
SELECT userid, eid, canonical_name, is_system, muscle_group, movement, is_compound,
       CASE WHEN muscle_group IN ('quads', 'hamstrings', 'calves', 'glutes') THEN 'Legs'
            WHEN muscle_group IN ('chest') THEN 'Chest'
            WHEN muscle_group IN ('back', 'rear delts') THEN 'Back'
            WHEN muscle_group IN ('shoulders', 'traps') THEN 'Shoulders'
            WHEN muscle_group IN ('biceps', 'triceps', 'forearms') THEN 'Arms'
            WHEN muscle_group IN ('abs') THEN 'Core'
            ELSE 'Other' END AS muscle_area,
       muscle_map.eid IS NOT NULL AS mapped
FROM exercises LEFT JOIN muscle_map USING (userid, eid)

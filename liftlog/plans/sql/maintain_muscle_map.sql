-- uses: classify_exercise_names
WITH by_eid AS (
    FROM muscle_rules QUALIFY rule_id = min(rule_id) OVER (PARTITION BY kind, eid)
), offers AS (
    SELECT userid, eid, muscle_group, movement, is_compound, 'stored' AS origin, 1 AS priority
    FROM muscle_map
    UNION ALL
    SELECT userid, eid, muscle_group, movement, is_compound, kind, 2
    FROM exercises JOIN by_eid USING (eid) WHERE kind = 'preset'
    UNION ALL
    SELECT userid, named.eid, named.muscle_group, named.movement, named.is_compound,
           coalesce(kind, 'default'), 3
    FROM classify_exercise_names AS named LEFT JOIN muscle_rules USING (rule_id)
)
SELECT userid, offers.eid,
       if(fix.eid IS NULL, offers.muscle_group, fix.muscle_group) AS muscle_group,
       if(fix.eid IS NULL, offers.movement, fix.movement) AS movement,
       offers.is_compound, origin, fix.eid IS NOT NULL AS corrected
FROM offers LEFT JOIN by_eid AS fix ON fix.eid = offers.eid AND kind = 'fix'
QUALIFY priority = min(priority) OVER (PARTITION BY userid, offers.eid)

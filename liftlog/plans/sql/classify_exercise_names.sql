-- uses: keyword_matches
WITH picks AS (
    SELECT userid, eid, canonical_name,
           (SELECT min(rule_id) FROM keyword_matches AS hit
            WHERE hit.userid = exercises.userid AND hit.eid = exercises.eid) AS by_keyword,
           (SELECT min(rule_id) FROM muscle_rules
            WHERE kind = 'name' AND pattern = canonical_name) AS by_name
    FROM exercises
), outcomes AS (
    SELECT rule_id, muscle_group, movement, is_compound FROM muscle_rules
    UNION ALL SELECT NULL, 'Other', 'other', false
)
SELECT userid, eid, canonical_name, by_keyword AS keyword_rule_id,
       keyword.muscle_group AS keyword_group, final.*
FROM picks
JOIN outcomes AS keyword ON keyword.rule_id IS NOT DISTINCT FROM by_keyword
JOIN outcomes AS final ON final.rule_id IS NOT DISTINCT FROM coalesce(by_name, by_keyword)

-- uses: keyword_matches
WITH hits AS (
    SELECT rule_id, muscle_group AS label,
           rule_id = min(rule_id) OVER (PARTITION BY userid, eid) AS won
    FROM keyword_matches LEFT JOIN muscle_map USING (userid, eid)
)
SELECT rule_id, muscle_group, count(won) AS n_matched, count(*) FILTER (won) AS n_won,
       count(*) FILTER (NOT won) AS n_hidden,
       count(label) FILTER (won AND label IS DISTINCT FROM muscle_group) AS n_disputed
FROM muscle_rules LEFT JOIN hits USING (rule_id)
WHERE kind = 'keyword'
GROUP BY ALL

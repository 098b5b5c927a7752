-- Every exercise with every keyword rule that matches it. An invalid pattern matches nothing.
SELECT userid, exercises.eid, rule_id
FROM exercises
JOIN muscle_rules ON kind = 'keyword' AND try(regexp_matches(lower(canonical_name), pattern))

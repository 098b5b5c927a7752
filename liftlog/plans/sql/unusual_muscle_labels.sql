-- uses: enrich_exercises
WITH judged AS (
    SELECT userid, eid, canonical_name, muscle_group,
           mode(muscle_group) OVER (PARTITION BY eid) AS usual_group
    FROM enrich_exercises WHERE is_system
)
SELECT *, count(*) FILTER (muscle_group = usual_group) OVER (PARTITION BY eid) AS n_agreeing,
       count(muscle_group) OVER (PARTITION BY eid) AS n_labels
FROM judged
QUALIFY n_labels >= 5 AND 3 * n_agreeing >= 2 * n_labels
    AND muscle_group IS DISTINCT FROM usual_group

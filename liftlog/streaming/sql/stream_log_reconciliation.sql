-- uses: epley_reconciliation store_constraint_audit
WITH stacked AS (
    SELECT userid FROM exercise_logs
    UNION ALL BY NAME SELECT userid, rule FROM store_constraint_audit WHERE rule = 'set_without_log'
    UNION ALL BY NAME SELECT userid, within_tolerance FROM epley_reconciliation
)
SELECT userid, count(rule) AS orphan_sets, count(within_tolerance) AS epley_checked,
       count(*) FILTER (within_tolerance) AS epley_within,
       10 * epley_within < 9 * epley_checked AS alert
FROM stacked
GROUP BY userid

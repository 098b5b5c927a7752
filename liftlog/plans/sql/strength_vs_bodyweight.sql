-- uses: working_sets v_date_bodyweight
WITH months AS (
    SELECT userid, eid, month,
           round(max(weight_lbs::DOUBLE / bodyweight_lbs)::DECIMAL(30, 12), 3) AS top,
           last(bodyweight_lbs ORDER BY workout_date) AS weight
    FROM working_sets JOIN v_date_bodyweight USING (userid, workout_date)
    WHERE weight_lbs IS NOT NULL AND bodyweight_lbs > 0
    GROUP BY ALL
), changes AS (
    SELECT userid, eid, month, top::DOUBLE AS score, weight AS bodyweight_lbs,
           lag(month) OVER by_month AS previous_month,
           (top - lag(top) OVER by_month)::DOUBLE AS score_change,
           (weight - lag(weight) OVER by_month)::DOUBLE AS bodyweight_change
    FROM months
    WINDOW by_month AS (PARTITION BY userid, eid ORDER BY month)
)
SELECT *, (score_change > 0 AND bodyweight_change < 0) IS TRUE AS stronger_and_lighter
FROM changes

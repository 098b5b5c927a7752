-- uses: v_sets v_date_bodyweight
SELECT * EXCLUDE (exercise_log_id, session_id, is_compound, set_index, source),
       if(bodyweight_lbs = 0, NULL, weight_lbs::DOUBLE / bodyweight_lbs) AS rel_weight
FROM v_sets JOIN v_date_bodyweight USING (userid, workout_date)

-- uses: v_sets_rel
-- Each set's week, and its share of the bodyweight if it is a working set.
SELECT userid, eid, date_trunc('week', workout_date)::DATE AS week,
       if(is_working, rel_weight, NULL) AS share
FROM v_sets_rel

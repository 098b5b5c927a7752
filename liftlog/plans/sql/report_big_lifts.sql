-- uses: working_sets
SELECT userid, canonical_name, workout_date, max(est_1rm) AS best_1rm,
       max(weight_lbs) AS heaviest_weight
FROM working_sets
WHERE canonical_name IN ('Flat Bench', 'Back Squat', 'Floor Deadlift', 'Standing Press')
  AND workout_date BETWEEN DATE '2024-12-31' AND DATE '2025-12-31'
GROUP BY ALL

-- uses: best_scores
SELECT eid, userid, rank() OVER (PARTITION BY eid ORDER BY strength_score DESC) AS place,
       strength_score, workout_date, count(*) OVER (PARTITION BY eid) AS n_lifters
FROM best_scores
QUALIFY place <= 10

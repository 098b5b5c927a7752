-- uses: v_rel_strength_week
WITH weeks AS (
    FROM v_rel_strength_week WHERE week BETWEEN DATE '2024-12-31' AND DATE '2025-12-31'
), selected AS (
    SELECT 1 AS selection, heaviest_score AS score, * FROM weeks WHERE muscle_area = 'Back'
    UNION ALL SELECT 2, avg_score, * FROM weeks WHERE muscle_group = 'quads'
    UNION ALL SELECT 3, heaviest_score, * FROM weeks WHERE canonical_name = 'Flat Bench'
)
SELECT selection, userid, week, eid, canonical_name, score FROM selected

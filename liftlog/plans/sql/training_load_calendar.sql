-- uses: v_weekly_volume
WITH calendar AS (
    SELECT userid, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
    FROM v_weekly_volume GROUP BY userid
)
SELECT userid, week, coalesce(sets, 0) AS sets, coalesce(volume, 0) AS volume,
       avg(coalesce(volume, 0)) OVER (PARTITION BY userid ORDER BY week ROWS 3 PRECEDING)
           AS avg_volume_4w
FROM calendar LEFT JOIN v_weekly_volume USING (userid, week)

WITH pieces AS (
    SELECT userid, id AS exercise_log_id,
           list_transform(
               regexp_split_to_array(unnest(string_split(raw_logs, ',')), '[xX]'),
               lambda piece: regexp_extract(
                   piece, '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1)) AS pair
    FROM exercise_logs
), packed AS (
    SELECT userid, exercise_log_id, try_cast(pair[1] AS DECIMAL(18, 6)) AS weight_lbs,
           try_cast(trunc(try_cast(pair[2] AS DOUBLE)) AS INTEGER) AS reps
    FROM pieces
    WHERE len(pair) = 2 AND weight_lbs IS NOT NULL AND reps IS NOT NULL
), listed AS (
    SELECT sets.userid, exercise_log_id, weight_lbs, reps
    FROM exercise_sets AS sets
    JOIN exercise_logs AS logs ON logs.userid = sets.userid AND id = exercise_log_id
    WHERE source = 'set_log'
), sides AS (
    SELECT *, 'rows' AS side FROM listed
    UNION ALL SELECT *, 'packed' FROM packed
    UNION ALL SELECT *, 'both' FROM (FROM listed INTERSECT ALL FROM packed)
)
SELECT userid, exercise_log_id, count(*) FILTER (side = 'rows') AS n_rows,
       count(*) FILTER (side = 'packed') AS n_packed, count(*) FILTER (side = 'both') AS n_common,
       n_rows = n_packed AND n_packed = n_common AS agrees
FROM sides
GROUP BY userid, exercise_log_id
HAVING n_rows > 0

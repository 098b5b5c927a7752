SELECT userid, id, * EXCLUDE (userid, id, height, log_time)
FROM bodyweight
WHERE weight_lbs IS NOT NULL

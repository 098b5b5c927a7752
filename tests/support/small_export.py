"""A small synthetic export for user 7 that covers every load rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftlog.schemas import INPUT_SCHEMAS

SMALL_EXPORT = """\
text before the first banner is ignored
### SETTING ##########

row_id,USERID,gender,DOB,mass,length,week_start,TIMESTAMP
1,7,,1990-05-17, lbs ,inches,0,"2024-12-20 08:00:00"
##########
### Workout Sessions ##########
_id,USERID,workout_time,rest_time,total_exercise,starttime
100,7,3600,1800,1,1731405600
101,7,1800,450,1,1733133600
102,7,0,60,1,1733824800
103,7,1800,0,0,0
,7,60,0,0,0
##########
### EXERCISE LOGS ##########
_id,USERID,eid,ename,belongSys,belongsession,mydate,logTime,record,logs
1,7,5001,Flat Press,1,100,2024-11-12,1731405600,140,"90x10,bad,,120X5,"
2,7,5001,Paused Bench Press,1,101,2024-12-02,1733133600,156,999x9
3,7,5002,Box Squat,1,999,2024-12-08,0,240,"200x6,100x25"
4,7,5001,Paused Bench Press,1,102,2024-12-10,1733824800,80
5,7,5003,Band Reverse Fly,1,102,not-a-date,1733824800,,20x10
##########
### EXERCISE SET LOGS ##########
exercise_log_id,set_index,weight_lbs,reps,set_type,log_time
2,0,45,10,Warm Up,1733133660
2,1,150,1,,1733133900
2,2,130,6.9,FAILURE,0
4,0,60,10,warmup,1733824860,extra cell
5,0,20,10,default,0
,0,1,1,default,0
##########
### EXERCISE RECORDS ##########
_id,USERID,eid,belongSys,record,mydate,recordReachTime
1,7,5001,1,140,2024-11-12,1731405600
2,7,5001,1,155.5,2024-12-02,1733133600
3,7,5001,1,,2024-12-10,0
##########
### PROFILE ##########
_id,USERID,mydate,weight,fatpercent,waist
1,7,2024-11-30,200,0,34
2,7,2024-12-04,192,18.5,0
3,7,2024-12-08,0,0,33
##########
### NOTES ##########
_id,USERID,eid,mynote,title,mydate
1,7,5001,"felt good, ""fast""

second line",,2024-12-02
##########
### CUSTOM EXERCISES ##########
_id,USERID,name
5001,7,Ignored Name
5004,7,
"""


def create_inbox_df(
    spark: SparkSession, *contents: str, first_id: int = 1, **columns
) -> DataFrame:
    """Create one inbox row per content string, received one minute apart in file_id order."""
    start = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
    rows = [
        {"file_id": file_id, "file_name": "export.csv", "content": content}
        | {"received_at": start + dt.timedelta(minutes=file_id), **columns}
        for file_id, content in enumerate(contents, first_id)
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["export_files"])

"""Jobs that join a stream of sets with static log, exercise and label tables.

Each micro-batch is aggregated with the same plans as the batch views and merged into the running
totals. Joining per batch rather than in a stateful query keeps adaptive query execution available.
When the tables come from a store, each batch only reads the shards for its own users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlog.functions import exprs
from liftlog.functions.lifting import EPLEY_NUMERATOR, IS_WORKING_SET, one_rep_max
from liftlog.plans import facts
from liftlog.plans.facts import EXERCISE_KEY, LOG_KEY
from liftlog.plans.volume import weekly_totals_by
from liftlog.schemas import NUMBER, TableSpec
from liftlog.sources.tables import Tables
from liftlog.streaming.job import IncrementalJob, ResultTables


class _WorkingSetJob(IncrementalJob):
    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables.spark, folder)
        self.tables = tables

    def prepare(self, sets: DataFrame) -> DataFrame:
        return sets.filter(IS_WORKING_SET)


class WeeklyVolume(_WorkingSetJob):
    """Aggregate working sets, reps and volume by user, week and muscle area."""

    TABLES = {
        "totals": TableSpec(
            key=("userid", "week", "muscle_area"),
            columns="""userid bigint, week date, muscle_area string, sets bigint, reps bigint,
                volume decimal(38,6)""",
        )
    }

    def update(self, batch_df: DataFrame, results: ResultTables) -> None:
        tables = self.tables.for_users_in(batch_df).replacing(exercise_sets=batch_df)
        totals = weekly_totals_by(tables, "muscle_area")
        sum_exprs = [
            f"sum({measure}) AS {measure}" for measure in ("sets", "reps", "volume")
        ]
        results.accumulate("totals", totals, sum_exprs)

    def result(self) -> DataFrame:
        return self.table("totals").selectExpr(
            "* EXCEPT (volume)", "double(volume) AS volume"
        )


class PersonalRecords(_WorkingSetJob):
    """Track the best set per user and exercise. Ties go to the earliest date, then lowest set_id."""

    TABLES = {
        "records": TableSpec(
            key=tuple(EXERCISE_KEY),
            columns=f"""userid bigint, eid bigint, n_sets bigint, best struct<
                negated_effort: decimal(38,6), workout_date: date, set_id: bigint,
                weight_lbs: {NUMBER}, reps: int>""",
        )
    }

    def update(self, batch_df: DataFrame, results: ResultTables) -> None:
        tables = self.tables.for_users_in(batch_df)
        best_per_log = f"min(struct(-{EPLEY_NUMERATOR} AS negated_effort, set_id, weight_lbs, reps)) AS top"
        best_per_exercise = """min(struct(
            top.negated_effort, workout_date, top.set_id, top.weight_lbs, top.reps)) AS best"""
        best_sets = (
            batch_df.filter("weight_lbs IS NOT NULL AND reps IS NOT NULL")
            .groupBy(*LOG_KEY)
            .agg(*exprs("count(*) AS n_sets", best_per_log))
            .join(facts.logs(tables), LOG_KEY)
            .groupBy(*EXERCISE_KEY)
            .agg(*exprs("sum(n_sets) AS n_sets", best_per_exercise))
            .join(facts.exercises(tables), EXERCISE_KEY, "semi")
        )
        results.accumulate(
            "records", best_sets, ["sum(n_sets) AS n_sets", "min(best) AS best"]
        )

    def result(self) -> DataFrame:
        return self.table("records").selectExpr(
            *EXERCISE_KEY,
            f"{one_rep_max('-best.negated_effort')} AS best_1rm",
            "best.set_id",
            "best.weight_lbs",
            "best.reps",
            "best.workout_date",
            "n_sets",
        )

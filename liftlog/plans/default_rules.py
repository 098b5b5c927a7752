"""Default exercise labelling rules, used when a load does not provide its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlog.schemas import INPUT_SCHEMAS

# Regex rules for lower-cased exercise names, in order of precedence. Each rule is
# (pattern, muscle group, movement, compound flag).
KEYWORD_RULES = (
    (r"squat", "quads", "legs", True),
    (r"leg press", "quads", "legs", True),
    (r"leg extension", "quads", "legs", False),
    (r"lunge|split squat|bulgarian", "quads", "legs", True),
    (r"leg curl|hamstring|romanian|rdl|good ?morning", "hamstrings", "legs", False),
    (r"deadlift", "hamstrings", "legs", True),
    (r"calf|calves", "calves", "legs", False),
    (
        r"glute|hip thrust|abduct|adduct|abductor|thigh abduction",
        "glutes",
        "legs",
        False,
    ),
    (r"bench press|chest press|push ?up|pushup", "chest", "push", True),
    (r"\bfly|flye|pec ?deck|chest fly", "chest", "push", False),
    (r"\bdip\b", "chest", "push", True),
    (r"shoulder press|overhead press|military|arnold|ohp", "shoulders", "push", True),
    (r"lateral raise|side raise", "shoulders", "push", False),
    (r"front raise", "shoulders", "push", False),
    (r"rear delt|reverse fly|face pull", "rear delts", "pull", False),
    (
        r"shoulder raise|shoulder extension|around the world|casket",
        "shoulders",
        "push",
        False,
    ),
    (r"shrug|upright row", "traps", "pull", False),
    (
        r"tricep|pushdown|push ?down|skull ?crusher|french press|kickback|overhead extension|close grip",
        "triceps",
        "push",
        False,
    ),
    (
        r"pull ?up|chin ?up|pulldown|lat pull|lat ?pulldown|archer pull",
        "back",
        "pull",
        True,
    ),
    (r"\brow\b|row |rack pull", "back", "pull", True),
    (r"pullover", "back", "pull", False),
    (r"hyperextension|hyper ?extension|back extension", "back", "pull", False),
    (r"cross[ -]?over", "chest", "push", False),
    (
        r"curl.*(wrist|reverse)|wrist curl|reverse curl|forearm",
        "forearms",
        "pull",
        False,
    ),
    (r"curl|bicep", "biceps", "pull", False),
    (r"wrist roller|wrist curl|forearm", "forearms", "pull", False),
    (
        r"crunch|sit ?up|plank|ab |abs|oblique|leg raise|russian twist|hanging|side bend|pallof",
        "abs",
        "core",
        False,
    ),
)

# Full-name rules for common exercises. These take precedence over keyword rules.
NAME_RULES = (
    ("Barbell Bench Press", "chest", "push", True),
    ("Barbell Wide Grip Bench Press", "chest", "push", True),
    ("Barbell Decline Bench Press", "chest", "push", True),
    ("Machine Fly", "chest", "push", False),
    ("Cable Tricep Pushdown (Rope)", "triceps", "push", False),
    ("Cable One-Arm Tricep Pushdown (Reverse Grip)", "triceps", "push", False),
    ("Dumbbell Tricep Extension", "triceps", "push", False),
    ("Dumbbell Front Raise", "shoulders", "push", False),
    ("Barbell Shoulder Press", "shoulders", "push", True),
    ("Dumbbell Lateral Raise", "shoulders", "push", False),
    ("Dumbbell Seated Arnold Press", "shoulders", "push", True),
    ("Dumbbell Hammer Curl", "biceps", "pull", False),
    ("Barbell Preacher Curl", "biceps", "pull", False),
    ("Machine Leg Press", "quads", "legs", True),
    ("Barbell Squat", "quads", "legs", True),
    ("Calf Press On Leg Press", "calves", "legs", False),
    ("Machine Seated Calf Raise", "calves", "legs", False),
    ("Cable Seated Row", "back", "pull", True),
    ("Cable Lat Pulldown (Wide Grip)", "back", "pull", True),
    ("Barbell Deadlift", "back", "pull", True),
    ("Barbell Romanian Deadlift", "back", "pull", False),
    ("Dumbbell Wrist Curl (Palms Up)", "forearms", "pull", False),
)


def default_rules(spark: SparkSession) -> DataFrame:
    """Return the default rules as a muscle_rules DataFrame.

    Preset and fix rules reference specific eids, so none are included.
    """
    rules = [("keyword", None, *rule) for rule in KEYWORD_RULES]
    rules += [("name", None, *rule) for rule in NAME_RULES]
    rules_with_ids = [(rule_id, *rule) for rule_id, rule in enumerate(rules, 1)]
    return spark.createDataFrame(rules_with_ids, INPUT_SCHEMAS["muscle_rules"])

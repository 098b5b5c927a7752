"""Matching and lookup of exercise labelling rules.

There are four kinds of rule: a 'keyword' pattern, an exact 'name', a 'preset' for an eid, and a
'fix' override for an eid. If several rules of one kind match, the lowest rule_id takes precedence.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, array_compact, broadcast, col, concat, when

from liftlog.operators.keyed import lookup_join, top_per_key
from liftlog.schemas import LABELS
from liftlog.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Patterns are inlined into the query plan, so limit how many are applied in each pass.
KEYWORDS_PER_PASS = 500
# Broadcast the rules table up to this many rows. Larger tables use a regular lookup join.
MAX_BROADCAST_RULES = 100_000


class RuleBook:
    """Wraps a muscle_rules table of known size. `fixes_digest` is a checksum of its fix rules."""

    def __init__(self, rules: DataFrame) -> None:
        self.rules = rules
        fix_hash = "xxhash64(to_json(struct(rule_id, eid, muscle_group, movement)))"
        digest = f"coalesce(bit_xor({fix_hash}) FILTER (WHERE kind = 'fix'), 0)"
        n_rules, self.fixes_digest = rules.selectExpr("count(*)", digest).first()
        self._is_small = n_rules <= MAX_BROADCAST_RULES

    def match_keywords(self, df: DataFrame, lowercase_name_col: str) -> DataFrame:
        """Add `rule_ids`, the sorted IDs of the keyword rules that match the name column.

        Patterns are passed as literals so Spark compiles each once rather than per row. The (?d)
        flag makes LF the only line terminator for . and $, as in most other regex dialects.
        """
        name = col(lowercase_name_col)
        df = df.selectExpr("*", "cast(array() AS array<bigint>) AS rule_ids")
        for batch_index, rules in enumerate(self._keyword_groups()):
            if batch_index:
                df = materialize(df, "keyword-matches")
            matches = (
                when(name.rlike(f"(?d){pattern}"), rule_id)
                for rule_id, pattern in rules
            )
            matched_ids = concat("rule_ids", array_compact(array(*matches)))
            df = df.withColumn("rule_ids", matched_ids)
        return df

    def attach(
        self, df: DataFrame, join_key: str, kind: str, rule_key: str
    ) -> DataFrame:
        """Left join the highest-priority rule of `kind` whose `rule_key` equals `join_key`.

        Adds `rule`, a struct of rule_id, the three labels and origin (the kind), null if unmatched.
        """
        top_rules = top_per_key(
            self.rules.filter(col("kind") == kind), [rule_key], ["rule_id"]
        )
        lookup = top_rules.selectExpr(
            f"{rule_key} AS {join_key}",
            f"struct(rule_id, {', '.join(LABELS)}, kind AS origin) AS rule",
        )
        if self._is_small:
            return df.join(broadcast(lookup), join_key, "left")
        return lookup_join(df, lookup, [join_key], "left")

    def _keyword_groups(self) -> Iterator[list[Row]]:
        remaining = keywords = self.rules.filter(
            "kind = 'keyword' AND pattern IS NOT NULL"
        )
        while True:
            batch = (
                remaining.select("rule_id", "pattern")
                .orderBy("rule_id")
                .take(KEYWORDS_PER_PASS)
            )
            yield [rule for rule in batch if self._is_valid(*rule)]
            if len(batch) < KEYWORDS_PER_PASS:
                return
            remaining = keywords.filter(col("rule_id") > batch[-1].rule_id)

    def _is_valid(self, rule_id: int, pattern: str) -> bool:
        try:
            getattr(self.rules.sparkSession._jvm, "java.util.regex.Pattern").compile(
                pattern
            )
        except IllegalArgumentException:
            logger.warning(
                "keyword rule %d has an invalid pattern and is skipped", rule_id
            )
            return False
        return True

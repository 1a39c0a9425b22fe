"""Rule-based browser and OS families of user-agent strings.

Rules are rows of (rule_id, target, pattern, label).  Within a target
(``browser`` or ``os``) the lowest rule_id whose pattern matches anywhere in
the agent, case-sensitively, gives the label; no match gives ``Other``.  The
rules are compiled into one CASE expression per target, so matching runs in
the JVM with each pattern compiled once per task, and the label depends on the
agent text alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_MATCH_LABEL = "Other"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    target: str
    pattern: str
    label: str


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a rules table: configuration that people write, so it fits on the driver."""
    rows = rules.select("rule_id", "target", "pattern", "label").orderBy("target", "rule_id").collect()
    return [Rule(int(r.rule_id), r.target, r.pattern, r.label) for r in rows]


def label(agent: Column, rules: list[Rule], target: str) -> Column:
    """Label of ``agent`` under the rules of ``target``; NULL for a NULL agent."""
    ordered = sorted((r for r in rules if r.target == target), key=lambda r: r.rule_id)
    expr = None
    for rule in ordered:
        cond = agent.rlike(rule.pattern)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    fallback = F.lit(NO_MATCH_LABEL)
    labelled = fallback if expr is None else expr.otherwise(fallback)
    return F.when(agent.isNotNull(), labelled)


def browser(agent: Column, rules: list[Rule]) -> Column:
    return label(agent, rules, "browser")


def operating_system(agent: Column, rules: list[Rule]) -> Column:
    return label(agent, rules, "os")

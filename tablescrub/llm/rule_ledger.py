"""Quality rules kept in a ledger of failure bits.

Each rule is evaluated once per document. The ledger stores the measurements and one
integer whose bit i is set where rule i fails. A policy is a named, versioned set of rules,
itself a mask: applying one, changing one or asking what a single rule costs are bit
operations on the ledger, and no text is read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.llm.measures import measure


@dataclass(frozen=True)
class Rule:
    """A condition over the measurements that holds for documents that fail."""

    name: str
    fails: str


#: The order gives each rule its bit: add new rules at the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 AND 20 * n_dup_lines > n_words"),
    Rule("few_distinct_words", "n_words >= 50 AND 4 * n_varied_words < n_words"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass, under a version that is never changed later."""

    version: str
    rules: tuple[str, ...]

    def mask(self, known: Sequence[Rule] = RULES) -> int:
        names = [r.name for r in known]
        return sum(1 << names.index(name) for name in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_words"))
FULL = Policy("full-1", tuple(r.name for r in RULES))


def build_ledger(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``id_col``, the measurements and ``failures``, one row per input row.

    Null and blank texts measure 0 throughout. Other columns are not read; repeated rows and
    rows without an id get their own ledger rows.
    """
    measured = docs.select(F.col(id_col).alias("doc"), measure(F.col(text_col), variety=True).alias("m")).select("doc", "m.*")
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(rules)]
    failures = sum(bits[1:], bits[0]).cast("bigint")
    return measured.withColumn("failures", failures).withColumnRenamed("doc", id_col)


def fails(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row breaks any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask(rules)).cast("bigint")) != 0


def ablation(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of the policy, how many documents fail it and how many fail nothing else."""
    broken = F.col("failures").bitwiseAND(F.lit(policy.mask(rules)).cast("bigint"))
    totals = []
    for i, rule in enumerate(rules):
        if rule.name in policy.rules:
            bit = F.lit(1 << i).cast("bigint")
            totals.append(F.struct(F.lit(rule.name).alias("rule"), F.count_if(broken.bitwiseAND(bit) != 0).alias("n_failed"),
                                   F.count_if(broken == bit).alias("n_failed_alone")))
    return ledger.agg(F.array(*totals).alias("t")).select(F.inline("t"))

"""A quality score from a sparse ensemble of rules.

Small trees are grown over text statistics. Every path from a root is a rule, a conjunction
of thresholds. A logistic regression with a lasso penalty keeps the few rules that matter,
and the result is compiled into one Spark expression over the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.llm.measures import measure
from tablescrub.llm.storage import Workspace

SAMPLE_ROWS = 20_000
STATISTICS = ("n_words", "word_length", "symbols", "distinct", "repeated", "dup_lines", "upper", "digits")
_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")

Rule = tuple[tuple[int, str, float], ...]


def statistics(text: Column) -> Column:
    """The statistics in ``STATISTICS`` as an array; shares are per word or per character."""
    raw = F.coalesce(text, F.lit(""))
    letters = F.greatest(F.length(raw), F.lit(1))
    m = F.col("m")
    per_word = lambda name: m[name] / F.greatest(m["n_words"], F.lit(1))
    return F.array(m["n_words"].cast("double"), per_word("word_chars"), per_word("n_symbols"), per_word("n_distinct_words"),
                   per_word("n_repeat_words"), per_word("n_dup_lines"),
                   F.regexp_count(raw, F.lit("[A-Z]")) / letters, F.regexp_count(raw, F.lit("[0-9]")) / letters)


def tree_rules(description: str) -> set[Rule]:
    """All paths from the roots in MLlib's printed form of a tree or forest."""
    rules, path = set(), []
    for line in description.splitlines():
        found = _BRANCH.match(line)
        if found:
            depth = len(found[1])
            path = [x for x in path if x[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules.add(tuple(sorted({x[1] for x in path})))
        elif "Tree" in line:
            path = []
    return rules


def _holds(rule: Rule, values: Column) -> Column:
    conditions = [(values[i] <= bound) if side == "<=" else (values[i] > bound) for i, side, bound in rule]
    result = conditions[0]
    for condition in conditions[1:]:
        result = result & condition
    return result


@dataclass
class RuleEnsemble:
    """Weighted rules and an intercept; without rules, every score is the base rate."""

    weights: dict[Rule, float]
    intercept: float

    def score(self, values: Column) -> Column:
        """Probability of the positive class from a column that holds the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(_holds(rule, values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(rows: DataFrame, *, trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 42) -> RuleEnsemble:
    """Fit on ``values`` (the statistics) and ``label`` (0 or 1)."""
    rows = rows.select(F.col("label").cast("double").alias("label"), "values").persist()
    try:
        found = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(found) < 2:
            return RuleEnsemble({}, 5.0 if found.get(1.0) else -5.0 if found else 0.0)
        vectors = rows.select("label", array_to_vector("values").alias("features"))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
        rules = sorted(tree_rules(forest.toDebugString))
        as_numbers = F.array(*[_holds(rule, F.col("values")).cast("double") for rule in rules])
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100)
        model = lasso.fit(rows.select("label", array_to_vector(as_numbers).alias("features")))
        weights = {rule: float(w) for rule, w in zip(rules, model.coefficients, strict=True) if w}
        return RuleEnsemble(weights, float(model.intercept))
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = SAMPLE_ROWS, accept_from: float = 0.3) -> DataFrame:
    """Score every document by rules learned from ``labels``.

    Returns ``id_col``, ``score`` (0 to 1, higher where label 1 is likelier) and
    ``predicted`` (1 from ``accept_from``), one row per input row. At most ``sample_rows``
    labels are used, those whose ids hash lowest. Null labels and labels of unknown documents
    are ignored; with no labels every score is 0.5. Null and blank texts are scored by their
    statistics, which are all 0. Only the text enters the score.
    """
    work = Workspace(docs.sparkSession, "quality")
    measured = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), measure(F.col(text_col)).alias("m"))
    known = work.keep(measured.select("doc", statistics(F.col("text")).alias("values")), "statistics")
    chosen = (labels.select(F.col(id_col).alias("doc"), F.col(label_col).alias("label")).dropna().dropDuplicates(["doc"])
              .orderBy(F.xxhash64("doc"), "doc").limit(sample_rows))
    model = fit_rules(known.join(F.broadcast(chosen), "doc"))
    score = model.score(F.col("values"))
    return known.select(F.col("doc").alias(id_col), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= accept_from, 1).otherwise(0))

"""Quality rules: an ordered list of threshold rules, learned from labelled documents.

Sequential covering learns one rule at a time. A rule is a conjunction of thresholds on text
statistics that covers documents labelled as poor; it grows on one part of the labelled sample until
it covers hardly any good document, loses conditions that do not pay off on the rest, and joins the
list only when it is precise there. The covered documents leave the sample and the next rule is learned.
The list becomes one Spark CASE expression, so scoring stays inside generated code.

Defined results: a null text counts as empty; a document without words fails the base checks; extra
columns are carried along, and columns of the same name as a statistic are replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.words import let, word_array
from clickpath.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5

#: At most this many labelled documents, chosen by a hash of their id, fit the rules.
SAMPLE_ROWS = 12_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text."""

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        step = lambda a, p: F.struct((p + WINDOW).alias("end"), (a["total"] + WINDOW - F.greatest(a["end"] - p, F.lit(0))).alias("total"))
        return F.aggregate(at, start, step, lambda a: a["total"])

    def count(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
        found = let(placed, lambda s: covered(F.array_sort(F.transform(twins(s), lambda x: x["i"]))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)

    def over(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))
        return F.when(F.size(w) > WINDOW, let(windows, count)).otherwise(0)

    return let(words, over)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Adds the counts the base checks use and the ratios the learned rules test."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    solid = F.translate(text, SPACES, "")
    out = docs.withColumns({"__words": word_array(F.col("text")), "__solid": solid, "__lines": lines})
    out = out.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length("__solid").cast("long"),
            "n_symbols": (F.length("__solid") - F.length(F.translate("__solid", SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("__words")).cast("long"),
            "__capitals": F.length("__solid") - F.length(F.regexp_replace("__solid", r"\p{Lu}+", "")),
            "__marks": F.length("__solid") - F.length(F.translate("__solid", "!?", "")),
            "__n_lines": F.size("__lines"),
        }
    ).drop("__words", "__solid", "__lines")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return out.withColumns(
        {
            "mean_word_length": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "__n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "capital_share": share("__capitals", "word_chars"),
            "mark_share": share("__marks", "word_chars"),
        }
    ).drop("__capitals", "__marks", "__n_lines")


FEATURES = ["mean_word_length", "symbol_share", "dup_line_share", "repeat_share", "capital_share", "mark_share"]


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        x = rows[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        x = F.col(self.feature)
        return x > self.threshold if self.above else x <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, dtype=bool)
    for c in rule:
        out &= c.holds(rows)
    return out


def _best_condition(rows: dict[str, np.ndarray], poor: np.ndarray, inside: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the highest information gain on the poor documents that it keeps."""
    p0, n0 = int((poor & inside).sum()), int((~poor & inside).sum())
    before, best = np.log2(p0 / (p0 + n0)), (0.0, None)
    for name, values in rows.items():
        order = np.argsort(values[inside], kind="stable")
        x, y = values[inside][order], poor[inside][order]
        cuts = np.flatnonzero(x[1:] > x[:-1])
        if not len(cuts):
            continue
        p_low = np.cumsum(y)[cuts]
        n_low = cuts + 1 - p_low
        for above, p, n in ((False, p_low, n_low), (True, p0 - p_low, n0 - n_low)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(p + n, 1)) - before), 0)
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (float(gain[k]), Condition(name, above, float((x[cuts[k]] + x[cuts[k] + 1]) / 2)))
    return best


def learn_rules(rows: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.95, least: int = 5, longest: int = 4) -> list[Rule]:
    """Learns rules for poor documents from arrays of statistics; every third row is kept for pruning.

    ``precision``: share of poor documents among those a rule covers in the pruning part, at least;
    ``least``: poor documents it covers there, at least; ``longest``: conditions per rule, at most.
    """
    rules: list[Rule] = []
    held = np.arange(len(poor)) % 3 == 2
    left = np.ones(len(poor), dtype=bool)
    worth = lambda rule: (lambda c: (int((c & poor).sum()), int((c & ~poor).sum())))(_covers(rule, rows, len(poor)) & left & held)
    while (poor & left & ~held).any():
        rule: Rule = ()
        inside = left & ~held
        while len(rule) < longest and (inside & ~poor).any():
            _, condition = _best_condition(rows, poor, inside)
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.holds(rows)
        value = lambda r: (lambda p, n: (p - n) / max(1, p + n))(*worth(r))
        while len(rule) > 1 and value(rule[:-1]) >= value(rule):
            rule = rule[:-1]
        p, n = worth(rule)
        if not rule or p < least or p < precision * (p + n):
            break
        rules.append(rule)
        left &= ~_covers(rule, rows, len(poor))
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a document, from 1; 0 where none does."""
    out = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        test = rule[0].column()
        for c in rule[1:]:
            test = test & c.column()
        out = F.when(test, k).otherwise(out)
    return out


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learns rules from at most ``sample_rows`` labelled documents; without labels there is no rule."""
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").alias("__quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "__quality").limit(sample_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_text_statistics(known).select("doc_id", "__quality", *FEATURES, base_failed().alias("__failed")).collect()
    got = [r[:-1] for r in rows if not r[-1]]
    if not got:
        return []
    got.sort(key=lambda r: (r[0] * 2654435761 % 2**32, r[1]))
    table = np.array([r[1:] for r in got], dtype=float)
    return learn_rules({name: table[:, k + 1] for k, name in enumerate(FEATURES)}, table[:, 0] == 0)


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds the statistics, ``base_failed``, the number of the rule that rejects a document, and ``kept``."""
    out = with_text_statistics(docs).withColumns({"base_failed": base_failed(), "rejected_by": rule_number(rules)})
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("rejected_by") == 0))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every document: its counts, whether the base checks or a learned rule reject it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = fit_quality_rules(docs, read_table(spark, root, "labels"))
    return judge_documents(docs, rules).select("doc_id", *COUNTS, "base_failed", "kept", "rejected_by", *FEATURES)

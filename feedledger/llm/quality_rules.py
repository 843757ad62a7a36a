"""Learned quality rules: an ordered list of threshold conjunctions that mark junk.

``text_statistics`` measures every text with built-in functions.  ``learn_rules`` grows a
decision list from labelled statistics by sequential covering: a rule starts empty and takes
the threshold with the highest information gain on two thirds of the rows, again and again;
conditions are then pruned from its end while that does not hurt it on the remaining third;
rows it covers are set aside and the next rule is grown.  The list becomes one ordered
conditional expression, so applying it is a projection.

Null texts have no words and all statistics 0.  Rows without a label, or a label for an
unknown document, teach nothing; with no usable labels the list is empty and marks nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a window, when repeated passages are counted.
WINDOW = 5
#: Thresholds tried per feature lie between so many quantiles of the junk and of the clean rows.
CUTS = 24
#: Ratios that the rules test, by name.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_character": "n_capitals / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "n_words": "double(n_words)",
}


@dataclass(frozen=True)
class Condition:
    """``feature`` is above (or, if not ``above``, at or below) ``threshold``; ``cut`` is the
    threshold's number among the feature's cuts."""

    feature: str
    above: bool
    threshold: float
    cut: int

    def holds(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def covers(self) -> Column:
        """The same on binned rows."""
        return F.col(self.feature) > self.cut if self.above else F.col(self.feature) <= self.cut


Rule = tuple[Condition, ...]


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeated_words(words: Column) -> Column:
    """Number of words in windows that occur twice or more: equal windows are neighbours once
    their hashes are sorted, and the positions found are then laid side by side."""
    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW))))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(w: Column) -> Column:
        def positions(s: Column) -> Column:
            twice = F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
                             | F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))
        in_order = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(_let(in_order, positions), covered)

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows),
                lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(repeated(w)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines (equal
    to an earlier one), n_repeat_words, n_capitals (A-Z and exclamation marks)."""
    text = F.coalesce("text", F.lit(""))
    word = F.lit(WORD)

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")

    def measured(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words"))

    lines = _let(F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, word)), lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (docs.select("doc_id", _let(F.regexp_extract_all(text, word, F.lit(0)), measured).alias("w"), lines.alias("l"),
                        count(r"\x21-\x{10FFFF}\x00-\x08\x0E-\x1F").alias("word_chars"),
                        count("#*$%&|<>").alias("n_symbols"), count("A-Z!").alias("n_capitals"))
            .select("doc_id", "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "n_capitals"))


def _gain(junk: int, clean: int, junk_before: int, clean_before: int) -> float:
    if not junk:
        return 0.0
    return junk * (math.log2(junk / (junk + clean)) - math.log2(junk_before / (junk_before + clean_before)))


def learn_rules(labelled: DataFrame, min_precision: float = 0.97, min_certain: float = 0.85, max_rules: int = 12,
                max_conditions: int = 4) -> list[Rule]:
    """``labelled`` has the statistics and a boolean ``junk``.  A rule is kept if on the rows
    held back for pruning at least ``min_precision`` of those it covers are junk, and if they are
    enough to be 80 % sure that ``min_certain`` of all it covers are."""
    rows = labelled.where(F.col("junk").isNotNull()).select(
        "junk", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"), *(F.expr(v).alias(k) for k, v in FEATURES.items()))
    quantiles = [i / CUTS for i in range(CUTS + 1)]
    found = rows.groupBy("junk").agg(*(F.percentile_approx(k, quantiles).alias(k) for k in FEATURES)).collect()
    if not found:
        return []
    cuts = {k: _middles(sorted({x for row in found for x in row[k]})) for k in FEATURES}
    bins = [_bin(k, cuts[k]).alias(k) for k in FEATURES]
    left = rows.select("junk", "held", *bins).groupBy("junk", "held", *FEATURES).count().checkpoint()
    rules: list[Rule] = []
    for _ in range(max_rules):
        grown = _grow(left.where(~F.col("held")), cuts, max_conditions)
        if not grown:
            break
        rule = _prune(left.where("held"), grown, min_precision, min_certain)
        covered = _all(c.covers() for c in rule or grown)
        if rule:
            rules.append(rule)
            left = left.where(~covered)
        else:  # the next rule is grown for other junk
            left = left.where(F.col("held") | ~F.col("junk") | ~covered)
    return rules


def _middles(values: list[float]) -> list[float]:
    """Thresholds half-way between neighbours, so that none lies at the edge of either class."""
    return [(a + b) / 2 for a, b in zip(values, values[1:])]


def _bin(feature: str, cuts: list[float]) -> Column:
    """Number of the last cut below the value, -1 if there is none."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < F.col(feature))) - 1


def _all(conditions) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def _grow(cells: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> Rule:
    """Adds the condition with the highest gain until no clean row is covered.  Each step is
    one count per feature and bin."""
    rule: Rule = ()
    feature = F.explode(F.array(*(F.struct(F.lit(k).alias("feature"), F.col(k).alias("bin")) for k in cuts))).alias("x")
    while len(rule) < max_conditions:
        counts = (cells.where(_all(c.covers() for c in rule)).select("junk", "count", feature)
                  .groupBy("x.feature", "x.bin").agg(F.sum(F.when(F.col("junk"), F.col("count")).otherwise(0)),
                                                     F.sum(F.when(F.col("junk"), 0).otherwise(F.col("count")))).collect())
        per_bin = {(f, b): (j, c) for f, b, j, c in counts}
        best, condition = 1e-9, None
        for name, thresholds in cuts.items():
            all_junk = sum(j for (f, _), (j, _) in per_bin.items() if f == name)
            all_clean = sum(c for (f, _), (_, c) in per_bin.items() if f == name)
            junk = clean = 0
            for cut, threshold in enumerate(thresholds, -1):
                j, c = per_bin.get((name, cut), (0, 0))
                junk, clean = junk + j, clean + c
                for above, a, b in ((False, junk, clean), (True, all_junk - junk, all_clean - clean)):
                    gain = _gain(a, b, all_junk, all_clean)
                    if gain > best or above and gain == best:
                        best, condition = gain, Condition(name, above, threshold, cut)
        if condition is None:
            break
        rule = (*rule, condition)
    return rule


def _surely(junk: int, rows: int, z: float = 0.8416) -> float:
    """Lower end of Wilson's interval for the share of junk; one time in five the share is lower."""
    if not rows:
        return 0.0
    share = junk / rows
    spread = z * math.sqrt(share * (1 - share) / rows + z * z / (4 * rows * rows))
    return (share + z * z / (2 * rows) - spread) / (1 + z * z / rows)


def _prune(cells: DataFrame, rule: Rule, min_precision: float, min_certain: float) -> Rule:
    """The beginning of the rule with the best (junk - clean) / (junk + clean) on held-back
    rows, the shortest of equals; empty if that is not precise enough."""
    if not rule:
        return ()
    covered = [_all(c.covers() for c in rule[:n]) for n in range(1, len(rule) + 1)]
    sums = cells.agg(*(F.coalesce(F.sum(F.when(c & (F.col("junk") == wanted), F.col("count"))), F.lit(0))
                       for c in covered for wanted in (True, False))).first()
    scores = [((junk - clean) / max(junk + clean, 1), junk + clean, junk) for junk, clean in zip(sums[::2], sums[1::2])]
    n = max(range(len(scores)), key=lambda i: (round(scores[i][0], 3), -i))
    _, rows, junk = scores[n]
    return rule[:n + 1] if junk >= min_precision * rows and _surely(junk, rows) >= min_certain else ()


def rule_number(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, from 1; null if none does."""
    return F.coalesce(F.lit(None).cast("int"), *(F.when(_all(c.holds() for c in rule), F.lit(i)) for i, rule in enumerate(rules, 1)))


def apply_rules(docs: DataFrame, labels: DataFrame, work: str) -> DataFrame:
    """Statistics of every document with base_failed (too few words, or more than a fifth of
    them in repeated windows), the number of the first learned rule that marks it as junk, and
    kept.  The statistics are written below ``work`` once and read for learning and result."""
    path = f"{work}/text_statistics"
    text_statistics(docs).write.parquet(path)
    stats = docs.sparkSession.read.parquet(path)
    judged = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 0).alias("junk"))
    rules = learn_rules(stats.join(judged, "doc_id"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (stats.withColumn("base_failed", failed).withColumn("junk_rule", rule_number(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("junk_rule").isNull()))

"""Quality rules: fixed limits, and a decision list learned from labels.

Each text is reduced once to a few counts.  Two fixed limits reject texts that
are very short or mostly repeat themselves.  The rest is decided by a list of
rules such as ``symbol_share > 0.21 AND word_length <= 4.9``, learned from
labelled documents by sequential covering: conditions are added to a rule
while they separate rejected from kept documents, the rule is pruned on rows
that did not grow it, the rows it covers are set aside, and the next rule is
grown.  Growing needs only counts per feature and threshold, which Spark sums
over all labelled rows; the finished list is one Spark expression.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.llm.corpus import covered, let, split_words, stage, table, windows

#: Conditions: (feature, "<=" or ">", threshold).  A rule holds if all of its conditions do.
Condition = tuple[str, str, float]
Rule = list[Condition]

RUN = 5


def _repeated_words(words: Column) -> Column:
    """Words inside a 5-word window that occurs twice or more in the text."""

    def repeated(grams: Column) -> Column:
        order = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("start"))))
        same = lambda a, i, g: F.coalesce(F.get(a, i)["gram"] == g["gram"], F.lit(False))
        twice = let(order, lambda a: F.filter(a, lambda g, i: same(a, i - 1, g) | same(a, i + 1, g)))
        spans = F.transform(twice, lambda g: F.struct(g["start"].alias("start"), F.lit(RUN).alias("length")))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("bigint")).otherwise(covered(spans))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(hashes, lambda h: windows(h, RUN, lambda x: F.xxhash64(*x))), repeated)


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text``, with counts of the text: ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (equal to an earlier line),
    ``n_repeat_words`` and ``n_capitals`` (runs of capitals).  All are 0 for a
    text that is NULL or empty; columns of those names are replaced."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        split_words("text"),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.concat_ws("", w)).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    per_line = let(
        lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    )
    made = {
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"[A-Z]{2,}")),
    }
    names = ["n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", *made]
    kept = [c for c in documents.columns if c not in {"text", *names}]
    found = documents.select(*kept, counts.alias("_words"), per_line.alias("_lines"), *[c.alias(n) for n, c in made.items()])
    return found.select(*kept, "_words.*", "_lines.*", *made).select(*kept, *[F.col(n).cast("bigint").alias(n) for n in names])


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def features() -> dict[str, Column]:
    """What rules may test, from the counts of ``text_statistics``."""
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": _share("word_chars", "n_words"),
        "symbol_share": _share("n_symbols", "n_words"),
        "capital_share": _share("n_capitals", "n_words"),
        "dup_line_share": _share("n_dup_lines", "n_lines"),
        "repeat_share": _share("n_repeat_words", "n_words"),
    }


def holds(rule: Rule) -> Column:
    """Whether the rule covers a row that has the features as columns."""
    return reduce(lambda a, b: a & b, [F.col(f) <= t if sign == "<=" else F.col(f) > t for f, sign, t in rule])


def decision(rules: list[Rule]) -> Column:
    """Number of the first rule that covers the row, from 1; 0 if none does."""
    first = F.lit(0)
    for i, rule in reversed(list(enumerate(rules, 1))):
        first = F.when(holds(rule), F.lit(i)).otherwise(first)
    return first


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, thresholds: int = 32, min_precision: float = 0.9
) -> list[Rule]:
    """An ordered list of rules for rejecting rows, learned from ``labelled``
    (the columns of ``text_statistics``, and a boolean ``bad``).

    Thresholds are quantiles of each feature.  A third of the rows, picked by
    their values, prunes what the others grew; a rule needs ``min_precision``
    there, and learning ends with the first that fails it.  Rows without a
    label are ignored.  The list is empty if there are no rejected rows.
    """
    columns = [c.alias(f) for f, c in features().items()]
    rows = labelled.where("bad IS NOT NULL").select(F.col("bad").cast("int").alias("bad"), *columns)
    rows = stage(rows.withColumn("prunes", F.pmod(F.xxhash64(*features()), F.lit(3)) == 0), "labelled_statistics")
    at = [i / thresholds for i in range(1, thresholds)]
    cuts = rows.agg(*[F.percentile_approx(f, at, 10_000).alias(f) for f in features()]).first()
    cuts = {f: sorted(set(cuts[f] or [])) for f in features()}
    rules: list[Rule] = []
    if not any(cuts.values()):  # no labelled rows
        return rules
    while len(rules) < max_rules:
        left = rows.where(decision(rules) == 0)
        rule: Rule = []
        while len(rule) < max_conditions and (best := _best_condition(left.where(~F.col("prunes")), rule, cuts)):
            rule.append(best)
        if not rule:
            break
        rule, precision = _pruned(left.where("prunes"), rule)
        if precision < min_precision:
            break
        rules.append(rule)
    return rules


def _best_condition(rows: DataFrame, rule: Rule, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the highest information gain among the rows that
    ``rule`` covers, from one count per feature and threshold interval."""
    inside = rows.where(holds(rule)) if rule else rows
    interval = lambda f: F.size(F.filter(F.array(*[F.lit(float(t)) for t in cuts[f]]), lambda t: t < F.col(f)))
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), interval(f).alias("i")) for f in cuts if cuts[f]]))
    counts = inside.select("bad", cells.alias("c")).groupBy("c.f", "c.i").agg(F.sum("bad"), F.count("bad")).collect()
    best, gain = None, 1e-9
    for f in cuts:
        own = {i: (bad, n - bad) for g, i, bad, n in counts if g == f}
        all_bad, all_good = (sum(x[k] for x in own.values()) for k in (0, 1))
        if not all_bad or not all_good:
            continue
        before, bad, good = log2(all_bad / (all_bad + all_good)), 0, 0
        for i, t in enumerate(cuts[f]):  # interval i ends at the threshold t
            bad, good = bad + own.get(i, (0, 0))[0], good + own.get(i, (0, 0))[1]
            for sign, p, n in (("<=", bad, good), (">", all_bad - bad, all_good - good)):
                if p and p * (log2(p / (p + n)) - before) > gain:
                    best, gain = (f, sign, t), p * (log2(p / (p + n)) - before)
    return best


def _pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, float]:
    """The leading conditions that do best on ``rows``, and their precision."""
    heads = [rule[:k] for k in range(1, len(rule) + 1)]
    sums = [F.sum(F.when(holds(h), x)) for h in heads for x in (F.col("bad"), F.lit(1))]
    found = [x or 0 for x in rows.agg(*[s.alias(str(i)) for i, s in enumerate(sums)]).first()]
    precision = [found[2 * k] / found[2 * k + 1] if found[2 * k + 1] else 0.0 for k in range(len(heads))]
    k = max(range(len(heads)), key=lambda k: precision[k])
    return heads[k], precision[k]


def judge_quality(documents: DataFrame, labels: DataFrame, **learning) -> DataFrame:
    """``documents`` without ``text``, with its statistics, ``base_failed``
    (fewer than 10 words, or over 20 % of them in repeated windows), ``rule``
    (the learned rule that rejects it, 0 if none) and ``kept``.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id``
    and ``quality`` (0 for documents to reject).  Labels without a document
    and documents without a label take no part in learning; without labels the
    fixed limits decide alone.  A NULL text has no words and fails.
    """
    found = stage(text_statistics(documents).drop("base_failed", "rule", "kept"), "text_statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    known = labels.select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(found.drop("bad").where(~failed).join(known, "doc_id"), **learning)
    return (
        found.withColumn("base_failed", failed)
        .withColumns({f: c for f, c in features().items() if f != "n_words"})
        .withColumn("rule", decision(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    documents = table(spark, corpus_dir, "documents").select("doc_id", "text")
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"]
    return judge_quality(documents, table(spark, corpus_dir, "labels")).select(*names)

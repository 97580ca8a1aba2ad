"""Filter documents with heuristic quality rules, ordered to reject low-quality documents at the lowest cost."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    least,
    length,
    lit,
    reflect,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from slotcast.functions.sql import quote
from slotcast.llm.rows import WORD_PATTERN, indices, let, text_or_empty, split_words

_WINDOW_WORDS = 3
# A text has fewer than 2**30 words, so a word position can be packed into the low bits of a shifted hash.
_POSITION_BITS = 30


def _count_duplicate_lines(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(text: Column, words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by sorting hashes, then verified by text."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_duplicates(
        items: Column, is_equal: Callable[[Column, Column], Column]
    ) -> Column:
        return let(
            sort_array(items),
            lambda arr: F.filter(
                arr,
                lambda x, i: is_equal(x, get(arr, i - 1))
                | is_equal(x, get(arr, i + 1)),
            ),
        )

    packed_hashes = transform(
        indices(size(words) - _WINDOW_WORDS + 1),
        lambda start: shiftleft(xxhash64(*ngram_at(start)), _POSITION_BITS) + start,
    )
    candidates = find_duplicates(
        packed_hashes, lambda a, b: shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
    )
    positions = transform(
        candidates, lambda packed: packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
    )
    candidate_ngrams = transform(
        positions,
        lambda start: struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        ),
    )
    repeated_ngrams = find_duplicates(
        candidate_ngrams, lambda a, b: a["words"] == b["words"]
    )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return let(sort_array(repeated_ngrams["start"]), count_covered_words)


def _make_char_counter(char_class: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: length(text) - length(
        regexp_replace(text, f"{char_class}+", "")
    )


# Each metric is computed from the text column and its array of words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": _make_char_counter("[#*$%&|<>]"),
    "n_capitals": _make_char_counter(r"\p{Lu}"),
    "n_lines": lambda text, words: size(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    ),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class QualityRule:
    """A named predicate over a document's ``METRICS`` that is true if the document should be rejected."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's cost in nanoseconds per document, and its rejection rate on documents that pass the earlier rules."""

    rule: QualityRule
    cost: float
    rejection: float


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("capitals", lambda m: 100 * m["n_capitals"] > 30 * m["word_chars"]),
    QualityRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = 2000,
    seed: int = 42,
    report: Sequence[str] = (),
) -> list[RuleProfile]:
    """Profile every rule on about ``sample_rows`` documents and order the rules by rejection rate per unit cost.

    Rules overlap, so each rate is measured on the sampled documents that pass the earlier rules. The order affects
    the cost of the cascade and which failed rule is reported, but never which documents are kept. Empty input
    preserves the given order. Rule costs exclude the metrics in ``report``, which ``apply_cascade`` always computes.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    metrics = _metric_columns()
    # Use a generator expression so the optimiser cannot inline the reported metrics into the timed rules.
    reported = explode(array(array(*(metrics[name] for name in report))))
    sample = _with_words(
        docs.select("text").sample(fraction=fraction, seed=seed)
    ).withColumn("reported", reported)
    metrics |= {name: col("reported")[i] for i, name in enumerate(report)}
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(rule: QualityRule) -> Column:
        # Inside a higher-order function, fields are evaluated in order without subexpression elimination,
        # so the timing covers exactly one rule.
        trial = struct(
            nano_time.alias("start"),
            _fails_rule(rule, metrics).alias("fails"),
            nano_time.alias("end"),
        )
        return let(lit(0), lambda _: trial)

    trials = sample.select(
        explode(array(array(*map(time_rule, rules)))).alias("trials")
    )
    elapsed = (
        F.sum(col("trials")[i]["end"] - col("trials")[i]["start"])
        for i in range(len(rules))
    )
    outcomes = (
        trials.groupBy("trials.fails")
        .agg(count("*").alias("n"), array(*elapsed).alias("nanos"))
        .collect()
    )

    n_sampled = sum(outcome.n for outcome in outcomes)
    costs = [
        max(sum(outcome.nanos[i] for outcome in outcomes), 1) / max(n_sampled, 1)
        for i in range(len(rules))
    ]
    return order_rules(
        rules, costs, {tuple(outcome.fails): outcome.n for outcome in outcomes}
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[RuleProfile]:
    """Order rules greedily by rejection rate per unit cost.

    ``outcome_counts`` maps each tuple of per-rule failure flags to its document count.
    """
    pending, profiles = list(range(len(rules))), []
    while pending:
        n_docs = max(sum(outcome_counts.values()), 1)
        rejection_rates = {
            i: sum(n for fails, n in outcome_counts.items() if fails[i]) / n_docs
            for i in pending
        }
        best = max(pending, key=lambda i: (rejection_rates[i] / costs[i], -costs[i]))
        profiles.append(RuleProfile(rules[best], costs[best], rejection_rates[best]))
        pending.remove(best)
        outcome_counts = {
            fails: n for fails, n in outcome_counts.items() if not fails[best]
        }
    return profiles


def apply_cascade(
    docs: DataFrame, cascade: Sequence[RuleProfile], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``failed_rule``, the first rule in the cascade to reject the text, and ``kept``, true if none does.

    Evaluation short-circuits at the first failure. The metrics in ``report`` are added as columns, so they are
    computed once for every row. Null text is treated as empty. Rows are evaluated independently with no shuffle, so
    ids and duplicate rows do not matter. Input columns pass through unless an output column has the same name.
    """
    metrics = _metric_columns()
    with_metrics = _with_words(docs).withColumns(
        {name: metrics[name] for name in report}
    )
    metrics |= {name: col(name) for name in report}
    failures = (
        when(_fails_rule(profile.rule, metrics), profile.rule.name)
        for profile in cascade
    )
    evaluated = with_metrics.withColumn(
        "failed_rule", coalesce(*failures, lit(None).cast("string"))
    )
    row = col("row")
    for name in (*report, "failed_rule"):
        row = row.withField(name, col(name))
    return evaluated.select(
        row.withField("kept", isnull("failed_rule")).alias("row")
    ).select("row.*")


def _with_words(docs: DataFrame) -> DataFrame:
    """Split the text into words in a generator expression, so the optimiser cannot repeat the split per metric."""
    words = explode(array(split_words(text_or_empty()))).alias("words")
    return docs.select(
        struct(*map(quote, docs.columns)).alias("row"),
        text_or_empty().alias("text"),
        words,
    )


def _metric_columns() -> dict[str, Column]:
    return {
        name: metric(col("text"), col("words")).cast("long")
        for name, metric in METRICS.items()
    }


def _fails_rule(rule: QualityRule, metrics: Mapping[str, Column]) -> Column:
    return coalesce(rule.rejects(metrics), lit(False))

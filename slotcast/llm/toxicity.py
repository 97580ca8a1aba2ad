"""Grade document toxicity using ordinal regression on word and stem features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    get,
    lit,
    log,
    map_from_arrays,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from slotcast.functions.sql import number_array, quote, string_array
from slotcast.llm.ordinal import fit_cumulative_logit
from slotcast.llm.rows import indices, let, text_or_empty
from slotcast.operators.sampling import sample_keys
from slotcast.storage import checkpoint

_STEM_LENGTHS = (4, 6)
# Chi-squared critical value for p = 0.001 with one degree of freedom.
_CHI_SQUARED_THRESHOLD = 10.83
_MIN_ODDS_RATIO = 8
_ABUSIVE_WEIGHT = 0.5


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model that scores a text by summing the ``weights`` of its ``terms``.

    One threshold separates each pair of adjacent ``grades``. Term frequency is sublinear: n occurrences count as
    1 + ln n. Scores are not normalised by length, so surrounding clean text does not dilute them.
    """

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade_col: str = "grade",
        max_examples: int = 50_000,
        l2: float = 0.3,
        escalate_at: Sequence[int] = (),
    ) -> SeverityModel:
        """Fit a model on ``labels``, a table of ``doc_id`` and an integer ``grade_col`` that is 0 for clean documents.

        At most ``max_examples`` labelled documents are sampled uniformly. Term counting and feature selection run in
        Spark; only the resulting sparse matrix is collected. Labels with a null id, a null grade or no matching
        document are skipped. Duplicate ids and texts are deduplicated, keeping the highest grade. With fewer than
        two distinct grades, the model always predicts the only observed grade, or 0 if there is none.

        Binary labels can be refined with ``escalate_at``. An initial fit identifies the abusive terms, then each
        positive example is raised one grade for every ``escalate_at`` threshold that its abusive term count reaches.
        """
        labels_df = (
            labels.groupBy("doc_id")
            .agg(F.max(quote(grade_col)).cast("int").alias("grade"))
            .dropna()
        )
        labels_df = checkpoint(
            labels_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        sampled_df = labels_df.join(
            sample_keys(labels_df, "doc_id", max_examples), "doc_id"
        )
        texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(sampled_df), "doc_id"
        )
        examples = checkpoint(
            texts_df.groupBy("text").agg(
                F.max("grade").alias("grade"), F.min("doc_id").alias("doc_id")
            )
        )
        grade_counts = dict(examples.groupBy("grade").count().collect())
        if len(grade_counts) < 2:
            return cls((), (), tuple(grade_counts) or (0,), ())

        terms = _select_informative_terms(examples, grade_counts)
        features_col = _term_features(col("text"), terms).alias("features")
        # Keep one example per id so that max_examples holds even when an id has several texts.
        deduped_df = examples.groupBy("doc_id").agg(
            F.max(struct("grade", features_col)).alias("example")
        )
        matrix = (
            deduped_df.select("doc_id", "example.*")
            .toArrow()
            .sort_by("doc_id")
            .combine_chunks()
        )
        grades, ranks = np.unique(matrix["grade"], return_inverse=True)
        if len(grades) < 2:
            return cls((), (), tuple(grades.tolist()), ())
        row_ids = pc.list_parent_indices(matrix["features"]).to_numpy()
        term_ids, values = (
            field.to_numpy() for field in pc.list_flatten(matrix["features"]).flatten()
        )
        weights, thresholds = fit_cumulative_logit(
            row_ids, term_ids, ranks, len(terms), l2, values
        )
        if escalate_at and len(grades) == 2:
            n_abusive = np.bincount(
                row_ids, weights[term_ids] >= _ABUSIVE_WEIGHT, len(ranks)
            )
            refined_grades = grades[ranks] + ranks * np.searchsorted(
                sorted(escalate_at), n_abusive, "right"
            )
            grades, ranks = np.unique(refined_grades, return_inverse=True)
            weights, thresholds = fit_cumulative_logit(
                row_ids, term_ids, ranks, len(terms), l2, values
            )
        return cls(
            tuple(terms),
            tuple(weights.tolist()),
            tuple(grades.tolist()),
            tuple(thresholds.tolist()),
        )

    def score(self, docs: DataFrame, reject_from: int = 1) -> DataFrame:
        """Add ``severity`` (expected grade), ``grade`` (median grade) and ``toxic`` (``grade >= reject_from``).

        Rows are scored independently in the JVM, so ids and duplicate rows do not affect the result. A null or empty
        text has no terms, and a score equal to a threshold gets the lower grade. Input columns are passed through,
        except that any with the same name as an output column are overwritten.
        """
        severity, grade = self._severity_and_grade(col("score"))
        row = col("row").withField("severity", severity).withField("grade", grade)
        return (
            self._scored(docs)
            .select(row.withField("toxic", grade >= reject_from).alias("row"))
            .select("row.*")
        )

    def drop_toxic(self, docs: DataFrame, reject_from: int = 1) -> DataFrame:
        """Return the rows that ``score`` does not flag as toxic, with all columns unchanged."""
        _, grade = self._severity_and_grade(col("score"))
        return self._scored(docs).where(grade < reject_from).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        weights = expr(number_array(self.weights)).cast("array<double>")
        features = _term_features(text_or_empty(), self.terms)
        score = aggregate(
            features,
            lit(0.0),
            lambda acc, feature: acc + weights[feature.number] * feature.value,
        )
        # Wrapping the score in explode() stops the optimiser from recomputing it for each threshold.
        return docs.select(
            struct(*map(quote, docs.columns)).alias("row"),
            explode(array(score)).alias("score"),
        )

    def _severity_and_grade(self, score: Column) -> tuple[Column, Column]:
        severity = lit(float(self.grades[0]))
        grade = lit(self.grades[0])
        for lower, higher, threshold in zip(
            self.grades, self.grades[1:], self.thresholds
        ):
            severity += (higher - lower) / (1 + exp(threshold - score))
            grade = when(score > threshold, higher).otherwise(grade)
        return severity, grade


def _words_of(text: Column) -> Column:
    return regexp_extract_all(F.lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _with_prefixes(words: Column) -> Column:
    """Return the words plus their stems (prefixes with a trailing dash), which generalise to unseen word forms."""

    def extract_stems(words: Column, length: int) -> Column:
        longer_words = F.filter(words, lambda word: F.length(word) > length)
        return transform(
            longer_words, lambda word: concat(substring(word, 1, length), lit("-"))
        )

    return let(
        words,
        lambda words: concat(
            words, *(extract_stems(words, length) for length in _STEM_LENGTHS)
        ),
    )


def _term_features(text: Column, terms: Sequence[str]) -> Column:
    """Return sparse features: each matched term's index (``number``) and 1 + ln n for n occurrences (``value``).

    Only words that share a prefix with one of ``terms`` are expanded into stems.
    """
    index_by_term = map_from_arrays(expr(string_array(terms)), indices(lit(len(terms))))
    prefix_length = min(_STEM_LENGTHS)
    prefixes = sorted({term[:prefix_length] for term in terms})
    candidates = F.filter(
        _words_of(text), lambda word: substring(word, 1, prefix_length).isin(prefixes)
    )

    def count_terms(matches: Column) -> Column:
        def to_feature(run_end: Column, previous_end: Column) -> Column:
            occurrences = run_end - coalesce(previous_end, lit(-1))
            return struct(
                index_by_term[matches[run_end]].alias("number"),
                (1 + log(occurrences)).alias("value"),
            )

        run_ends = F.filter(
            indices(size(matches)),
            lambda i: ~matches[i].eqNullSafe(get(matches, i + 1)),
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends, lambda end, i: to_feature(end, get(ends, i - 1))
            ),
        )

    return let(
        sort_array(
            F.filter(_with_prefixes(candidates), lambda term: term.isin(list(terms)))
        ),
        count_terms,
    )


def _select_informative_terms(
    examples: DataFrame, grade_counts: dict[int, int]
) -> list[str]:
    """Return the terms associated with grades above the lowest, ranked by likelihood-ratio (G-test) statistic."""
    min_grade = min(grade_counts)
    n = sum(grade_counts.values())
    n_clean = grade_counts[min_grade]
    n_toxic = n - grade_counts[min_grade]
    distinct_terms = array_distinct(
        _with_prefixes(array_distinct(_words_of(col("text"))))
    )
    counts_df = (
        examples.select("grade", explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(
            count_if(col("grade") > min_grade).alias("raised"),
            count_if(col("grade") == min_grade).alias("clean"),
        )
    )
    toxic, clean = col("raised"), col("clean")
    doc_fraction = (toxic + clean) / n
    cells = [
        (toxic, n_toxic * doc_fraction),
        (clean, n_clean * doc_fraction),
        (n_toxic - toxic, n_toxic * (1 - doc_fraction)),
        (n_clean - clean, n_clean * (1 - doc_fraction)),
    ]
    g_statistic = 2 * sum(
        when(obs > 0, obs * log(obs / expected)).otherwise(0.0)
        for obs, expected in cells
    )
    odds_ratio = (
        (toxic + 0.5)
        * (n_clean - clean + 0.5)
        / ((clean + 0.5) * (n_toxic - toxic + 0.5))
    )
    selected_df = counts_df.where(
        (odds_ratio >= _MIN_ODDS_RATIO) & (g_statistic >= _CHI_SQUARED_THRESHOLD)
    )
    return [
        row.term for row in selected_df.orderBy(g_statistic.desc(), "term").collect()
    ]

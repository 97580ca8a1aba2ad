"""Detect and redact PII by classifying candidate spans with gradient-boosted trees on format and context features."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from slotcast.llm.pii_candidates import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    find_base_spans,
    features,
    generate_candidates,
)
from slotcast.llm.rows import apply_text_udf, text_or_empty
from slotcast.mllib.trees import Leaf, Split, parse_trees
from slotcast.mllib.vectors import coalesce_for_training
from slotcast.storage import checkpoint_with_metric

DEFAULT_THRESHOLD = 0.5

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, probability: double, base: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "base": pa.bool_(),
    }
)
_CANDIDATES_PER_BATCH = 4096
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class PiiDetector:
    """Calibrated tree ensemble for classifying candidate PII spans.

    A candidate's margin is the weighted sum of the ``trees``. ``margins`` and ``probabilities`` define the monotonic
    calibration curve that maps it to a probability.

    A candidate is accepted if its probability is at least its kind's entry in ``thresholds``, which defaults to 0.5.
    If a false negative costs n times as much as a false positive, the optimal threshold is 1 / (n + 1).
    """

    trees: Sequence[Leaf | Split]
    weights: Sequence[float]
    margins: Sequence[float]
    probabilities: Sequence[float]
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def detect(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column of (kind, start, end, probability, base), sorted by start and then ``KINDS`` order.

        Offsets are in code points. ``base`` spans have an unambiguous format and are always included. An accepted
        candidate is added unless it is fully covered by base spans or overlaps a higher-priority candidate. Priority
        goes to the highest probability, then the longest span, then the earliest. A null or empty text has no spans.
        Rows are processed independently without a shuffle, so ids and duplicate rows do not affect the result. Other
        columns are passed through, but an existing ``spans`` column is overwritten.
        """

        def detect_batch(contents: pa.Array) -> pa.Array:
            spans_by_row = {row: spans for row, _, spans in self._search(contents)}
            return pa.array(
                [spans_by_row.get(row, []) for row in range(len(contents))],
                pa.list_(_SPAN_ARROW_TYPE),
            )

        return docs.withColumn("spans", apply_text_udf(detect_batch, _SPANS_SCHEMA))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span found by ``detect`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and use the kind of the first. Null texts, texts without spans and all other
        columns are left unchanged.
        """

        def redact_batch(contents: pa.Array) -> pa.Array:
            redacted_by_row = {
                row: _remove_spans(text, spans)
                for row, text, spans in self._search(contents)
                if spans
            }
            return pa.array(
                [redacted_by_row.get(row) for row in range(len(contents))], pa.string()
            )

        return docs.withColumn(
            "text", coalesce(apply_text_udf(redact_batch, "string"), "text")
        )

    def probability(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each row of a matrix of ``features`` vectors."""
        tree_scores = (
            weight * tree.predict(feature_matrix)
            for tree, weight in zip(self.trees, self.weights)
        )
        return np.interp(
            sum(tree_scores, np.zeros(len(feature_matrix))),
            self.margins,
            self.probabilities,
        )

    def _search(self, contents: pa.Array) -> Iterator[tuple[int, str, list[tuple]]]:
        """Yield (row index, text, spans) for each text that passes the prefilter, batching candidates across texts."""
        matching_rows = np.flatnonzero(
            pc.match_substring_regex(contents, PREFILTER_PATTERN)
        ).tolist()
        texts = {
            row: contents[row].as_py().decode(errors="replace") for row in matching_rows
        }
        accepted: dict[int, dict[Span, float]] = {row: {} for row in texts}
        for chunk in _chunks(
            (row, span)
            for row, text in texts.items()
            for span in generate_candidates(text)
        ):
            probabilities = self.probability(
                np.array([features(texts[row], span) for row, span in chunk], float)
            )
            for (row, span), probability in zip(chunk, probabilities.tolist()):
                if probability >= self.thresholds.get(span.kind, DEFAULT_THRESHOLD):
                    accepted[row][span] = probability
        for row, text in texts.items():
            yield row, text, _select_spans(
                len(text), find_base_spans(text), accepted[row]
            )


def fit_detector(
    examples: DataFrame, n_trees: int = 20, depth: int = 7, seed: int = 42
) -> PiiDetector:
    """Train a detector on all rows of ``examples``, which has ``text`` and ground-truth ``spans`` (kind, start, end).

    A candidate is labelled positive if it exactly matches a ground-truth span; null spans are ignored. The trees are
    trained on three quarters of the texts and calibrated on the rest with isotonic regression. Identical texts always
    fall in the same split. If either split lacks positive or negative candidates, training is skipped and the
    detector finds only base spans.
    """
    text = text_or_empty()
    is_calibration = pmod(xxhash64(text, lit(seed)), _CALIBRATION_STRIDE) == 0
    annotated = examples.select(
        text.alias("text"), "spans", is_calibration.alias("calibrates")
    )
    labelled = annotated.mapInArrow(
        _label_candidates, "features array<double>, label double, calibrates boolean"
    )
    candidates = coalesce_for_training(
        *checkpoint_with_metric(
            labelled.withColumn("features", array_to_vector(col("features")))
        )
    )
    if candidates.select("label", "calibrates").distinct().count() < 4:
        return PiiDetector((), (), (0.0,), (0.0,))

    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=depth,
        stepSize=0.5,
        minInstancesPerNode=5,
        maxBins=64,
        seed=seed,
    )
    model = classifier.fit(candidates.where("NOT calibrates"))
    scored = model.transform(candidates.where("calibrates"))
    margins = scored.select(
        vector_to_array(col("rawPrediction"))[1].alias("margin"), "label"
    )
    calibrator = IsotonicRegression(featuresCol="margin").fit(margins)
    return PiiDetector(
        parse_trees(model),
        model.treeWeights,
        calibrator.boundaries.tolist(),
        calibrator.predictions.tolist(),
    )


def _label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_example(example: dict) -> Iterator[dict]:
        true_spans = {
            Span(span["kind"], span["start"], span["end"])
            for span in example["spans"] or ()
            if span
        }
        for span in generate_candidates(example["text"]):
            feature_vector = list(map(float, features(example["text"], span)))
            yield {
                "features": feature_vector,
                "label": float(span in true_spans),
                "calibrates": example["calibrates"],
            }

    rows = (
        row
        for batch in batches
        for example in batch.to_pylist()
        for row in label_example(example)
    )
    return map(pa.RecordBatch.from_pylist, _chunks(rows))


def _chunks(items: Iterator) -> Iterator[list]:
    return iter(lambda: list(islice(items, _CANDIDATES_PER_BATCH)), [])


def _select_spans(
    text_length: int, base_spans: Sequence[Span], accepted: Mapping[Span, float]
) -> list[tuple]:
    """Return the base spans plus the best non-overlapping candidates they do not fully cover, in text order."""
    base_mask = bytearray(text_length)
    candidate_mask = bytearray(text_length)
    for _, start, end in base_spans:
        base_mask[start:end] = b"\1" * (end - start)
    selected = [(*span, 1.0, True) for span in base_spans]
    for span in sorted(
        accepted,
        key=lambda span: (-accepted[span], span.start - span.end, _span_sort_key(span)),
    ):
        _, start, end = span
        if candidate_mask.find(1, start, end) < 0:
            candidate_mask[start:end] = b"\1" * (end - start)
            if base_mask.find(0, start, end) >= 0:
                selected.append((*span, accepted[span], False))
    return sorted(selected, key=_span_sort_key)


def _span_sort_key(span: tuple) -> tuple[int, int, int]:
    kind, start, end, *_ = span
    return start, KINDS.index(kind), end


def _remove_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

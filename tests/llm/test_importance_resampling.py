import hashlib
import math
import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm.hashed_ngrams import NgramHasher, TokenizedBlock
from slotcast.llm.importance_resampling import (
    ImportanceModel,
    sample_by_weight,
    filter_sampled,
)
from slotcast.llm.queries import importance_resampling
from slotcast.llm.rows import row_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    generate_text,
    count_rows,
    with_clashing_columns,
)
from tests.support import read_pandas

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def buckets(text, n_buckets, with_bigrams):
    bigrams = map(b" ".join, pairwise(words(text))) if with_bigrams else ()
    return [crc32(feature) % n_buckets for feature in (*words(text), *bigrams)]


def noise(doc_id):
    hash_value = int(
        hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
            :8
        ],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def reference_resampling(rows, targets, n_buckets, with_bigrams, percent):
    raw_counts = Counter(
        bucket for _, text in rows for bucket in buckets(text, n_buckets, with_bigrams)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in buckets(text, n_buckets, with_bigrams)
    )
    n_raw = raw_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in raw_counts
    }
    scored = []
    for doc_id, text in rows:
        weights = [
            log_ratios[bucket] for bucket in buckets(text, n_buckets, with_bigrams)
        ]
        scored.append(
            (
                len(words(text)) < 20,
                (doc_id, len(weights), sum(weights), sum(weights) + noise(doc_id)),
            )
        )
    scored.sort(key=lambda entry: (entry[0], -entry[1][3], id_order(entry[1][0])))
    n_sampled = percent * sum(not is_short for is_short, _ in scored) // 100
    return Counter(
        (*row, rank if rank <= n_sampled else None)
        for rank, (_, row) in enumerate(scored, 1)
    )


TEXTS = st.lists(
    st.sampled_from([*" \n_@`{/:éÉ😀\0", "a", "B", "7", " the ", "Z" * 60])
).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1), TEXTS, st.booleans())
def test_cached_and_uncached_ngram_buckets_match_crc32(
    texts, frequent_text, with_bigrams
):
    cached_ngrams = {
        *words(frequent_text)[::2],
        *map(b" ".join, pairwise(words(frequent_text))),
    }
    actual = NgramHasher.of(97, with_bigrams, list(cached_ngrams)).buckets(
        TokenizedBlock.of(pa.array(["x", *texts]).cast(pa.binary())[1:])
    )
    expected = [
        (bucket, row)
        for row, text in enumerate(texts)
        for bucket in buckets(text, 97, with_bigrams)
    ]
    assert sorted(zip(*actual)) == sorted(expected)


def test_hasher_caches_most_frequent_ngrams_and_uses_the_cache(spark):
    rows = [
        (doc_id, f"Of the {generate_text(doc_id, 3)} of THE {'x' * 100} the")
        for doc_id in range(30)
    ]
    hasher = NgramHasher.fit(documents(spark, rows), 1000, with_pairs=True, head_size=3)
    assert (
        hasher.head_words.to_pylist() == [b"of", b"the"] and len(hasher.head_pairs) == 1
    )
    # Overwrite the cached (head) entries with dummy values to show which features are read from the cache.
    hasher.head_states[:], hasher.head_pair_buckets[:] = (1, 2), 3
    actual, _ = hasher.buckets(TokenizedBlock.of(pa.array([b"of the end"])))
    assert actual.tolist() == [1, 2, crc32(b"end") % 1000, 3, crc32(b" end", 2) % 1000]


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_and_hot_key_match_reference_with_bigrams(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_text(doc_id, 15 + doc_id % 11, 300))
            for doc_id in range(120)
        ),
    ]
    rows += [(7, generate_text(0, 40, 9))] * 70
    targets = [None, "", *(generate_text(seed, 200, 30) for seed in range(5))]
    docs = with_clashing_columns(documents(spark, rows))
    model = ImportanceModel.fit(
        docs,
        with_clashing_columns(documents(spark, enumerate(targets))),
        501,
        head_size=50,
    )
    result = sample_by_weight(model.weigh(docs), share=0.7)
    assert count_rows(result, *RESULT_COLUMNS) == reference_resampling(
        rows, targets, 501, True, 70
    )


def test_score_ties_are_broken_by_smallest_id(spark):
    rows = [(doc_id, "", 20, -noise(doc_id)) for doc_id in (None, 5, -3, 9, 2)]
    weights = documents(
        spark, rows, "doc_id long, text string, n_words long, weight long"
    ).withColumn("key", row_key())
    ranks = dict(
        sample_by_weight(weights, share=0.6).select("doc_id", "rank").collect()
    )
    assert ranks == {-3: 1, 2: 2, 5: 3, 9: None, None: None}


def test_samples_documents_similar_to_target_and_preserves_columns(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, 5000 if doc_id % 10 else 50))
        for doc_id in range(200)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    model = ImportanceModel.fit(
        docs, documents(spark, [(0, generate_text(999, 20_000, 50))])
    )
    sampled = filter_sampled(docs, sample_by_weight(model.weigh(docs)))
    assert sampled.dtypes == docs.dtypes
    assert count_rows(sampled, "doc_id", "text", "rank") == Counter(
        (*row, "mine") for row in rows[::10]
    )


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    empty = documents(spark, [])
    model = ImportanceModel.fit(empty, empty)
    assert (
        not model.gains.any() and sample_by_weight(model.weigh(empty)).collect() == []
    )


def test_sample_corpus_matches_reference(spark, data_dir):
    rows = list(
        read_pandas(data_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    expected = reference_resampling(
        rows, read_pandas(data_dir, "benchmark").text, 10_000, False, 10
    )
    result = importance_resampling(spark, data_dir)
    assert (
        result.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
        and count_rows(result, *RESULT_COLUMNS) == expected
    )

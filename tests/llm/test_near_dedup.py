import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm import components
from slotcast.llm import near_dedup as near_dedup_module
from slotcast.llm.components import LINKS, connected_components
from slotcast.llm.minhash import TensoredMinHash
from slotcast.llm.near_dedup import drop_near_duplicates, find_near_copies
from slotcast.llm.queries import near_dedup
from slotcast.storage import checkpoint
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    generate_text,
    count_rows,
    with_clashing_columns,
    words,
)
from tests.support import read_pandas, settings_changed

COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text, width):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_near_dedup(rows, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        is_candidate = (
            a
            and labels[i] != labels[j]
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        )
        if is_candidate and 9 * len(a & b) >= 4 * (len(a) + len(b)):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        min_ids[label] = min(doc_id, min_ids.get(label), key=id_order)
    return Counter(
        (doc_id, len(shingle_set), min_ids[label])
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    )


def apply_random_edits(text, n_edits, seed):
    tokens, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(tokens)), n_edits):
        tokens[pos] = f"edit{seed}x{pos}"
    return " ".join(tokens)


def compute_sketches(minhash, texts, component):
    batch = pa.record_batch(
        {
            "content": [text.encode() for text in texts],
            "component": [component] * len(texts),
        }
    )
    return pa.Table.from_batches(minhash.sketch([batch]))


def test_clusters_near_threshold_match_reference_with_small_tiles(spark):
    texts = [
        apply_random_edits(generate_text(seed % 3, 100), 2 + seed % 8, seed)
        for seed in range(150)
    ]
    chain = [generate_text(50, 100)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 4, 1000 + step))
    texts += chain
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result = find_near_copies(
        documents(spark, rows), TensoredMinHash(shingle_words=2), tile_rows=16
    )
    expected = reference_near_dedup(rows, 2)
    assert count_rows(result, *COLUMNS) == expected
    assert 10 < len({component for *_, component in expected}) < 150


def test_templated_pages_avoid_all_pairs_tiling_without_missing_matches(
    spark, monkeypatch
):
    def spy_tiles(*args):
        tiles = checkpoint(original_tiles(*args))
        tile_row_counts.append(tiles.count())
        return tiles

    original_tiles = near_dedup_module._tiles
    tile_row_counts = []
    template = generate_text(0, 150, 10**6)
    monkeypatch.setattr(near_dedup_module, "_tiles", spy_tiles)
    bodies = [generate_text(seed, 40, 10**6) for seed in range(1, 1201)]
    # Some pages share enough body text to be near the similarity threshold, and a few are almost identical to the template.
    bodies += [
        " ".join(text.split()[: 14 + seed % 10]) + " " + generate_text(-seed, 20)
        for seed, text in enumerate(bodies[:60])
    ]
    rows = list(
        enumerate(
            [*(f"{template} {text}" for text in bodies), template[:-20], template[20:]]
        )
    )
    expected = reference_near_dedup(rows, 2)
    assert (
        count_rows(
            find_near_copies(documents(spark, rows), TensoredMinHash(2), tile_rows=64),
            *COLUMNS,
        )
        == expected
    )
    assert 1210 < len({component for *_, component in expected}) < 1250 and sum(
        tile_row_counts
    ) < 2 * len(rows)


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    rows = [
        (1, "a b c d"),
        (2, "A B C D e"),
        (3, "p q r"),
        (4, "p q r s"),
        (5, "É"),
        (6, "é"),
        (7, "é\n"),
    ]
    result = find_near_copies(documents(spark, rows), TensoredMinHash(shingle_words=1))
    assert dict(result.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
        7: 6,
    }


def test_keeps_one_row_per_component_with_edge_case_rows_and_skew(spark):
    skewed_rows = [
        (doc_id, apply_random_edits(generate_text(1, 200), doc_id % 2, doc_id))
        for doc_id in range(600)
    ]
    docs = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, *skewed_rows]))
    assert count_rows(find_near_copies(docs), *COLUMNS) == reference_near_dedup(
        [*EDGE_CASE_ROWS, *skewed_rows], 5
    )
    deduplicated = drop_near_duplicates(docs)
    expected_ids = [0, 901, 902, 903, 904, 905, 906, 907, 908, 908, None, None, -5]
    assert deduplicated.dtypes == docs.dtypes
    assert count_rows(deduplicated, "doc_id", "node") == Counter(
        (doc_id, "mine") for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, data_dir):
    rows = read_pandas(data_dir, "documents")[["doc_id", "text"]].values.tolist()
    result = near_dedup(spark, data_dir)
    assert count_rows(result, *COLUMNS) == reference_near_dedup(rows, 2)
    assert result.where("kept <> (doc_id = component_id)").isEmpty()


def test_connected_components_handles_long_chains_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 20)
    chain_nodes = random.Random(1).sample(range(1000, 1400), 400)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((5, leaf) for leaf in range(300)),
        (700, 701),
        (701, 700),
    ]
    with settings_changed(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = connected_components(documents(spark, edges, LINKS))
    expected = (
        dict.fromkeys(range(1001, 1400), 1000)
        | dict.fromkeys(range(1, 300), 0)
        | {701: 700}
    )
    assert sorted(result.collect()) == sorted(expected.items())


@pytest.mark.parametrize("n_shared", [80, 100, 160])
def test_lsh_miss_rate_matches_theoretical_probability(n_shared):
    minhash = TensoredMinHash(shingle_words=1)
    size = (200 + n_shared) // 2
    unions = [[f"{pair}-{i}" for i in range(200)] for pair in range(600)]
    paired_texts = [" ".join(union[:size]) for union in unions], [
        " ".join(union[-size:]) for union in unions
    ]
    left, right = (
        np.stack(compute_sketches(minhash, texts, 0)["halves"].to_numpy())
        for texts in paired_texts
    )
    miss_rate = ((left == right).sum(axis=1) < 2).mean()
    assert miss_rate == pytest.approx(
        minhash.miss_probability(n_shared / 200), rel=0.15, abs=0.002
    )


def test_size_and_bitmap_filters_have_no_false_negatives():
    minhash = TensoredMinHash(shingle_words=1)
    tokens = [f"w{i}" for i in range(1200)]
    texts = [" ".join(tokens[size // 25 : size]) for size in range(200, 1200, 13)]
    is_candidate = np.isfinite(
        minhash.plausible_partners(
            compute_sketches(minhash, texts, 0), compute_sketches(minhash, texts, 1)
        )
    )
    token_sets = [set(text.split()) for text in texts]
    similarity = np.array(
        [[len(a & b) / len(a | b) for b in token_sets] for a in token_sets]
    )
    assert (
        is_candidate[similarity >= 0.8].all()
        and not is_candidate[similarity < 0.7].any()
    )

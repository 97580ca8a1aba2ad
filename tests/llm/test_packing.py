import json
import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotcast.llm.cutting_stock import find_best_patterns, plan_cuts
from slotcast.llm.packing import assemble_sequences, pack_pieces
from slotcast.llm.queries import (
    build_packing_manifest,
    sequence_packing,
    build_training_sequences,
)
from slotcast.llm.recutting import iter_placements, plan_with_cuts
from slotcast.llm.token_pieces import CachedWordEncoder, tokenize_to_pieces
from slotcast.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_rows,
    count_unpacked_tokens,
    with_clashing_columns,
)
from tests.support import read_pandas

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = CachedWordEncoder(Path(TOKENIZER_PATH).read_text("utf-8"))
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000.,!?'é漢😀1",
    "  ",
    "'s",
    "'ll",
    "the",
    "Ab",
    "<|endoftext|>",
    "<|",
]


def ids_of(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def assert_contiguous(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_word_encoder_matches_reference_tokenizer(texts):
    encoded = ENCODER.encode([text.encode() for text in texts])
    assert [[*np.frombuffer(ids, "<u4"), 0] for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_consecutive_spaces_are_not_split_before_special_token_or_end_of_text():
    spec = json.loads(Path(TOKENIZER_PATH).read_text("utf-8"))
    spec["model"]["vocab"]["ĠĠ"] = 60_000
    spec["model"]["merges"].append(["Ġ", "Ġ"])
    texts = ["a  ", "b  <|endoftext|>   c"]
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    encoded = CachedWordEncoder(json.dumps(spec)).encode(
        [text.encode() for text in texts]
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_falls_back_to_full_text_encoding_for_other_pre_tokenizers():
    tokenizer_json = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(
        "utf-8"
    )
    text = "It's A  test."
    [ids] = CachedWordEncoder(tokenizer_json).encode([text.encode()])
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text).ids
    )


def test_knapsack_pricing_matches_brute_force():
    lengths = np.array([3, 5, 7, 11])
    prices = np.array([0.14, 0.26, -0.1, 0.55])
    feasible = [
        counts for counts in product(range(7), repeat=4) if lengths @ counts <= 20
    ]
    best_values = [
        max(prices @ counts for counts in feasible if counts[item]) for item in range(4)
    ]
    assert find_best_patterns(lengths, prices, 20) @ prices == pytest.approx(
        best_values
    )


def test_linear_program_beats_first_fit_decreasing_on_its_worst_case():
    # First-fit decreasing needs 11,000 sequences for these pieces.
    plan = plan_cuts({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert plan.n_sequences == 9000 == pytest.approx(plan.lower_bound)


@pytest.mark.parametrize("most", [1, 3, 10**4, 10**10])
def test_plan_covers_histogram_exactly_and_is_near_lower_bound(most):
    rng = random.Random(most)
    histogram = {
        length: rng.randint(1, most) for length in rng.sample(range(20, 257), 120)
    }
    plan = plan_cuts(histogram, 256)
    covered = Counter()
    for pattern, count in plan.patterns:
        assert sum(pattern) <= 256
        for length in pattern:
            covered[length] += count
    assert covered == histogram
    assert (
        plan.lower_bound * (1 - 1e-9)
        <= plan.n_sequences
        <= plan.lower_bound * 1.002 + 3
    )


@pytest.mark.parametrize("gap", [1e-2, 1e-6])
def test_plan_reaches_requested_optimality_gap(gap):
    plan = plan_cuts(
        {length: random.Random(length).randint(1, 10**9) for length in range(40, 130)},
        256,
        gap,
    )
    assert plan.lower_bound <= plan.relaxed <= plan.lower_bound * (1 + gap) + 0.5


def test_planning_does_not_deadlock_after_fork():
    # Launching Spark's JVM forks the process in the same way, after which multithreaded LAPACK routines can deadlock.
    script = (
        "import subprocess; from slotcast.llm.cutting_stock import plan_cuts\n"
        "for size in (100, 120, 200, 250, 500):\n"
        "    subprocess.run(['true'], preexec_fn=lambda: None)\n"
        "    plan_cuts({2 * length + 1: 1 for length in range(size)}, 1024)"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=120,
    )


@pytest.mark.parametrize(
    ("lengths", "most"),
    [(range(33, 45), 4), ([63], 70), ([22, 64], 50), (range(1, 65), 2)],
)
def test_splitting_places_each_token_once_with_at_most_one_extra_sequence(
    lengths, most
):
    histogram = {length: most - length % most for length in lengths} | {
        max(lengths): most
    }
    sources, targets = [], defaultdict(list)
    for placement in iter_placements(
        histogram, *plan_with_cuts(histogram, 64, max_padding=0)
    ):
        (
            length,
            from_rank,
            to_rank,
            part_start,
            part_length,
            first_slot,
            first_sequence,
            slots_per_sequence,
            offset,
        ) = placement
        for slot, rank in enumerate(range(from_rank, to_rank), first_slot):
            sources += [(length, rank, part_start + i) for i in range(part_length)]
            targets[first_sequence + slot // slots_per_sequence] += [
                offset + slot % slots_per_sequence * part_length + i
                for i in range(part_length)
            ]
    assert sorted(sources) == [
        (n, rank, i) for n in lengths for rank in range(histogram[n]) for i in range(n)
    ]
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 64
        for positions in targets.values()
    )
    assert (
        sorted(targets) == list(range(len(targets)))
        and len(targets) <= -(-len(sources) // 64) + 1
    )


def test_texts_over_half_capacity_are_split_to_reduce_padding_without_token_loss(spark):
    rows = [
        (doc_id or None, " ".join(map(str, range(doc_id % 9, 520 + doc_id % 11 * 6))))
        for doc_id in range(90)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    encoded = {doc_id: ids_of(text) for doc_id, text in rows}
    assert 512 < min(map(len, encoded.values())) < max(map(len, encoded.values())) < 700
    pieces = build_packing_manifest(docs).collect()
    assert assert_contiguous(pieces, 1024) * 1024 < 1.02 * sum(
        map(len, encoded.values())
    )
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            np.array(encoded[doc_id][start : start + length], "<u4").tobytes()
        )
    assert sum(piece.length for piece in pieces) == sum(map(len, encoded.values()))
    assert count_unpacked_tokens(build_training_sequences(docs)) == Counter(
        (doc_id, *entry) for doc_id, ids in encoded.items() for entry in enumerate(ids)
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    pieces = tokenize_to_pieces(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)),
        TOKENIZER_PATH,
        capacity=100,
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "1 AS draw", "2 AS rank", "3 AS row", "4 AS offset"),
        capacity=100,
    )
    assert_contiguous(packed.collect(), 100)
    actual = Counter()
    for sequence in assemble_sequences(packed, capacity=100, pad_id=7).collect():
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )
        actual.update(
            (p.doc_id, p.start, *ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, start, *ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    ]
    assert actual == Counter(expected)


def test_equal_length_pieces_are_packed_deterministically_across_partitionings(spark):
    pieces = tokenize_to_pieces(
        documents(
            spark, [(doc_id, generate_text(doc_id % 2, 5)) for doc_id in range(300)]
        ),
        TOKENIZER_PATH,
        64,
    )
    baseline, repartitioned = (
        pack_pieces(df, 64) for df in (pieces, pieces.repartition(5))
    )
    assert_contiguous(baseline.collect(), 64)
    assert count_rows(baseline, "doc_id", "sequence_id", "offset") == count_rows(
        repartitioned, "doc_id", "sequence_id", "offset"
    )


def test_empty_input_returns_no_rows_and_null_length_is_rejected(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_to_pieces(documents(spark, []), TOKENIZER_PATH))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 1024"):
        pack_pieces(documents(spark, [(None,)], "length long"))


def test_sample_corpus_is_fully_packed_with_low_padding(spark, data_dir):
    pieces = sequence_packing(spark, data_dir).collect()
    encoded = {
        row.doc_id: ids_of(row.text)
        for row in read_pandas(data_dir, "documents").itertuples()
    }
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            zlib.crc32(np.array(ids[start : start + 1024], "<u4").tobytes()),
            len(ids),
        )
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 1024)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert assert_contiguous(pieces, 1024) * 1024 < 1.005 * sum(
        map(len, encoded.values())
    )

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotcast.llm import queries, token_counts, transducer
from slotcast.llm.token_counts import count_texts, count_tokens, prefix_scan
from slotcast.llm.transducer import CountingTransducer
from slotcast.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_rows,
    with_clashing_columns,
)
from tests.support import read_pandas

TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
TRANSDUCER = CountingTransducer(Path(TOKENIZER_PATH).read_text("utf-8"))
FRAGMENTS = [
    *" \n\x1c\x85\xa0'''.!>19½ⅣsStrevlLmdİΣßǅ漢😀\u0301\u0338\u200d\u1100\u1161",
    *("the", "ing", "</w>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def reference_token_counts(texts):
    return [
        len(encoding.ids)
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            [text or "" for text in texts], False, False
        )
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
        ).map("".join),
        min_size=1,
    ),
    st.sampled_from([1, 2, 5, 64]),
)
def test_counts_match_reference_for_any_chunk_boundary(texts, chunk_chars):
    assert count_texts(
        TRANSDUCER, texts, chunk_chars
    ).tolist() == reference_token_counts(texts)


@pytest.mark.parametrize(
    "unit",
    ["a", "ha", "!", "'", "'r", "'ll", "😀", "漢字", "7", "internationalisation"],
)
def test_counts_match_reference_for_long_runs_without_whitespace(unit):
    texts = [unit * 3000, "b" + unit * 3001, "!" + unit * 2999]
    assert count_texts(TRANSDUCER, texts, 64).tolist() == reference_token_counts(texts)


def test_word_state_persists_across_batches_and_transition_table_rebuilds(monkeypatch):
    monkeypatch.setattr(token_counts, "_SYMBOLS_AT_ONCE", 500)
    monkeypatch.setattr(transducer, "_MAX_TRANSITIONS", 100)
    texts = [generate_text(1, 500), generate_text(2, 300).replace(" ", "")]
    assert count_texts(TRANSDUCER, texts, 7).tolist() == reference_token_counts(texts)


def test_prefix_scan_matches_sequential_transitions():
    rng = np.random.default_rng(0)
    n_chunks = 37
    n_states = 3
    chunk_ids = np.arange((n_chunks + 1) * n_states) // n_states
    next_states = np.minimum(chunk_ids + 1, n_chunks) * n_states + rng.integers(
        n_states, size=len(chunk_ids)
    )
    emitted = rng.integers(9, size=len(chunk_ids))
    path, prefix_sums = prefix_scan(next_states, emitted, n_chunks)
    assert path[0] == prefix_sums[0] == 0 and len(path) == n_chunks + 1
    assert (path[1:] == next_states[path[:-1]]).all() and (
        np.diff(prefix_sums) == emitted[path[:-1]]
    ).all()


def test_counts_every_edge_case_row(spark):
    result = count_tokens(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), TOKENIZER_PATH
    )
    ids, texts = zip(*EDGE_CASE_ROWS)
    byte_counts = [len((text or "").encode()) for text in texts]
    assert count_rows(result, "doc_id", "n_bytes", "n_tokens") == Counter(
        zip(ids, byte_counts, reference_token_counts(texts))
    )


def test_empty_input_returns_no_rows_and_unsupported_tokenizer_raises(spark):
    assert count_tokens(documents(spark, []), TOKENIZER_PATH).collect() == []
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"))


def test_counts_match_reference_on_sample_corpus(spark, data_dir):
    docs = read_pandas(data_dir, "documents")
    expected = Counter(
        (doc_id, n, n > 2048)
        for doc_id, n in zip(docs.doc_id, reference_token_counts(docs.text))
    )
    assert (
        count_rows(
            queries.token_counts(spark, data_dir), "doc_id", "n_tokens", "over_limit"
        )
        == expected
    )

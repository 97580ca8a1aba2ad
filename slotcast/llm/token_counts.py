"""Count tokens without materialising them: run a transducer over text chunks and combine results by prefix scan."""

import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from slotcast.llm.rows import blocks, text_or_empty
from slotcast.llm.transducer import START, CountingTransducer, validate_tokenizer_spec
from slotcast.llm.vocabulary import broadcast_tokenizer

_SYMBOLS_AT_ONCE = 2**20
_LOOK_BACK = 16
_STATE_BITS = 32


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, in one pass without a shuffle.

    Counts match the ``tokenizers`` library with no special tokens added and do not depend on ``chunk_chars``.
    A special token inside a text counts as one token. Null or empty texts have zero tokens, and long texts are
    processed in bounded segments. Null ids and duplicate rows are counted normally. Other columns are ignored.
    """
    validate_tokenizer_spec(json.loads(Path(tokenizer_path).read_text("utf-8")))
    get_transducer = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path, CountingTransducer
    )

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "content"):
            texts = [
                content.decode(errors="replace")
                for content in batch["content"].to_pylist()
            ]
            counts = count_texts(get_transducer(), texts, chunk_chars)
            yield batch.drop_columns("content").append_column(
                "n_tokens", pa.array(counts)
            )

    content = text_or_empty().cast("binary")
    texts_df = docs.select(
        col("doc_id").cast("long"),
        length(content).cast("long").alias("n_bytes"),
        content.alias("content"),
    )
    return texts_df.mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long"
    )


def count_texts(
    machine: CountingTransducer, texts: list[str], chunk_chars: int
) -> np.ndarray:
    """Return the token count of each text.

    Texts are padded with spaces to a whole number of chunks and concatenated. Each count is the difference
    between the cumulative counts at the text's boundaries.
    """
    prepared = list(map(machine.prepare, texts))
    n_chunks = [len(text) // chunk_chars + 1 for text in prepared]
    padded_text = "".join(
        text.ljust(n * chunk_chars) for text, n in zip(prepared, n_chunks)
    )
    segment_chars = max(_SYMBOLS_AT_ONCE // chunk_chars, 1) * chunk_chars
    state = START
    running_totals = [np.zeros(1, np.int64)]
    for start in range(0, len(padded_text), segment_chars):
        machine.trim()
        symbols = np.frombuffer(
            padded_text[start : start + segment_chars].encode(
                "utf-32-le", "surrogatepass"
            ),
            "<u4",
        )
        chunks = symbols.reshape(-1, chunk_chars)
        entry_states, next_rows, token_counts = _build_state_maps(
            machine, chunks, machine.number(state)
        )
        path, offsets = prefix_scan(next_rows, token_counts, len(chunks))
        state = machine.states[entry_states[path[-1]]]
        running_totals.append(running_totals[-1][-1] + offsets[1:])
    return np.diff(np.concatenate(running_totals)[np.cumsum([0, *n_chunks])])


def prefix_scan(
    next_rows: np.ndarray, token_counts: np.ndarray, n_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the state maps by recursive doubling: after k iterations each row spans 2**k chunks.

    Returns the row reached from row 0 and the cumulative token count at every chunk boundary.
    """
    path = np.zeros(1, np.int64)
    offsets = np.zeros(1, np.int64)
    while len(path) <= n_chunks:
        path, offsets = np.concatenate([path, next_rows[path]]), np.concatenate(
            [offsets, offsets + token_counts[path]]
        )
        next_rows, token_counts = (
            next_rows[next_rows],
            token_counts + token_counts[next_rows],
        )
    return path[: n_chunks + 1], offsets[: n_chunks + 1]


def _build_state_maps(
    machine: CountingTransducer, chunks: np.ndarray, first: int
) -> tuple[np.ndarray, ...]:
    """Build a map from entry state to exit state and token count for each chunk independently.

    Each row is a (chunk, entry state) pair whose exit state is stored as a row index of the next chunk. A map is
    seeded with the state predicted from the preceding characters, then extended with a row for every other exit
    state of the previous chunk.
    """
    predicted_states, _ = machine.run(
        chunks[:-1, -_LOOK_BACK:], np.full(len(chunks) - 1, machine.number(START))
    )
    frontier = np.arange(len(chunks)) << _STATE_BITS | np.concatenate(
        [[first], predicted_states]
    )
    row_by_key = {key: row for row, key in enumerate(frontier.tolist())}
    row_batches = []
    while len(frontier):
        chunk_ids = frontier >> _STATE_BITS
        entry_states = frontier & (2**_STATE_BITS - 1)
        # Rows past the last chunk are self-loops.
        in_range, next_keys, token_counts = (
            chunk_ids < len(chunks),
            frontier.copy(),
            np.zeros(len(frontier), np.int64),
        )
        exit_states, token_counts[in_range] = machine.run(
            chunks[chunk_ids[in_range]], entry_states[in_range]
        )
        next_keys[in_range] = (chunk_ids[in_range] + 1) << _STATE_BITS | exit_states
        n_visited = len(row_by_key)
        next_rows = np.array(
            [row_by_key.setdefault(key, len(row_by_key)) for key in next_keys.tolist()]
        )
        row_batches.append((entry_states, next_rows, token_counts))
        unique_rows, first_indices = np.unique(next_rows, return_index=True)
        frontier = next_keys[first_indices[unique_rows >= n_visited]]
    return tuple(map(np.concatenate, zip(*row_batches)))

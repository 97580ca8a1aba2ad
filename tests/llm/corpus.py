"""Small synthetic text corpora for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from slotcast.operators.lookup import create_local_table

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = """row KEY content digest lines words size count draw shard rank length start node parent group score
    kept copies rate grade toxic n_lines n_words first run original host paths payload serial
    _key _kept _salt index second chosen end form output weight spans features label passage""".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(word_id: int) -> str:
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(word_id)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "one"),
    (905, "Ünï\u00a0cödé 漢字 😀\x0bx\x1c"),
    (906, generate_text(906, 30_000, vocabulary=10**6)),
    (907, generate_text(907, 60)),
    (907, generate_text(907, 60)),
    (908, generate_text(908, 60)),
    (908, generate_text(909, 60)),
    (None, generate_text(910, 60)),
    (None, generate_text(907, 60)),
    (None, None),
    (-5, generate_text(911, 60)),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_local_table(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = {name: lit("mine") for name in CLASHING_COLUMNS}
    return df.withColumns(extra_cols | {"a.b": create_map(lit(1), lit(2))})


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def count_unpacked_tokens(sequences: DataFrame) -> Counter:
    """Count each (doc_id, position, token_id) in packed sequences of 16-bit token IDs."""
    token_counts = Counter()
    for sequence in sequences.collect():
        token_ids = np.frombuffer(sequence.ids, "<u2").tolist()
        for offset, doc_id, start, length in sequence.pieces:
            token_counts.update(
                (doc_id, *entry)
                for entry in enumerate(token_ids[offset : offset + length], start)
            )
    return token_counts


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0

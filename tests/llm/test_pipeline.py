from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from slotcast.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_rows,
    count_unpacked_tokens,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(spark, folder, rows, labels):
    doc_rows = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], text and len(text))
        for doc_id, text in rows
    ]
    doc_rows = [(*row[:4], row[4] or None) for row in doc_rows]
    with_clashing_columns(documents(spark, doc_rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    documents(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    clean = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(90)]
    # "Snarkle" is a synthetic toxic term. The last five of these documents are unlabelled.
    toxic = [
        (doc_id, f"{generate_text(doc_id, 150)} snarkle") for doc_id in range(100, 125)
    ]
    duplicates = [
        (200, generate_text(1, 150).replace(" ", "\n")),
        (201, generate_text(2, 150) + " more"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in clean + toxic[:-5]] + [
        (None, 1),
        (904, None),
    ]
    write_input_tables(
        spark, folder, clean + toxic + duplicates + EDGE_CASE_ROWS, labels
    )
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    tables = {
        name: spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    return {"input": spark.read.parquet(f"{folder}/documents.parquet")} | tables


def test_each_filter_removes_only_expected_documents(stages):
    ids = {
        name: Counter(row.doc_id for row in stages[name].select("doc_id").collect())
        for name in list(stages)[:-1]
    }
    assert ids["input"] - ids["toxicity"] == Counter(range(100, 125))
    assert ids["toxicity"] - ids["exact_dedup"] == Counter([200, 902, 907, None, None])
    assert ids["exact_dedup"] - ids["near_dedup"] == Counter([201])


def test_stages_preserve_schema_and_values(stages):
    columns = ("doc_id", "text", "lang", "source", "n_chars", "size", "kept")
    for name in ("toxicity", "exact_dedup", "near_dedup", "mixing"):
        assert stages[name].dtypes == stages["input"].dtypes
        assert (
            count_rows(stages[name], *columns).keys()
            <= count_rows(stages["input"], *columns).keys()
        )


def test_packed_sequences_contain_token_ids_of_every_mixed_row(stages):
    assert count_rows(stages["mixing"], "doc_id") != count_rows(
        stages["near_dedup"], "doc_id"
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in stages["mixing"].select("doc_id", "text").collect():
        expected.update(
            (doc_id, *entry)
            for entry in enumerate([*tokenizer.encode(text or "").ids, 0])
        )
    assert count_unpacked_tokens(stages["packing"]) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

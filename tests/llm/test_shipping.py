import subprocess
import sys

from pyspark import cloudpickle

from slotcast.llm import (
    components,
    exact_dedup,
    html_extraction,
    near_dedup,
    token_counts,
    token_pieces,
    warc_source,
)
from slotcast.llm.__main__ import QUERIES, main
from slotcast.llm.boundary_index import index_texts
from slotcast.llm.hashed_ngrams import NgramHasher
from slotcast.llm.pii import PiiDetector
from slotcast.mllib.trees import Leaf


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_objects = [
        components._compute_local_components,
        exact_dedup._find_duplicate_runs,
        html_extraction._compute_vote_batches,
        html_extraction._extract_article_batches,
        near_dedup.TensoredMinHash().link_tile,
        near_dedup.TensoredMinHash().sketch,
        token_counts.count_texts,
        token_counts.CountingTransducer,
        token_pieces.CachedWordEncoder,
        warc_source.WarcDataSource,
        index_texts,
        NgramHasher.of(10, True, [b"a b"]),
        PiiDetector([Leaf(1.0)], [1.0], [0.0], [1.0]),
    ]
    script = "import pickle, sys; sys.modules['slotcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_objects),
        cwd=tmp_path,
        check=True,
    )


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    main(["token_counts", "--data", tiny_dir, "--output", str(tmp_path)])
    assert (
        len(QUERIES) == 13 and spark.read.parquet(f"{tmp_path}/result").count() == 200
    )

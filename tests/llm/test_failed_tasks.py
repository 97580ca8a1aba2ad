"""Test that operators return the same rows when tasks fail mid-partition and are retried."""

import pytest
from pyspark import TaskContext

from slotcast.llm.exact_dedup import find_copies
from slotcast.llm.fill_in_middle import FillInMiddle
from slotcast.llm.importance_resampling import ImportanceModel, sample_by_weight
from slotcast.llm.near_dedup import find_near_copies
from slotcast.llm.page_archive import archive_pages, read_pages
from slotcast.storage import new_temp_path
from tests.llm.corpus import documents, generate_text, count_rows
from tests.support import settings_changed


def archived(docs):
    archive_dir = new_temp_path(docs.sparkSession, "archives")
    archive_pages(
        docs.selectExpr("doc_id AS page_id", "'//example.com' AS url", "text AS html"),
        archive_dir,
    )
    return read_pages(docs.sparkSession, archive_dir)


def resampled(docs):
    return sample_by_weight(
        ImportanceModel.fit(docs, docs.where("doc_id < 9")).weigh(docs)
    )


@pytest.mark.parametrize(
    "operator",
    [find_copies, find_near_copies, archived, resampled, FillInMiddle().transform],
)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, tmp_path, operator):
    def fail_on_first_attempt(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if (
                batch_index,
                task_context.partitionId(),
                task_context.attemptNumber(),
            ) == (3, 0, 0):
                (tmp_path / "failed").touch()
                raise ConnectionError("made up for the test")
            yield batch

    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id % 40, 60) + " end" * (doc_id % 3))
            for doc_id in range(150)
        ],
    )
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        baseline = operator(docs)
        retried = operator(docs.mapInArrow(fail_on_first_attempt, docs.schema))
        assert count_rows(retried, *retried.columns) == count_rows(
            baseline, *baseline.columns
        )
    assert (tmp_path / "failed").exists()

import time
from threading import Event

import pytest

from slotcast import session
from slotcast.operators.matrix import Matrix
from tests.support import assert_same_rows, settings_changed


def _double_each(numbers):
    return (2 * number for number in numbers)


def test_worker_prefetches_bounded_input_when_output_is_blocked(monkeypatch):
    monkeypatch.setattr(session, "_STALL_SECONDS", 0.01)
    consumed, prefetch_started = [], Event()

    def generate_inputs():
        for number in range(100):
            consumed.append(number)
            if number == 1:
                prefetch_started.set()
            yield number

    outputs = session.with_prefetch(_double_each)(generate_inputs())
    assert next(outputs) == 0 and prefetch_started.wait(30)
    time.sleep(0.3)
    assert len(consumed) < 10
    assert list(outputs) == list(range(2, 200, 2))


def test_prefetch_error_propagates_to_the_task(monkeypatch):
    monkeypatch.setattr(session, "_STALL_SECONDS", 0.01)
    outputs = session.with_prefetch(_double_each)(1 // number for number in (1, 0))
    assert next(outputs) == 2
    time.sleep(0.2)
    with pytest.raises(ZeroDivisionError):
        next(outputs)


def test_prefetch_preserves_all_batches(spark, monkeypatch):
    monkeypatch.setattr(session, "_STALL_SECONDS", 0)
    df = spark.range(20_000, numPartitions=2).selectExpr("id", "id / 7 AS x")
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_same_rows(Matrix.pack(df, ["x"], ["id"]).to_columns(["id"]), df)

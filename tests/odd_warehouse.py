"""A small warehouse made up for the tests, with every oddity that the tables may hold.

One scenario, one layout, one slot of the feed and one training run each hold a third or more of their
table. The corrupted CSV text is invented too.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from slotcast.plans.recipes import WATCHLIST
from slotcast.schema import FEED_READINGS, LAYOUT_ATTRIBUTES, MEASURES, TARGET

_COUNT_COLUMNS = (
    "robot_total",
    "charger_count",
    "pack_station_count",
    "intersection_count",
    "aisle_count",
    "rack_count",
)
_START = np.datetime64("2025-03-08T22:00", "us")
_SLOT_DURATION = np.timedelta64(15, "m")
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

SLOT_FILES = {
    "plain.csv": "ID,layout_id,scenario_id,battery_mean\n1,2,3,4.5\n2,2,3,\n\n2,2,3,.5\n",
    "windows.csv": "\r\n".join(
        [
            f"\ufeffScenario_ID, id ,LAYOUT_ID,{TARGET},note",
            "3, 1 ,+2,-1e2,x",
            "3,7,2, NA ,7",
            "",
            "3,8,2,1.,null",
        ]
    ),
    "Zebra.csv": "id,layout_id,scenario_id,battery_mean,battery_mean,,\n1,2,3,9,junk,,\n1,2,3,10,junk,,\n",
    "junk.csv": "\n".join(
        [
            "id,layout_id,scenario_id,robot_idle",
            "id,layout_id,scenario_id,robot_idle",
            *(
                "10,1,1",
                "10,1,1,1,1",
                " ",
                "1.0,1,1,1",
                ",1,1,1",
                "9223372036854775808,1,1,1",
                "١,1,1,1",
                "NaN,1,1,x",
            ),
            *(f"11,1,1,{cell}" for cell in ("1e999", "inf", "1d", "0x10", "1_0", "١")),
            *(f"11,1,1,{cell}" for cell in ("\t1", "1\r\r", ".", "-", "1e", "NULL")),
            "-9223372036854775808,1,1,1E-400",
            "0000000000000000000012,1,1,nan",
        ]
    ),
    "keyless.csv": "id,staff_on_floor,shift_hour\n20,3,\n",
    "é-long.csv": "id,layout_id,scenario_id,humidity_pct\n"
    + "".join(f"{n % 200},1,1,{n}\n" for n in range(600)),
    "header only.csv": "id,never_filled",
    "blank header.csv": "\n1\n",
    "only a mark.csv": "\ufeff",
    "empty.csv": "",
    "null.csv": None,
}

SCORE_FILES = {
    "plain.csv": "\r\n".join(
        [
            ",importance",
            "time_idx,3",
            "battery_risk, 3.0 ",
            "",
            "Time_idx,3",
            " time_idx,-1e1,extra",
            "time_idx,2",
        ]
    ),
    "junk.csv": "charger_load,5\n,4\nno_score\nempty,\ntext,x\nhuge,1e999\nnan,NaN\nzero,0\nminus_zero,-0\né,.5\n",
    "long.csv": ",mae_increase\n"
    + "".join(f"input_{n},{n % 50}\n" for n in range(600))
    + "layout_group,-1\n",
    "header only.csv": ",importance\n",
    "empty.csv": "",
    "null.csv": None,
}


def write_edge_case_warehouse(folder: Path) -> None:
    for name, table in make_edge_case_tables().items():
        pq.write_table(table, folder / f"{name}.parquet")


def write_known_signal_warehouse(folder: Path) -> None:
    """Write the edge-case warehouse with a known signal injected into the training slots.

    The delay depends only on ``zone_temp_variance`` and on whether ``robot_idle`` is missing.
    One scenario accounts for a third of the training slots.
    """
    rng = np.random.default_rng(8)
    train = _slots(rng, {1: 300} | dict.fromkeys(range(2, 26), 25), labelled=True)
    variance = rng.random(len(train))
    idle = rng.random(len(train))
    idle_missing = rng.random(len(train)) < 0.45
    delay = _with_missing_values(
        rng, 2 + 30 * np.where(idle_missing, 1.5 - variance, variance), 0.05
    )
    signal_columns = {
        "zone_temp_variance": variance,
        "robot_idle": pa.array(idle, mask=idle_missing),
        TARGET: delay,
    }
    for name, values in signal_columns.items():
        train = train.set_column(train.column_names.index(name), name, pa.array(values))
    write_edge_case_warehouse(folder)
    pq.write_table(train, folder / "train_slots.parquet")


def make_edge_case_tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(7)
    tables = {
        "train_slots": _slots(
            rng,
            {1: 90, 2: 25, 3: 25, 4: 25, 5: 1, 6: 2, 7: 12, 8: 12, -9: 18},
            labelled=True,
        ),
        "test_slots": _slots(rng, {1: 30, 2: 3, 20: 25, 21: 1, 22: 9}, labelled=False),
        "layout_info": _make_layouts(rng),
        "slot_files": pa.table(
            {"file_name": list(SLOT_FILES), "body": list(SLOT_FILES.values())}
        ),
        "score_files": pa.table(
            {"file_name": list(SCORE_FILES), "body": list(SCORE_FILES.values())}
        ),
        "slot_feed": _make_feed(rng),
        "delay_outcomes": _make_outcomes(rng),
        "fit_scores": _make_fit_scores(rng),
    }
    return {
        name: table.take(rng.permutation(len(table))) for name, table in tables.items()
    }


def _with_missing_values(
    rng: np.random.Generator,
    values: np.ndarray,
    share: float = 0.15,
    also: np.ndarray | bool = False,
) -> pa.Array:
    with_nan = np.where(rng.random(len(values)) < share / 3, np.nan, values)
    return pa.array(with_nan, mask=(rng.random(len(values)) < share) | also)


def _slots(
    rng: np.random.Generator, scenario_sizes: dict[int, int], labelled: bool
) -> pa.Table:
    scenarios = rng.permutation(
        np.repeat(list(scenario_sizes), list(scenario_sizes.values()))
    )
    size = len(scenarios)
    ids = np.arange(size) * 3 - 20
    layouts = np.select(
        [scenarios == 4, scenarios == 7, scenarios == 22],
        [99, 7 + ids % 2, 98],
        np.abs(scenarios),
    )
    columns = {
        name: _with_missing_values(
            rng, rng.integers(-2, 40, size) / 2, also=scenarios == 3
        )
        for name in MEASURES
    }
    columns |= {
        "ups_battery_pct": _with_missing_values(rng, np.full(size, 0.1)),
        "wind_speed_kmh": _with_missing_values(rng, rng.random(size), also=labelled),
        "robot_active": _with_missing_values(
            rng, rng.integers(-1, 5, size).astype(float), share=0 if labelled else 0.3
        ),
        "humidity_pct": _with_missing_values(rng, rng.random(size), share=0.93),
        "low_battery_ratio": _with_missing_values(
            rng, np.where(scenarios == 2, 0.1, rng.random(size)), also=ids < 150
        ),
        "battery_mean": _with_missing_values(rng, rng.choice([0, 0.5, 1, 55], size)),
        "congestion_score": _with_missing_values(
            rng,
            rng.choice([-300, -1, 0, 7.25, 31.5, 255], size),
            also=abs(ids - 300) < 90,
        ),
        "prev_shift_volume": _with_missing_values(rng, 1e6 + rng.random(size)),
    }
    if labelled:
        columns[TARGET] = _with_missing_values(
            rng, rng.exponential(8, size).round(1) - 1, 0.05, also=scenarios == 6
        )
    table = pa.table(
        {"id": ids, "layout_id": layouts, "scenario_id": scenarios, **columns}
    )
    duplicate_readings = table.slice(100, 6)
    return pa.concat_tables(
        [table, duplicate_readings.set_column(0, "id", pa.array(ids[100:106] + 1))]
    )


def _make_layouts(rng: np.random.Generator) -> pa.Table:
    size = 40
    columns = {
        name: _with_missing_values(rng, rng.choice([0, 0.25, 1, 3.5, 900], size), 0.1)
        for name in LAYOUT_ATTRIBUTES
    }
    columns |= {
        name: pa.array(rng.integers(-1, 30, size), mask=rng.random(size) < 0.1)
        for name in _COUNT_COLUMNS
    }
    columns["zone_dispersion"] = pa.array(np.full(size, 0.1))
    layout_types = [
        "ring",
        "Ring",
        "ring ",
        None,
        "îlot",
        "i\u0302lot",
        "",
        "it's a \\ ${x}",
        "\U0001f3ed",
        "\uff52",
    ] * 4
    return pa.table(
        {"layout_id": np.arange(size), "layout_type": layout_types, **columns}
    )


def _make_feed(rng: np.random.Generator) -> pa.Table:
    size = 300
    ids = np.where(rng.random(size) < 0.33, 0, rng.integers(0, 130, size))

    def with_random_nulls(
        values: np.ndarray, dtype: pa.DataType | None = None
    ) -> pa.Array:
        return pa.array(values, dtype, mask=rng.random(size) < 0.06)

    messages = pa.table(
        {
            "message_id": rng.permutation(size),
            "id": ids,
            "layout_id": with_random_nulls(rng.choice([1, 1, 2, 3, 99], size)),
            "scenario_id": with_random_nulls(
                np.where(rng.random(size) < 0.5, 1, rng.integers(2, 40, size))
            ),
            "slot_ts": with_random_nulls(
                _START + rng.integers(160, 260, size) * _SLOT_DURATION // 2,
                _TIMESTAMP_TYPE,
            ),
            "sent_at": pa.array(
                _START + rng.integers(0, 16, size) * 10 * _SLOT_DURATION,
                _TIMESTAMP_TYPE,
            ),
            **{
                name: _with_missing_values(rng, rng.integers(-2, 9, size) / 2)
                for name in FEED_READINGS
            },
        }
    )
    return pa.concat_tables(
        [messages, messages.slice(0, 30), *[messages.slice(40, 1)] * 150]
    )


def _make_outcomes(rng: np.random.Generator) -> pa.Table:
    size = 260
    observed_at = pa.array(
        _START + rng.integers(0, 4, size) * 40 * _SLOT_DURATION, _TIMESTAMP_TYPE
    )
    ids = rng.integers(10, 150, size)
    table = pa.table(
        {
            "id": ids,
            "observed_at": observed_at,
            TARGET: _with_missing_values(rng, rng.random(size)),
        }
    )
    return pa.concat_tables([table, table.slice(0, 20)])


def _make_fit_scores(rng: np.random.Generator) -> pa.Table:
    size = 1500
    edge_case_names = [
        "x_is_missing ",
        "x_IS_MISSING",
        "xXisXmissing",
        "_is_missing",
        " a",
        "A",
        "é",
        'with, "quotes"',
        "",
    ]
    names = [
        *WATCHLIST,
        *edge_case_names,
        *(f"input_{n}" for n in range(140)),
        *(f"input_{n}_is_missing" for n in range(30)),
    ]
    return pa.table(
        {
            "run_id": rng.choice([1, 2, 3, 4], size, p=[0.8, 0.16, 0.038, 0.002]),
            "model_no": rng.integers(0, 2, size, np.int32),
            "fold": rng.integers(0, 3, size, np.int32),
            "metric": rng.choice(
                ["importance", "importance", "mae_increase", "other"], size
            ),
            "feature": rng.choice(names, size),
            "score": _with_missing_values(
                rng, rng.integers(-2, 22, size).astype(float)
            ),
        }
    )

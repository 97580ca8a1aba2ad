"""Tests that retractable aggregates match a full recomputation without the retracted rows."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from slotcast.operators.lookup import create_local_table
from slotcast.operators.retractable import RetractableMax, RetractableMoments
from slotcast.storage import checkpoint

CHANGELOG_SCHEMA = "site string, x double, _sign int"
GROUPS = {
    "equal": [0.1] * 7,
    "equal and large": [-1e15 / 3] * 1001,
    "far from zero": [1e9 + n / 64 for n in range(50)],
    "around a power of two": [1 - 2**-20, 1.0, 1 + 2**-20, 64 - 2**-20, 64.0],
    "all sizes": [0.0, -0.0, 5e-324, -1e-200, 3.5, -7e20, 2e140],
    "tiny": [1e-140, 2e-140, 4e-140],
    "random": [
        random.Random(seed).lognormvariate(0, 5) * (-1) ** seed for seed in range(300)
    ],
}


def test_moments_match_exact_arithmetic_after_retractions(spark):
    moments = RetractableMoments({"x": "x"}, spread=True)
    retained = [
        (site, x, 1)
        for site, values in GROUPS.items()
        for x in (*values, None, float("inf"))
    ]
    retained.append(("single", 2.5, 1))
    retracted = [
        (site, x)
        for site in (*GROUPS, "vacated")
        for x in (1.7e308, -1e-310, 0.1, 1e9 + 0.3, None)
    ]
    first_batch = create_local_table(
        spark, retained[::2] + [(*row, 1) for row in retracted], CHANGELOG_SCHEMA
    )
    second_batch = create_local_table(
        spark, retained[1::2] + [(*row, -1) for row in retracted], CHANGELOG_SCHEMA
    )
    state = checkpoint(
        moments.merge(second_batch, ["site"], moments.merge(first_batch, ["site"]))
    )
    recomputed_state = moments.merge(
        create_local_table(spark, retained, CHANGELOG_SCHEMA), ["site"]
    )
    assert dict(state.collect()) == dict(recomputed_state.collect()) | {"vacated": []}

    stat_exprs = (
        statistic("x")
        for statistic in (moments.count, moments.total, moments.mean, moments.deviation)
    )
    actual = {
        site: stats for site, *stats in state.selectExpr("site", *stat_exprs).collect()
    }
    assert actual.pop("vacated") == [0, None, None, None] and actual.pop("single") == [
        1,
        2.5,
        2.5,
        None,
    ]
    for site, values in GROUPS.items():
        total = sum(map(Fraction, values))
        expected = [
            len(values),
            float(total),
            float(total / len(values)),
            statistics.stdev(values),
        ]
        assert actual[site] == pytest.approx(expected, rel=1e-12, abs=0), site


def test_max_is_correct_unless_flagged_as_exhausted(spark):
    rng = random.Random(0)
    maximum = RetractableMax("x", reserve=3)
    state = None
    site_values = defaultdict(list)
    exhausted_counts = Counter()
    for _ in range(5):
        changes = []
        for site in map(str, range(60)):
            rng.shuffle(site_values[site])
            retracted = [
                site_values[site].pop()
                for _ in range(rng.randint(0, len(site_values[site])))
            ]
            inserted = rng.choices(
                [None, *map(float, range(12))], k=rng.choice([0, 1, 9])
            )
            site_values[site] += inserted
            changes += [(site, x, -1) for x in retracted] + [
                (site, x, 1) for x in inserted
            ]
        state = checkpoint(
            maximum.merge(
                create_local_table(spark, changes, CHANGELOG_SCHEMA), ["site"], state
            )
        )
        actual = state.selectExpr(
            "site", RetractableMax.VALUE, RetractableMax.EXHAUSTED, "size(leaders)"
        ).collect()
        actual = {site: fields for site, *fields in actual}
        for site, values in site_values.items():
            value, exhausted, size = actual.get(site, (None, False, 0))
            assert size <= 3 and (
                exhausted
                or value == max((x for x in values if x is not None), default=None)
            )
            exhausted_counts[exhausted] += 1
    assert 0 < exhausted_counts[True] < exhausted_counts[False] / 3

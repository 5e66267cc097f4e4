"""Compare exact quantiles with NumPy on distributions that are difficult for histogram-based selection."""

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.operators import joins, quantiles, tiers
from tests.builders import make_df

PROBABILITIES = (0.0, 0.3, 0.5, 0.8, 1.0)

_rng = np.random.default_rng(1)
SAMPLES = {
    "long tail": _rng.lognormal(3, 3, 700) - 20,
    "one value": np.full(50, 0.1),
    "single": np.array([7.5]),
    "a third tied": np.r_[_rng.normal(size=400), np.full(200, 0.25)],
    "narrow and far from zero": 1e9 + _rng.random(900) / 1000,
    "adjacent doubles": 1 + _rng.integers(0, 40, 500) * np.finfo(float).eps,
    "all magnitudes": _rng.choice([-1, 1], 300) * 10.0 ** _rng.uniform(-320, 300, 300),
    "zeros": np.array([-0.0, 0.0, -5e-324, 5e-324, -1.0, 1.0, 0.0]),
}


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (name, value)
        for name, values in SAMPLES.items()
        for value in [*values.tolist(), None, nan]
    ]
    return make_df(spark, rows, "name string, x double")


def numpy_quantiles(values):
    return pytest.approx(
        np.quantile(values, PROBABILITIES).tolist(), rel=1e-12, abs=1e-323
    )


@pytest.mark.parametrize("fanout", [quantiles.FANOUT, 16])
def test_quantiles_by_label(samples, monkeypatch, fanout):
    monkeypatch.setattr(quantiles, "FANOUT", fanout)
    actual = quantiles.quantiles_by_label(samples, "name", "x", PROBABILITIES)
    assert actual == {
        name: (len(values), numpy_quantiles(values)) for name, values in SAMPLES.items()
    }


@pytest.mark.parametrize("name", ["narrow and far from zero", "adjacent doubles"])
def test_quantiles_at_integer_ranks_are_bit_exact(spark, monkeypatch, name):
    monkeypatch.setattr(quantiles, "FANOUT", 16)
    values = SAMPLES[name][:401]
    actual = quantiles.exact_quantiles(
        make_df(spark, zip(values.tolist()), "x double"), "x", PROBABILITIES
    )
    assert actual.values == np.sort(values)[[0, 120, 200, 320, 400]].tolist()


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_ROWS, 0])
def test_quantiles_by_group(samples, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    with_null_group = samples.withColumn("name", F.nullif("name", F.lit("long tail")))
    probabilities_by_column = {
        f"p{i}": probability for i, probability in enumerate(PROBABILITIES)
    }
    rows = quantiles.quantiles_by_group(
        with_null_group, "name", "x", probabilities_by_column
    ).collect()
    assert {name or "long tail": actual for name, *actual in rows} == {
        name: numpy_quantiles(values) for name, values in SAMPLES.items()
    }


def test_exact_quantiles_with_million_values_in_one_initial_bucket(spark):
    df = spark.range(1_000_001).select(
        (F.col("id") * 7919 % 1_000_001 + 1e12).alias("x")
    )
    assert quantiles.exact_quantiles(df, "x", [0.3, 0.8]) == (
        1_000_001,
        [1e12 + 300_000, 1e12 + 800_000],
    )


def test_raises_when_values_change_between_passes(spark):
    nondeterministic_df = spark.range(100).select(
        (F.col("id") + F.unix_micros(F.current_timestamp())).alias("x")
    )
    with pytest.raises(RuntimeError, match="changed between two passes"):
        quantiles.exact_quantiles(nondeterministic_df, "x", [0.5])


def test_exact_quantiles_include_infinite_values(spark):
    df = make_df(spark, zip([-inf, 1.0, 2.0, 3.0, inf]), "x double")
    assert quantiles.exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.9]).values == [
        -inf,
        1.0,
        2.0,
        inf,
    ]


@given(
    st.lists(
        st.floats(-1e100, 1e100) | st.integers(-3, 3).map(float),
        min_size=5,
        max_size=60,
    )
)
def test_exact_quantiles_match_numpy_for_arbitrary_values(spark, values):
    actual = quantiles.exact_quantiles(
        make_df(spark, zip(values), "x double"), "x", PROBABILITIES
    )
    assert actual.values == numpy_quantiles(values)


def test_identical_scores_get_high_tier_and_invalid_scores_get_low_tier(spark):
    scores_df = make_df(
        spark, zip([0.1, 0.1, 0.1, None, nan, inf]), "predicted_clv double"
    )
    assert (
        tiers.with_tiers(scores_df).collect()
        == [(0.1, "High Value")] * 3 + [(None, "Low Value")] * 3
    )

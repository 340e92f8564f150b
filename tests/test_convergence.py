"""Models raise an error instead of returning a fit that has not converged."""

import pytest

from rivalgauge.models import company_types, fitting, peers, strength


@pytest.mark.parametrize(
    "job",
    [
        strength.competitor_strength,
        company_types.company_type_prediction,
        peers.seasonal_peer_groups,
    ],
)
def test_raises_when_not_converged_within_max_iterations(
    spark, sample, monkeypatch, job
):
    monkeypatch.setattr(fitting, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(peers, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not converged|not settled"):
        job(spark, sample)

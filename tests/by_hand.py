"""Naive reference implementations of the estimators, computed from individual observations."""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np


def reference_survival_at(
    time: float, observations: Sequence[tuple[float, bool]]
) -> float:
    """Compute the product-limit estimate from ``(time, event)`` pairs."""
    events = Counter(t for t, event in observations if event and t <= time)
    return math.prod(
        1 - d / sum(u >= t for u, _ in observations) for t, d in events.items()
    )


def reference_incidence_with_error(
    time: float, cause: str, observations: Sequence[tuple[float, str | None]]
) -> tuple[float, float]:
    """Compute a cause's cumulative incidence and its infinitesimal jackknife standard error.

    The error is the L2 norm of the derivatives with respect to each observation's weight, which
    are computed exactly by complex-step differentiation.
    """
    times = np.array([t for t, _ in observations])
    is_event = np.array([c is not None for _, c in observations])
    is_cause = np.array([c == cause for _, c in observations])
    complex_step = 1e-20j

    def sum_weights(mask: np.ndarray) -> np.ndarray:
        return mask.sum() + complex_step * mask

    survival = 1.0
    incidence = np.zeros(len(times), dtype=complex)
    for t in np.unique(times[is_event & (times <= time)]):
        at_risk = sum_weights(times >= t)
        incidence += survival * sum_weights(is_cause & (times == t)) / at_risk
        survival = survival * (1 - sum_weights(is_event & (times == t)) / at_risk)
    return float(incidence[0].real), float(
        np.linalg.norm(incidence.imag / complex_step.imag)
    )


def reference_cox_gradient(
    coefficients: Sequence[float], cohort: Sequence
) -> np.ndarray:
    """Compute the gradient of the penalised Breslow log-likelihood of the study's Cox model."""
    beta = np.array(coefficients)
    end_times = np.array([row.t_months for row in cohort])
    unit_entry_times = np.array(
        [math.inf if row.t_unit is None else row.t_unit for row in cohort]
    )
    fixed_covariates = np.array(
        [[row.qtm_ferme_tacc / 360, row.wait_days / 360] for row in cohort]
    )
    gradient = -beta
    for i, row in enumerate(cohort):
        if row.ap:
            covariates = np.column_stack(
                [unit_entry_times < row.t_months, fixed_covariates]
            )
            risk = np.exp(covariates @ beta) * (end_times >= row.t_months)
            gradient = gradient + covariates[i] - risk @ covariates / risk.sum()
    return gradient


def reference_raked_weights(
    sample: Sequence[tuple], target: Sequence[tuple], sweeps: int
) -> list[float]:
    """Compute one raking weight per ``sample`` row, where a row is a tuple of variable values."""
    weights = [1.0] * len(sample)
    for _ in range(sweeps):
        for variable in range(len(sample[0])):
            target_totals, weighted_totals = (
                Counter(row[variable] for row in target),
                Counter(),
            )
            for row, weight in zip(sample, weights, strict=True):
                weighted_totals[row[variable]] += weight
            weights = [
                weight
                and weight
                * target_totals[row[variable]]
                / weighted_totals[row[variable]]
                for row, weight in zip(sample, weights, strict=True)
            ]
    return weights

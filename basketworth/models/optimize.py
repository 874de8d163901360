"""Bounded damped-Newton search over log-parameters.

The caller supplies ``evaluate(theta) -> (f, grad, hess)`` with derivatives in
the natural parameters; each call is one Spark aggregate over the (cached)
customer rows.  The search works in ``phi = ln(theta)``, keeps ``phi`` inside
box bounds, and uses Levenberg-Marquardt damping, so a typical fit needs 10-30
aggregates instead of the hundreds a derivative-free search would issue.
Only the few parameters and sums travel between the driver and the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class FitResult:
    theta: np.ndarray
    objective: float
    grad_phi: np.ndarray
    hess_phi: np.ndarray
    converged: bool
    iterations: int
    at_lower: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))
    at_upper: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))

    @property
    def at_boundary(self) -> np.ndarray:
        return self.at_lower | self.at_upper


def to_log_space(theta, grad, hess):
    """Gradient and Hessian with respect to ln(theta)."""
    theta = np.asarray(theta, float)
    g_phi = theta * grad
    h_phi = np.outer(theta, theta) * hess + np.diag(theta * grad)
    return g_phi, h_phi


def newton_log_fit(evaluate, phi0, lower=-12.0, upper=12.0, max_iter=100, gtol=1e-8,
                   ftol=1e-13) -> FitResult:
    """Minimise ``f(exp(phi))`` inside ``lower <= phi <= upper``."""
    phi = np.clip(np.asarray(phi0, float), lower, upper)
    k = len(phi)
    f, g, h = evaluate(np.exp(phi))
    g_phi, h_phi = to_log_space(np.exp(phi), g, h)
    mu = 1e-3
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        at_lo = (phi <= lower + 1e-12) & (g_phi > 0)
        at_hi = (phi >= upper - 1e-12) & (g_phi < 0)
        free = ~(at_lo | at_hi)
        pg = np.where(free, g_phi, 0.0)
        if np.max(np.abs(pg)) < gtol:
            converged = True
            break
        accepted = False
        for _ in range(30):
            step = np.zeros(k)
            hf = h_phi[np.ix_(free, free)]
            scale = np.maximum(np.abs(np.diag(hf)), 1e-12)
            try:
                step[free] = -np.linalg.solve(hf + mu * np.diag(scale), g_phi[free])
            except np.linalg.LinAlgError:
                mu *= 10
                continue
            step = np.clip(step, -3.0, 3.0)
            cand = np.clip(phi + step, lower, upper)
            f_new, g_new, h_new = evaluate(np.exp(cand))
            if np.isfinite(f_new) and f_new <= f:
                rel = abs(f - f_new) / max(1.0, abs(f))
                phi, f = cand, f_new
                g_phi, h_phi = to_log_space(np.exp(phi), g_new, h_new)
                mu = max(mu / 10, 1e-12)
                accepted = True
                if rel < ftol and np.max(np.abs(step)) < 1e-7:
                    converged = True
                break
            mu *= 10
        if not accepted or converged:
            if not accepted:
                at_lo = (phi <= lower + 1e-12) & (g_phi > 0)
                at_hi = (phi >= upper - 1e-12) & (g_phi < 0)
                pg = np.where(~(at_lo | at_hi), g_phi, 0.0)
                converged = bool(np.max(np.abs(pg)) < 1e-6)
            break
    theta = np.exp(phi)
    return FitResult(theta=theta, objective=float(f), grad_phi=g_phi, hess_phi=h_phi,
                     converged=bool(converged), iterations=it,
                     at_lower=phi <= lower + 1e-9, at_upper=phi >= upper - 1e-9)

"""Elastic-net solver and Bayesian search over small sufficient statistics.

These functions run inside Python tasks on one symbol's statistics: a few 20 x 20
matrices, never table rows.  The fit minimises

    (1 / 2n) |y - X b - b0|^2 + alpha * rho * |b|_1 + alpha * (1 - rho) / 2 * |b|^2

with an unpenalised intercept.  It depends on the data only through the means,
``G = cov_pop(X)`` and ``c = cov_pop(X, y)``; with ``l1 = alpha * rho`` and
``l2 = alpha * (1 - rho)`` it is ``0.5 b'Gb - c'b + l1 |b|_1 + 0.5 l2 |b|^2``.
Coordinate descent (Friedman, Hastie and Tibshirani, 2010) finds the active set;
an exact solve on that set then gives the optimum to machine precision, accepted
only when it satisfies the optimality conditions.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np

#: Optimality tolerance of the solver for features of unit scale; it grows with
#: the largest feature variance beyond 1e4.
KKT_ATOL = 1e-10
MAX_SWEEPS = 100_000


def _soft(z: float, t: float) -> float:
    if z > t:
        return z - t
    if z < -t:
        return z + t
    return 0.0


def _kkt_ok(G, c, l1, l2, b, tol) -> bool:
    g = G @ b - c + l2 * b
    active = b != 0
    if np.any(np.abs(g[active] + l1 * np.sign(b[active])) > tol):
        return False
    return not np.any(np.abs(g[~active]) > l1 + tol)


def _active_solve(G, c, l1, l2, b):
    """Exact optimum for the active set and signs of ``b``, or None if inconsistent."""
    active = np.flatnonzero(b)
    if active.size == 0:
        return np.zeros_like(b)
    s = np.sign(b[active])
    A = G[np.ix_(active, active)] + l2 * np.eye(active.size)
    try:
        sol = np.linalg.solve(A, c[active] - l1 * s)
    except np.linalg.LinAlgError:
        return None
    if np.any(np.sign(sol) != s):
        return None
    out = np.zeros_like(b)
    out[active] = sol
    return out


def lasso_path_solve(H, c, lam_target: float):
    """Exact minimiser of ``0.5 b'Hb - c'b + lam |b|_1`` by the homotopy in ``lam``.

    Starting from ``lam = max |c|`` (where b = 0), the solution is piecewise linear
    in ``lam``: on each piece the active set and signs are fixed and
    ``b_A = H_AA^-1 (c_A - lam s_A)``.  The next breakpoint is where an inactive
    correlation reaches ``lam`` (a join) or an active coefficient reaches zero (a
    leave).  Returns None when a step meets a singular active block.
    """
    p = c.size
    b = np.zeros(p)
    lam = float(np.max(np.abs(c))) if p else 0.0
    if lam <= lam_target:
        return b
    active: list[int] = [int(np.argmax(np.abs(c)))]
    signs: dict[int, float] = {active[0]: float(np.sign(c[active[0]]))}
    eps = 1e-12 * max(1.0, lam)
    for _ in range(50 * p + 10):
        A = np.array(active)
        s = np.array([signs[j] for j in active])
        HA = H[np.ix_(A, A)]
        try:
            bA = np.linalg.solve(HA, c[A] - lam * s)
            w = np.linalg.solve(HA, s)
        except np.linalg.LinAlgError:
            return None
        b = np.zeros(p)
        b[A] = bA
        r = c - H @ b
        a = H[:, A] @ w
        nxt, event, who = lam_target, None, None
        inactive = np.setdiff1d(np.arange(p), A)
        for j in inactive:
            for sign in (1.0, -1.0):
                den = sign - a[j]
                if abs(den) < 1e-15:
                    continue
                cand = (r[j] - lam * a[j]) / den
                if nxt < cand < lam - eps:
                    nxt, event, who = cand, ("join", sign), int(j)
        for idx, k in enumerate(A):
            if w[idx] != 0.0:
                cand = lam + bA[idx] / w[idx]
                if nxt < cand < lam - eps:
                    nxt, event, who = cand, ("leave", 0.0), int(k)
        lam = nxt
        if event is None:
            bA = np.linalg.solve(HA, c[A] - lam * s)
            b = np.zeros(p)
            b[A] = bA
            return b
        if event[0] == "join":
            active.append(who)
            signs[who] = event[1]
        else:
            active.remove(who)
            signs.pop(who)
            if not active:
                j = int(np.argmax(np.abs(c)))
                return np.zeros(p) if abs(c[j]) <= lam_target else None
    return None


def active_set_refine(H, c, lam: float, b, tol: float, max_iter: int = 2000):
    """Finish ``min 0.5 b'Hb - c'b + lam |b|_1`` from a start whose signs are feasible.

    On the current active set and signs, solve exactly; if a coefficient would
    change sign, step only up to the first sign change and drop that coordinate;
    otherwise add the inactive coordinate that violates optimality most.  Each
    step lowers the objective, so the loop ends at the optimum.
    """
    p = c.size
    b = np.array(b, dtype=float)
    signs = np.sign(b)
    for _ in range(max_iter):
        A = np.flatnonzero(signs)
        target = np.zeros(p)
        if A.size:
            try:
                target[A] = np.linalg.solve(H[np.ix_(A, A)], c[A] - lam * signs[A])
            except np.linalg.LinAlgError:
                return None
        flipped = [k for k in A if target[k] * signs[k] <= 0.0]
        if flipped:
            t, drop = 1.0, None
            for k in flipped:
                denom = b[k] - target[k]
                tk = b[k] / denom if denom != 0.0 else 0.0
                if tk < t:
                    t, drop = tk, k
            b = b + t * (target - b)
            if drop is None:
                drop = flipped[0]
            b[drop] = 0.0
            signs[drop] = 0.0
            b[signs == 0.0] = 0.0
            continue
        b = target
        r = c - H @ b
        viol = np.where(signs == 0.0, np.abs(r) - lam, -np.inf)
        j = int(np.argmax(viol))
        if viol[j] <= tol:
            return b
        signs[j] = np.sign(r[j])
    return None


def _coordinate_descent(G, c, l1, l2, b, tol, max_sweeps):
    p = c.size
    denom = np.diag(G) + l2
    Gb = G @ b
    for sweep in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if denom[j] <= 0.0:
                if b[j] != 0.0:
                    Gb -= G[:, j] * b[j]
                    b[j] = 0.0
                continue
            z = c[j] - Gb[j] + G[j, j] * b[j]
            new = _soft(z, l1) / denom[j]
            delta = new - b[j]
            if delta != 0.0:
                Gb += G[:, j] * delta
                b[j] = new
                biggest = max(biggest, abs(delta) * math.sqrt(denom[j]))
        exact = _active_solve(G, c, l1, l2, b)
        if exact is not None and _kkt_ok(G, c, l1, l2, exact, tol):
            return exact
        if biggest <= 1e-15:
            break
    return b


def enet_solve(G, c, alpha: float, l1_ratio: float, b0=None, max_sweeps: int = MAX_SWEEPS):
    """Coefficients minimising the elastic-net objective in covariance form.

    ``b0`` is accepted for warm starts of the fallback; the homotopy needs none.
    """
    G = np.asarray(G, dtype=float)
    c = np.asarray(c, dtype=float)
    p = c.size
    if p == 0:
        return np.zeros(0)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    scale = max(1.0, float(np.max(np.abs(np.diag(G)))))
    tol = KKT_ATOL * max(1.0, scale / 1e4)
    H = G + l2 * np.eye(p)
    if l1 == 0.0:
        try:
            sol = np.linalg.solve(H, c)
            if np.all(np.isfinite(sol)):
                return sol
        except np.linalg.LinAlgError:
            pass
    b = lasso_path_solve(H, c, l1)
    if b is not None and _kkt_ok(G, c, l1, l2, b, tol):
        return b
    refined = active_set_refine(H, c, l1, np.zeros(p) if b is None else b, tol)
    if refined is not None and _kkt_ok(G, c, l1, l2, refined, tol):
        return refined
    start = np.zeros(p) if b is None else b
    if b0 is not None and b is None:
        start = np.array(b0, dtype=float)
    return _coordinate_descent(G, c, l1, l2, start.copy(), tol, max_sweeps)


# ---------------------------------------------------------------------------
# Sufficient statistics
# ---------------------------------------------------------------------------


def unpack_stats(row, p: int):
    """(n, mean_x, mean_y, G, c, raw second moments) from one statistics row.

    Sums are of values shifted by ``x0``/``y0``; means are returned unshifted.
    """
    n = float(row["n"])
    sx = np.asarray(row["sx"], dtype=float)
    sy = float(row["sy"])
    sxy = np.asarray(row["sxy"], dtype=float)
    syy = float(row["syy"])
    tri = np.asarray(row["sxx"], dtype=float)
    S = np.zeros((p, p))
    iu = np.triu_indices(p)
    S[iu] = tri
    S = S + np.triu(S, 1).T
    return {"n": n, "sx": sx, "sy": sy, "sxy": sxy, "syy": syy, "S": S}


def covariance_form(st):
    """G, c and the shifted means of a statistics block."""
    n = st["n"]
    mx = st["sx"] / n
    my = st["sy"] / n
    G = st["S"] / n - np.outer(mx, mx)
    c = st["sxy"] / n - mx * my
    return G, c, mx, my


def shifted_intercept(b, mx, my) -> float:
    return float(my - mx @ b)


def test_mse(st, b, intercept_shifted: float) -> float:
    """Mean squared error of ``y' - x'b - i`` over a block, from its sums."""
    m = st["n"]
    i = intercept_shifted
    val = (
        st["syy"]
        - 2.0 * b @ st["sxy"]
        - 2.0 * i * st["sy"]
        + b @ st["S"] @ b
        + 2.0 * i * (b @ st["sx"])
        + m * i * i
    )
    return float(max(val, 0.0) / m)


def cv_mse(folds, alpha: float, l1_ratio: float, warm=None):
    """Per-fold test MSE and their mean for one candidate.

    ``folds`` is a list of (train_stats, test_stats); ``warm`` holds per-fold
    starting coefficients, updated in place.
    """
    scores = []
    for k, (train, test) in enumerate(folds):
        G, c, mx, my = covariance_form(train)
        start = None if warm is None else warm.get(k)
        b = enet_solve(G, c, alpha, l1_ratio, start)
        if warm is not None:
            warm[k] = b
        scores.append(test_mse(test, b, shifted_intercept(b, mx, my)))
    return scores, float(np.mean(scores))


# ---------------------------------------------------------------------------
# Gaussian-process expected-improvement search
# ---------------------------------------------------------------------------


def stable_seed(*parts) -> int:
    """A seed from text parts, the same in every process (unlike ``hash``)."""
    h = hashlib.sha256("\x1f".join(str(p) for p in parts).encode("utf-8")).digest()
    return int.from_bytes(h[:8], "little") & ((1 << 63) - 1)


def _matern52(A, B, length):
    d = np.sqrt(np.maximum(((A[:, None, :] - B[None, :, :]) ** 2 / length**2).sum(-1), 0.0))
    s5 = math.sqrt(5.0) * d
    return (1.0 + s5 + 5.0 / 3.0 * d * d) * np.exp(-s5)


def _norm_pdf(z):
    return np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)


def _norm_cdf(z):
    return 0.5 * (1.0 + np.vectorize(math.erf)(z / math.sqrt(2.0)))


def _gp_fit(X, y, noise=1e-6):
    """Standardised-target GP with a Matern 5/2 kernel; length chosen by marginal likelihood."""
    mu, sd = float(np.mean(y)), float(np.std(y)) or 1.0
    t = (y - mu) / sd
    best = None
    for length in (0.05, 0.1, 0.2, 0.35, 0.6, 1.0):
        K = _matern52(X, X, length) + noise * np.eye(len(X))
        try:
            L = np.linalg.cholesky(K)
        except np.linalg.LinAlgError:
            continue
        a = np.linalg.solve(L.T, np.linalg.solve(L, t))
        ll = -0.5 * t @ a - np.log(np.diag(L)).sum()
        if best is None or ll > best[0]:
            best = (ll, length, L, a)
    _, length, L, a = best
    # The inverse factor (at most trials x trials) turns every prediction into a product.
    L_inv = np.linalg.solve(L, np.eye(len(X)))
    return {"X": X, "L_inv": L_inv, "a": a, "length": length, "mu": mu, "sd": sd}


def _gp_predict(gp, Z):
    Ks = _matern52(Z, gp["X"], gp["length"])
    mean = Ks @ gp["a"]
    v = gp["L_inv"] @ Ks.T
    var = np.maximum(1.0 - (v * v).sum(0), 1e-12)
    return mean, np.sqrt(var)


def expected_improvement(gp, Z, best_t, xi=0.01):
    mean, sdev = _gp_predict(gp, Z)
    imp = best_t - mean - xi
    z = imp / sdev
    return imp * _norm_cdf(z) + sdev * _norm_pdf(z)


def propose_next(unit_points, losses, rng, n_random=2000):
    """Next point in the unit square by expected improvement over the trials so far."""
    X = np.asarray(unit_points, dtype=float)
    y = np.asarray(losses, dtype=float)
    gp = _gp_fit(X, y)
    best_t = (float(np.min(y)) - gp["mu"]) / gp["sd"]
    cand = rng.random((n_random, X.shape[1]))
    # Local candidates around the best trials refine the optimum.
    order = np.argsort(y)[:5]
    local = X[order][:, None, :] + rng.normal(0.0, 0.05, (len(order), 100, X.shape[1]))
    cand = np.vstack([cand, np.clip(local.reshape(-1, X.shape[1]), 0.0, 1.0)])
    ei = expected_improvement(gp, cand, best_t)
    return cand[int(np.argmax(ei))]


def _ship_by_value() -> None:
    """Send the solver to Python workers by value, so they need only NumPy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

"""NumPy model kernels that run inside Spark tasks, one group of rows at a time.

Spark partitions and shuffles the rows (``applyInPandas`` / ``cogroup``); these functions only
see one group's small matrix. Each model has a ``fit`` that returns plain arrays and a
``score`` that applies them. The detectors can also be fitted through functions that read the rows
elsewhere, for a group too large for one task.

Isolation forest: Liu, Ting and Zhou (2008). One-class SVM: Schoelkopf et al. (2001), solved by
SMO with maximal-violating-pair selection as in Chang and Lin (2011). Boosting: second-order
logistic boosting with histogram splits, as in Chen and Guestrin (2016).
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)

EULER_GAMMA = 0.5772156649015329


# --- Standardisation and PCA by explained variance ------------------------------------------


def standardise_fit(X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column means and population deviations; a constant column gets deviation 1 (maps to 0)."""
    mean = X.mean(axis=0)
    sd = X.std(axis=0)
    sd = np.where(sd > 0, sd, 1.0)
    return mean, sd


def pca_fit(Z: np.ndarray, variance: float = 0.97) -> tuple[np.ndarray, np.ndarray, int]:
    """Principal axes of standardised rows, explained-variance ratios, and the fewest
    components whose cumulative ratio exceeds ``variance`` (all when never; 1 when the
    total variance is 0)."""
    n, d = Z.shape
    if n < 2:
        return np.eye(d), np.zeros(d), 1
    return pca_of_covariance(np.atleast_2d(np.cov(Z, rowvar=False, bias=False)), variance)


def pca_of_covariance(cov: np.ndarray, variance: float = 0.97) -> tuple[np.ndarray, np.ndarray, int]:
    """``pca_fit`` given the covariances of the columns."""
    d = len(cov)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    # Fix each axis's sign: its largest-magnitude entry is positive.
    signs = np.sign(vecs[np.argmax(np.abs(vecs), axis=0), np.arange(d)])
    vecs = vecs * np.where(signs == 0, 1.0, signs)
    total = vals.sum()
    if total <= 0:
        return vecs, np.zeros(d), 1
    ratios = vals / total
    cum = np.cumsum(ratios)
    k = int(np.searchsorted(cum, variance, side="right") + 1)
    return vecs, ratios, min(k, d)


# --- Isolation forest -------------------------------------------------------------------------


def _c(n: np.ndarray | float) -> np.ndarray:
    """Average path length of an unsuccessful search in a binary tree of ``n`` points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def iforest_fit(X: np.ndarray, n_trees: int = 100, max_samples: int = 256, bootstrap: bool = True,
                seed: int = 42) -> dict:
    """An isolation forest on the rows of ``X``."""
    return iforest_fit_drawn(X.__getitem__, len(X), n_trees, max_samples, bootstrap, seed)


def iforest_fit_drawn(take: Callable[[np.ndarray], np.ndarray], n: int, n_trees: int = 100, max_samples: int = 256,
                      bootstrap: bool = True, seed: int = 42) -> dict:
    """Grow ``n_trees`` isolation trees, all trees one level at a time.

    ``take`` returns the rows of given numbers below ``n``; only the trees' samples are asked for.

    Trees are stored as flat node arrays (feature, threshold, sample count); the node of tree
    ``t`` at place ``p`` has id ``t * width + p``, and its children are at places ``2 * p + 1`` and
    ``2 * p + 2``. Each level works only on the nodes that hold sample points.
    """
    rng = np.random.default_rng(seed)
    psi = min(max_samples, n)
    depth_limit = max(1, math.ceil(math.log2(max(psi, 2))))
    width = 2 ** (depth_limit + 1) - 1
    if bootstrap:
        samples = rng.integers(0, n, size=(n_trees, psi))
    else:
        samples = np.stack([rng.permutation(n)[:psi] for _ in range(n_trees)])
    feat = np.full(n_trees * width, -1, dtype=np.int64)
    thr = np.zeros(n_trees * width)
    size = np.zeros(n_trees * width)
    # Numbers of 16 bits are sorted in one pass.
    node_type = np.uint16 if n_trees * width < 1 << 16 else np.int64
    first = np.repeat(np.arange(n_trees) * width, psi)
    node, columns = first, np.ascontiguousarray(take(samples.reshape(-1)).T)
    moving = np.arange(len(first))
    for level in range(depth_limit + 1):
        order = np.argsort(node.astype(node_type), kind="stable")
        key = node[order]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        nodes, cnt = key[starts], np.diff(np.r_[starts, len(key)])
        size[nodes] = cnt
        # A point that is alone in its node goes no further.
        shared = cnt > 1
        if level == depth_limit or not shared.any():
            break
        order, cnt = order[np.repeat(shared, cnt)], cnt[shared]
        first, node, columns = first[order], node[order], columns.take(moving[order], axis=1)
        starts = np.cumsum(cnt) - cnt
        lo = np.minimum.reduceat(columns, starts, axis=1).T
        span = np.maximum.reduceat(columns, starts, axis=1).T - lo
        # A random feature among those that vary within the node, and a uniform threshold.
        draws, cuts = rng.random((len(nodes), len(columns)))[shared], rng.random(len(nodes))[shared]
        pick = np.where(span > 0, draws, -1.0).argmax(axis=1)
        nodes, rows = nodes[shared], np.arange(len(cnt))
        cut = lo[rows, pick] + cuts * span[rows, pick]
        can = span[rows, pick] > 0
        feat[nodes[can]] = pick[can]
        thr[nodes[can]] = cut[can]
        moving, own = np.flatnonzero(np.repeat(can, cnt)), np.repeat(rows[can], cnt[can])
        if not len(moving):
            break
        right = columns[pick[own], moving] >= cut[own]
        first = first[moving]
        node = 2 * node[moving] - first + 1 + right
    return {"feat": feat, "thr": thr, "size": size, "width": width, "depth": depth_limit,
            "n_trees": n_trees, "psi": psi}


def iforest_path_lengths(model: dict, X: np.ndarray) -> np.ndarray:
    """Mean path length of each row over the trees (depth of its leaf plus c(leaf size))."""
    T, width, n = model["n_trees"], model["width"], len(X)
    leaf = model["feat"] < 0
    place = np.tile(np.arange(width), T)
    # From a node to its left child; a leaf leads to itself.
    step = np.where(leaf, 0, place + 1)
    feat, thr = np.where(leaf, 0, model["feat"]), np.where(leaf, np.inf, model["thr"])
    length = np.repeat(np.arange(model["depth"] + 1), 2 ** np.arange(model["depth"] + 1))[place] + _c(model["size"])
    out = np.empty(n)
    for at in range(0, n, 1000):
        columns = np.ascontiguousarray(X[at : at + 1000].T)
        rows = columns.shape[1]
        values, feature_at, row = columns.reshape(-1), feat * rows, np.arange(rows)
        node = np.repeat(np.arange(T) * width, rows).reshape(T, rows)
        for _ in range(model["depth"]):
            right = values.take(feature_at.take(node) + row) >= thr.take(node)
            node += step.take(node)
            node += right
        out[at : at + 1000] = length.take(node).mean(axis=0)
    return out


def iforest_raw_scores(model: dict, X: np.ndarray) -> np.ndarray:
    """``-2^(-E[h(x)] / c(psi))``: lower means more anomalous."""
    return -np.power(2.0, -iforest_path_lengths(model, X) / max(float(_c(model["psi"])), 1e-12))


# --- One-class SVM ----------------------------------------------------------------------------


def rbf_kernel(A: np.ndarray, B: np.ndarray, gamma: float) -> np.ndarray:
    sq = (A * A).sum(1)[:, None] + (B * B).sum(1)[None, :] - 2.0 * A @ B.T
    return np.exp(-gamma * np.maximum(sq, 0.0))


def rbf_products(X: np.ndarray, points: np.ndarray, w: np.ndarray, gamma: float) -> np.ndarray:
    """``K(X, points) @ w``, in blocks small enough for a processor's cache."""
    out = np.zeros(len(X))
    for first in range(0, len(points), 2000):
        p = points[first : first + 2000]
        right = np.vstack([2.0 * gamma * p.T, np.ones(len(p)), -gamma * (p * p).sum(1)])
        for at in range(0, len(X), 128):
            x = X[at : at + 128]
            K = np.column_stack([x, -gamma * (x * x).sum(1), np.ones(len(x))]) @ right
            out[at : at + 128] += np.exp(np.minimum(K, 0.0, out=K), out=K) @ w[first : first + 2000]
    return out


def ocsvm_fit(X: np.ndarray, nu: float = 0.25, gamma: float = 0.5, tol: float = 1e-3,
              max_iter: int = 200_000) -> dict:
    """Minimise ``a'Ka / 2`` subject to ``0 <= a <= 1`` and ``sum(a) = nu * n``.

    SMO on the maximal violating pair; the offset ``rho`` is the mean gradient over free
    multipliers (or the midpoint of the bounds when none is free).
    """
    n = X.shape[0]
    K = rbf_kernel(X, X, gamma)
    a = _first_multipliers(np.arange(n), nu)
    G = K @ a
    _solve_pairs(K, a, G, tol, max_iter)
    sv = a > 1e-12
    return {"sv": X[sv], "alpha": a[sv], "rho": _ocsvm_offset(a, G), "gamma": gamma}


def ocsvm_fit_in_passes(take: Callable[[np.ndarray], np.ndarray], products: Callable[[np.ndarray, np.ndarray], np.ndarray],
                        order: np.ndarray, nu: float = 0.25, gamma: float = 0.5, tol: float = 1e-3,
                        block: int = 2000) -> dict:
    """``ocsvm_fit`` for rows that are too many for one kernel matrix: same problem, same tolerance.

    ``take`` returns the rows of given numbers, and ``products(points, w)`` is ``K(x, points) @ w``
    for every row ``x``. Each round solves for the ``block`` rows that violate the optimum most, then
    passes over all rows to update their gradients. ``order`` numbers the rows, likely outliers first.
    """
    a = _first_multipliers(order, nu)
    G = np.zeros(len(a))
    start = np.flatnonzero(a)
    for at in range(0, len(start), 25 * block):
        rows = start[at : at + 25 * block]
        G += products(take(rows), a[rows])
    while True:
        up, low = np.flatnonzero(a < 1.0 - 1e-12), np.flatnonzero(a > 1e-12)
        gap = G[low].max() - G[up].min() if len(up) and len(low) else 0.0
        if gap < tol:
            break
        rows = np.union1d(up[np.argsort(G[up], kind="stable")[: block // 2]],
                          low[np.argsort(-G[low], kind="stable")[: block // 2]])
        points, solved = take(rows), a[rows]
        _solve_pairs(rbf_kernel(points, points, gamma), solved, G[rows], max(tol / 2, gap / 20))
        moved = solved != a[rows]
        G += products(points[moved], (solved - a[rows])[moved])
        a[rows] = solved
    sv = np.flatnonzero(a > 1e-12)
    return {"sv": take(sv), "alpha": a[sv], "rho": _ocsvm_offset(a, G), "gamma": gamma}


def _first_multipliers(order: np.ndarray, nu: float) -> np.ndarray:
    """Multipliers that sum to ``nu * n``, all on the first rows of ``order``."""
    n = len(order)
    a = np.zeros(n)
    whole = int(nu * n)
    a[order[:whole]] = 1.0
    if whole < n:
        a[order[whole]] = nu * n - whole
    return a


def _solve_pairs(K: np.ndarray, a: np.ndarray, G: np.ndarray, tol: float, max_iter: int | None = None) -> None:
    """Move weight between maximal violating pairs, in place, until none violates by ``tol``."""
    diag = np.diag(K)
    columns = np.ascontiguousarray(K.T)
    # Multipliers that cannot grow, or cannot shrink, are out of the choice.
    full, empty = np.where(a < 1.0 - 1e-12, 0.0, np.inf), np.where(a > 1e-12, 0.0, np.inf)
    for _ in itertools.count() if max_iter is None else range(max_iter):
        up, low = G + full, G - empty
        i, j = up.argmin(), low.argmax()
        gap = low[j] - up[i]
        if gap < tol:
            break
        quad = max(diag[i] + diag[j] - 2.0 * K[i, j], 1e-12)
        t = min(gap / quad, 1.0 - a[i], a[j])
        a[i] += t
        a[j] -= t
        for k in (i, j):
            full[k], empty[k] = 0.0 if a[k] < 1.0 - 1e-12 else np.inf, 0.0 if a[k] > 1e-12 else np.inf
        G += t * (columns[i] - columns[j])
    else:
        log.warning("one-class SVM of %d rows ended at its limit of %d steps, not converged", len(a), max_iter)


def _ocsvm_offset(a: np.ndarray, G: np.ndarray) -> float:
    free = (a > 1e-12) & (a < 1.0 - 1e-12)
    if free.any():
        return float(G[free].mean())
    ub = G[a <= 1e-12].min() if (a <= 1e-12).any() else np.inf
    lb = G[a >= 1.0 - 1e-12].max() if (a >= 1.0 - 1e-12).any() else -np.inf
    return float((ub + lb) / 2.0) if np.isfinite(ub) and np.isfinite(lb) else float(G.mean())


def ocsvm_decision(model: dict, X: np.ndarray) -> np.ndarray:
    """``sum(alpha_i K(sv_i, x)) - rho``; negative outside the learned support."""
    if model["sv"].shape[0] == 0:
        return np.full(X.shape[0], -model["rho"])
    return rbf_products(X, model["sv"], model["alpha"], model["gamma"]) - model["rho"]


# --- Histogram gradient boosting (logistic loss) -------------------------------------------


def log_loss(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """Weighted mean logistic loss."""
    return float(np.average(np.logaddexp(0.0, np.where(y == 1, -margin, margin)), weights=weight))


def auc_loss(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """One minus the weighted ROC area, ties counting one half; 1 if a class is missing."""
    _, score = np.unique(margin, return_inverse=True)
    pos, neg = np.bincount(score, weight * (y == 1)), np.bincount(score, weight * (y == 0))
    pairs = pos.sum() * neg.sum()
    return 1.0 - float((pos * (np.cumsum(neg) - neg / 2)).sum() / pairs) if pairs else 1.0


def pr_loss(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """One minus the weighted area under the precision-recall curve; 1 without a row of class 1."""
    _, score = np.unique(-margin, return_inverse=True)
    pos, rows = np.bincount(score, weight * (y == 1)), np.bincount(score, weight)
    return 1.0 - float((pos * np.cumsum(pos) / np.cumsum(rows)).sum() / pos.sum()) if pos.sum() else 1.0


def _binned(edges: list[np.ndarray], X: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, X[:, j], side="left") for j, e in enumerate(edges)], axis=1).astype(np.int32) \
        if edges else np.zeros((len(X), 0), dtype=np.int32)


def boost_fit(X: np.ndarray, y: np.ndarray, rounds: int = 100, depth: int = 6, eta: float = 0.3,
              lam: float = 1.0, min_child_weight: float = 1.0, bins: int = 256, weight: np.ndarray | None = None,
              subsample: float = 1.0, min_gain: float = 0.0, valid: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
              loss: Callable[[np.ndarray, np.ndarray, np.ndarray], float] = log_loss, patience: int = 50, seed: int = 7) -> dict:
    """Second-order boosted trees on weighted rows, grown level by level on quantile bins.

    Split gain is ``GL^2/(HL+lam) + GR^2/(HR+lam) - G^2/(H+lam)``; leaves get ``-eta * G / (H + lam)``.
    With ``valid`` (features, labels, weights) the ``loss`` of its rows is taken after every tree;
    growth stops ``patience`` trees after the least, and the trees up to the earliest least are kept.
    """
    n, d = X.shape
    edges = [np.unique(np.quantile(X[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0)
             for j in range(d)]
    B = _binned(edges, X)
    nb = max((len(e) for e in edges), default=0) + 1
    weight = np.ones(n) if weight is None else weight
    rng = np.random.default_rng(seed)
    margin, trees, losses, gains = np.zeros(n), [], [], np.zeros(d)
    if valid:
        held, held_margin = _binned(edges, valid[0]), np.zeros(len(valid[0]))
    for _ in range(rounds):
        p = 1.0 / (1.0 + np.exp(-margin))
        g, h = weight * (p - y), weight * np.maximum(p * (1.0 - p), 1e-16)
        rows = slice(None) if subsample >= 1 else rng.random(n) < subsample
        tree = _grow_tree(B[rows], g[rows], h[rows], nb, depth, lam, min_child_weight, min_gain)
        tree["value"] *= eta
        margin += tree["value"][_leaf(tree, B)]
        trees.append(tree)
        if valid:
            held_margin += tree["value"][_leaf(tree, held)]
            losses.append(loss(held_margin, valid[1], valid[2]))
            if len(losses) - 1 - int(np.argmin(losses)) >= patience:
                break
    if valid and losses:
        trees = trees[: int(np.argmin(losses)) + 1]
    for tree in trees:
        np.add.at(gains, tree["feature"][tree["feature"] >= 0], tree["gain"][tree["feature"] >= 0])
    return {"edges": edges, "trees": trees, "gains": gains, "losses": losses, "train_margin": margin}


def _grow_tree(B: np.ndarray, g: np.ndarray, h: np.ndarray, nb: int, depth: int, lam: float,
               min_child_weight: float, min_gain: float) -> dict:
    """One tree as arrays over its nodes; the right child follows the left one, and a leaf has feature -1."""
    d = B.shape[1]
    feature, cut, left, gain, value = [-1], [0], [0], [0.0], [0.0]
    nodes, at, rows = np.zeros(1, dtype=int), np.zeros(len(g), dtype=int), np.arange(len(g))
    columns = np.ascontiguousarray(B.T)
    for level in range(depth + 1):
        m = len(nodes)
        G, H = np.bincount(at, g[rows], m), np.bincount(at, h[rows], m)
        for node, v in zip(nodes, -G / (H + lam)):
            value[node] = v
        if level == depth or not len(rows) or not d:
            break
        here, offset, gr, hr = columns[:, rows], at * nb, g[rows], h[rows]
        GL = np.stack([np.bincount(offset + c, gr, m * nb) for c in here], axis=1).reshape(m, nb, d).cumsum(axis=1)
        HL = np.stack([np.bincount(offset + c, hr, m * nb) for c in here], axis=1).reshape(m, nb, d).cumsum(axis=1)
        GR, HR = G[:, None, None] - GL, H[:, None, None] - HL
        gained = GL**2 / (HL + lam) + GR**2 / (HR + lam) - (G**2 / (H + lam))[:, None, None]
        gained = np.where((HL >= min_child_weight) & (HR >= min_child_weight), gained, 0.0).reshape(m, nb * d)
        top = gained.argmax(axis=1)
        best = gained[np.arange(m), top]
        best_f, best_b = np.where(best > min_gain + 1e-12, top % d, -1), top // d
        split = np.flatnonzero(best_f >= 0)
        if not len(split):
            break
        for i in split:
            node = nodes[i]
            feature[node], cut[node], gain[node], left[node] = best_f[i], best_b[i], best[i], len(feature)
            for column, new in ((feature, -1), (cut, 0), (left, 0), (gain, 0.0), (value, 0.0)):
                column += [new, new]
        place = np.full(m, -1)
        place[split] = np.arange(len(split))
        moving = place[at] >= 0
        rows, at = rows[moving], at[moving]
        at = 2 * place[at] + (B[rows, best_f[at]] > best_b[at])
        nodes = np.array([left[nodes[i]] + side for i in split for side in (0, 1)])
    return {"feature": np.array(feature), "cut": np.array(cut), "left": np.array(left), "gain": np.array(gain), "value": np.array(value)}


def _leaf(tree: dict, B: np.ndarray) -> np.ndarray:
    """The leaf of every binned row."""
    node, rows = np.zeros(len(B), dtype=int), np.arange(len(B))
    while True:
        f = tree["feature"][node]
        inner = f >= 0
        if not inner.any():
            return node
        node = np.where(inner, tree["left"][node] + (B[rows, f] > tree["cut"][node]), node)


def boost_margin(model: dict, X: np.ndarray) -> np.ndarray:
    B = _binned(model["edges"], X)
    margin = np.zeros(len(X))
    for tree in model["trees"]:
        margin += tree["value"][_leaf(tree, B)]
    return margin


# --- Support vector classifier (RBF kernel) -----------------------------------------------


def svc_fit(X: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, C: float = 1.0, n_features: int = 300,
            tol: float = 1e-4, max_passes: int = 200, seed: int = 3) -> dict:
    """Support vector classifier on standardised rows, kernel width ``1 / features``.

    Random Fourier features stand in for the kernel (Rahimi and Recht, 2007). With so few features an
    interior-point method solves the dual problem in some tens of passes over the rows (Fine and
    Scheinberg, 2001), until the objective is within a share of ``tol`` of the optimum.
    """
    mean, sd = standardise_fit(X)
    used = X.std(axis=0) > 0
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, np.sqrt(2.0 / max(used.sum(), 1)), (X.shape[1], n_features)) * used[:, None]
    b = rng.uniform(0.0, 2.0 * np.pi, n_features)
    model = {"mean": mean, "sd": sd, "W": W, "b": b}
    V = _fourier(model, X) * np.where(y == 1, 1.0, -1.0)[:, None]
    bound = C * (np.ones(len(y)) if weight is None else weight)
    # Multipliers a and their distance from the bound are positive, and so are the prices low and high of the two limits.
    a, low, high = bound / 2.0, np.ones(len(y)), np.ones(len(y))
    for _ in range(max_passes):
        coef = V.T @ a
        margin, room = V @ coef, bound - a
        primal = coef @ coef / 2.0 + bound @ np.maximum(1.0 - margin, 0.0)
        gap = primal - (a.sum() - coef @ coef / 2.0)
        if gap <= tol * primal:
            break
        scale = low / a + high / room
        inner = np.eye(V.shape[1])
        for at in range(0, len(V), 5000):
            inner += V[at : at + 5000].T @ (V[at : at + 5000] / scale[at : at + 5000, None])
        inner = np.linalg.inv(inner)

        def step(to_low: np.ndarray, to_high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
            """The Newton step towards these products of prices and distances, and how much of it stays within the limits."""
            x = (1.0 - margin + to_low / a - to_high / room) / scale
            da = x - V @ (inner @ (V.T @ x)) / scale
            dlow, dhigh = (to_low - low * da) / a - low, (to_high + high * da) / room - high
            falls = [np.max(-d / v, initial=1e-12) for d, v in ((da, a), (-da, room), (dlow, low), (dhigh, high))]
            return da, dlow, dhigh, min(1.0, 0.99 / max(falls))

        da, dlow, dhigh, part = step(np.zeros(len(a)), np.zeros(len(a)))
        now = low @ a + high @ room
        then = (low + part * dlow) @ (a + part * da) + (high + part * dhigh) @ (room - part * da)
        target = (then / now) ** 3 * now / (2 * len(a))
        da, dlow, dhigh, part = step(target - da * dlow, target + da * dhigh)
        a, low, high = a + part * da, low + part * dlow, high + part * dhigh
    else:
        log.warning("support vector classifier ended at its limit of %d passes, %g from the optimum", max_passes, gap)
    return {**model, "coef": V.T @ a}


def _fourier(model: dict, X: np.ndarray) -> np.ndarray:
    """Fourier features, and a large constant in place of an unpenalised offset."""
    phases = ((X - model["mean"]) / model["sd"]) @ model["W"] + model["b"]
    return np.hstack([np.sqrt(2.0 / len(model["b"])) * np.cos(phases), np.full((len(X), 1), 3.0)])


def svc_decision(model: dict, X: np.ndarray) -> np.ndarray:
    return _fourier(model, X) @ model["coef"]

"""Column-valued building blocks: keys, bins, flags and scoring rules.

Everything here is a native Spark expression, so it stays inside whole-stage codegen.
Divisions use ``try_divide`` so a zero denominator gives null under ANSI mode instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*cols: str | Column, sep: str = "_") -> Column:
    """Join ids with ``sep``; null when any part is null (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col(c))
    return F.concat(*parts)


def volume_decimal(d: str | Column, h: str | Column, w: str | Column) -> Column:
    """Cubic feet from three inch measures, as ``decimal(10,3)`` rounded half up."""
    cubic = col(d) * col(h) * col(w) / F.lit(1728.0)
    return cubic.try_cast("decimal(10,3)")


def cut_edges(c: str | Column, edges: Sequence[float]) -> Column:
    """Right-closed bins numbered from 0 with the lowest edge included; null outside or null input."""
    x = col(c)
    expr = F.when(x.isNull() | (x < F.lit(edges[0])) | (x > F.lit(edges[-1])), F.lit(None))
    for i, upper in enumerate(edges[1:]):
        expr = expr.when(x <= F.lit(upper), F.lit(i))
    return expr.cast("int")


def threshold_flag(c: str | Column, op: str, t: float, absolute: bool = False) -> Column:
    """0/1 flag of ``c <op> t`` (``abs(c)`` with ``absolute``); a null input gives 0."""
    x = F.abs(col(c)) if absolute else col(c)
    cond = {
        ">": x > t,
        ">=": x >= t,
        "<": x < t,
        "<=": x <= t,
        "==": x == t,
    }[op]
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Null-preserving clip (``least``/``greatest`` would turn a null into a bound)."""
    x = col(c)
    return F.when(x > hi, F.lit(hi)).when(x < lo, F.lit(lo)).otherwise(x)


def sigmoid_scale(c: str | Column, sd: str | Column, bound: float = 3.2) -> Column:
    """``1 / (1 + exp(clip(c / sd, -bound, bound)))``: low raw scores map near 1."""
    z = clip(F.try_divide(col(c), col(sd)), -bound, bound)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(z))


def log_rate(c: str | Column) -> Column:
    """Natural logarithm of a positive rate; null for 0, below 0 and null."""
    return F.when(col(c) > 0, F.ln(col(c)))


# Risk grades by upper bound of the score; anything above the last bound, or null, is the top grade.
RISK_EDGES = (0.5, 0.7, 0.9, 0.95)
RISK_LABELS = ("5_Very_Low", "4_Low", "3_Medium", "2_High", "1_Very_High")


def risk_band(
    c: str | Column,
    edges: Sequence[float] = RISK_EDGES,
    labels: Sequence[str] = RISK_LABELS,
    null_label: str | None = None,
) -> Column:
    """Band a score by upper-inclusive edges; null falls to ``null_label`` (default: the last label)."""
    x = col(c)
    expr = F.when(x.isNull(), F.lit(null_label if null_label is not None else labels[-1]))
    for upper, label in zip(edges, labels):
        expr = expr.when(x <= upper, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def weighted_score(weights: dict[str, float]) -> Column:
    """Linear blend of score columns; a null in any input gives null."""
    total = None
    for name, w in weights.items():
        term = F.lit(float(w)) * F.col(name)
        total = term if total is None else total + term
    return total


def round_score(c: str | Column, digits: int = 6) -> Column:
    """Round model output; exact ties go to even."""
    return F.bround(col(c), digits)


# Coefficients of Wichura's AS241 rational approximation of the standard normal quantile,
# accurate to about 1e-16 (Applied Statistics 37, 1988).
_AS241_A = (3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3)
_AS241_B = (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3)
_AS241_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4)
_AS241_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9)
_AS241_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7)
_AS241_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15)


def _poly_sql(coefs: Sequence[float], x: str) -> str:
    """Horner evaluation of ``sum(coefs[i] * x**i)`` as one ``aggregate`` over the coefficients.

    ``x`` appears once, so the expression stays compact however many terms there are.
    """
    arr = "array(" + ", ".join(f"{a!r}D" for a in reversed(coefs)) + ")"
    return f"aggregate({arr}, 0.0D, (acc, a) -> acc * {x} + a)"


def inverse_normal_sql(p: str) -> str:
    """SQL text of the standard normal quantile of ``p`` in (0, 1) (Wichura's AS241).

    ``p`` should be a column reference; it is repeated inside the expression.
    """
    q = f"({p} - 0.5D)"
    rc = f"(0.180625D - {q} * {q})"
    central = f"{q} * {_poly_sql(_AS241_A, rc)} / {_poly_sql(_AS241_B, rc)}"
    r = f"sqrt(-ln(CASE WHEN {q} < 0 THEN {p} ELSE 1.0D - {p} END))"
    near = f"{_poly_sql(_AS241_C, f'({r} - 1.6D)')} / {_poly_sql(_AS241_D, f'({r} - 1.6D)')}"
    far = f"{_poly_sql(_AS241_E, f'({r} - 5.0D)')} / {_poly_sql(_AS241_F, f'({r} - 5.0D)')}"
    tail = f"(CASE WHEN {r} <= 5.0D THEN {near} ELSE {far} END)"
    return (
        f"CASE WHEN {p} IS NULL THEN NULL WHEN abs({q}) <= 0.425D THEN {central} "
        f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END"
    )


def inverse_normal(p: str) -> Column:
    """Standard normal quantile of column ``p`` as a native expression."""
    return F.expr(inverse_normal_sql(f"`{p}`"))


def with_inverse_normal(df, cols: Sequence[str]):
    """Replace probability columns by their normal quantiles (Wichura's AS241).

    Evaluated in two projections: the first computes ``q = p - 0.5`` and the tail radius
    ``r = sqrt(-ln(min(p, 1 - p)))``; the second evaluates the rational functions of those.
    Each intermediate is computed once per row and the generated code stays small.
    """
    keep = [c for c in df.columns if c not in cols]
    staged = df.select(
        *keep,
        *[F.expr(f"`{c}` - 0.5D").alias(f"__q_{c}") for c in cols],
        *[F.expr(f"sqrt(-ln(least(`{c}`, 1.0D - `{c}`)))").alias(f"__r_{c}") for c in cols],
    )
    out = []
    for c in cols:
        q, r = f"`__q_{c}`", f"`__r_{c}`"
        rc = f"(0.180625D - {q} * {q})"
        central = f"{q} * {_poly_sql(_AS241_A, rc)} / {_poly_sql(_AS241_B, rc)}"
        near = f"{_poly_sql(_AS241_C, f'({r} - 1.6D)')} / {_poly_sql(_AS241_D, f'({r} - 1.6D)')}"
        far = f"{_poly_sql(_AS241_E, f'({r} - 5.0D)')} / {_poly_sql(_AS241_F, f'({r} - 5.0D)')}"
        tail = f"(CASE WHEN {r} <= 5.0D THEN {near} ELSE {far} END)"
        sql = (f"CASE WHEN {q} IS NULL THEN NULL WHEN abs({q}) <= 0.425D THEN {central} "
               f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END")
        out.append(F.expr(sql).alias(c))
    return staged.select(*keep, *out)

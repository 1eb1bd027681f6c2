"""Array-of-double expressions (as SQL text, so one call builds each) for joint-angle vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Joint count per arm: a planar two-joint arm and a seven-joint chain.
ARM_DIMS = {"planar2": 2, "chain7": 7}
# Joint bounds in degrees per arm.
ARM_BOUNDS = {"planar2": 150.0, "chain7": 170.0}


def dims_case(arm: str = "arm", dims: dict | None = None) -> str:
    dims = dims or ARM_DIMS
    whens = " ".join(f"WHEN {arm} = '{a}' THEN {d}" for a, d in dims.items())
    return f"(CASE {whens} END)"


def valid_vector_sql(vec: str = "joints", arm: str = "arm", dims: dict | None = None) -> str:
    """A non-NULL array of its arm's length with no NaN."""
    return (
        f"({vec} IS NOT NULL AND size({vec}) = {dims_case(arm, dims)} "
        f"AND NOT exists({vec}, x -> x IS NULL OR isnan(x)))"
    )


def point_sql(position: str) -> str:
    """An array of three finite numbers."""
    return f"(size({position}) = 3 AND forall({position}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')))"


def distance_sql(a: str, b: str, max_dims: int | None = None) -> str:
    """Euclidean distance of two equal-length arrays.

    With ``max_dims`` the sum is unrolled over at most that many positions (missing positions
    add 0), which keeps the expression free of lambdas and inside generated code.
    """
    if max_dims:
        terms = " + ".join(
            f"coalesce(pow(try_element_at({a}, {i}) - try_element_at({b}, {i}), 2), 0D)"
            for i in range(1, max_dims + 1)
        )
        return f"sqrt({terms})"
    return f"sqrt(aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0D, (s, t) -> s + t))"


def uniform_sql(*parts: str) -> str:
    """A uniform draw in [0, 1) determined only by the hashed parts (seed, ids, positions)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(parts)}), 11) / 9007199254740992D)"


def encode_sql(vec: str) -> str:
    """Degrees to [sin a1, cos a1, sin a2, cos a2, ...]."""
    return f"flatten(transform({vec}, x -> array(sin(radians(x)), cos(radians(x)))))"


def decode_sql(enc: str) -> str:
    """Sine and cosine pairs back to degrees in (-180, 180]."""
    # Rounded to 1e-9 degrees so that exact angles come back exact despite float noise.
    angle = f"round(degrees(atan2({enc}[2 * i], {enc}[2 * i + 1])), 9)"
    return (
        f"transform(sequence(0, CAST(size({enc}) / 2 AS INT) - 1), "
        f"i -> CASE WHEN {angle} <= -180D THEN {angle} + 360D ELSE {angle} END)"
    )


def expr(sql: str) -> Column:
    return F.expr(sql)

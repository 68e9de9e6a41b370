"""Shortest distances on the WGS-84 ellipsoid, in built-in column arithmetic.

This is the inverse method of Vincenty (1975), which looks for the longitude gap on an auxiliary sphere, with
two changes that suit a query engine:

* One step replaces the loop. The longitude that it still misses is converted to length through Clairaut's
  constant, which leaves an error of second order: about a millimetre at worst.
* Points more than a third of the globe apart, where the loop slows down and finally diverges, are solved by
  bisection. Antipodal points get their true distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hexloom.functions.sql import literal, with_optimizer_barrier, with_formula

EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)

# The ratio of the ellipsoid's greatest to its least radius of curvature. The chord to the place that is
# nearest over the surface is at most this many times the shortest chord to any place.
CHORD_MARGIN_FACTOR = (1 - FLATTENING) ** -3

_A, _B, _F = map(literal, (EQUATORIAL_RADIUS_KM, POLAR_RADIUS_KM, FLATTENING))
_SECOND_ECCENTRICITY_SQ = literal((EQUATORIAL_RADIUS_KM / POLAR_RADIUS_KM) ** 2 - 1)
_BISECTIONS = 52

# Opposite points are joined by many equally short paths. Keeping them 0.6 mm short of opposite picks one.
_ANTIPODE_MARGIN = "1e-10D"
# Stands in for zero in a denominator whose numerator is zero too.
_EPSILON = "1e-150D"


def with_distance_km(
    df: DataFrame, name: str, start: tuple[str, str], end: tuple[str, str]
) -> DataFrame:
    """Add the distance between two points, each a pair of SQL expressions for latitude and longitude.

    Coordinates are in degrees and must be on the globe. A null coordinate gives a null distance.
    """
    (lat1, lon1), (lat2, lon2) = start, end
    bisection = f"""aggregate(
        sequence(2, {_BISECTIONS}), (_gap + pi()) / 2,
        (_try, _n) -> _try - sign(_try - _gap - {_longitude_correction("_try")}) * (pi() - _gap) * pow(0.5D, _n))"""
    steps = (
        {
            "_tan1": _tan_reduced(lat1),
            "_tan2": _tan_reduced(lat2),
            "_gap": f"radians(least(abs({lon2} - ({lon1})), 360 - abs({lon2} - ({lon1}))))",
        },
        {
            "_cos1": "1 / sqrt(1 + _tan1 * _tan1)",
            "_cos2": "1 / sqrt(1 + _tan2 * _tan2)",
        },
        {"_far": f"{_cos_arc('_gap')} < -0.5D"},
        {"_lam": f"IF(_far, {bisection}, _gap + {_longitude_correction('_gap')})"},
        {"_sin_arc": _sin_arc("_lam"), "_cos_arc": _cos_arc("_lam")},
        {
            "_arc": "atan2(_sin_arc, _cos_arc)",
            "_clairaut": "_cos1 * _cos2 * sin(_lam) / _sin_arc",
        },
        {"_tilt": "1 - _clairaut * _clairaut"},
        {
            "_mid": "IF(_tilt < 1e-14D, 0D, _cos_arc - 2 * _tan1 * _cos1 * _tan2 * _cos2 / _tilt)",
            "_c": f"{_F} / 16 * _tilt * (4 + {_F} * (4 - 3 * _tilt))",
            "_u": f"_tilt * {_SECOND_ECCENTRICITY_SQ}",
        },
        {
            "_b": "_u / 1024 * (256 + _u * (-128 + _u * (74 - 47 * _u)))",
            "_wave": "_cos_arc * (2 * _mid * _mid - 1)",
        },
    )
    scale = f"{_B} * (1 + _u / 16384 * (4096 + _u * (-768 + _u * (320 - 175 * _u))))"
    shortening = (
        "_b * _sin_arc * (_mid + _b / 4 * "
        "(_wave - _b / 6 * _mid * (4 * _sin_arc * _sin_arc - 3) * (4 * _mid * _mid - 3)))"
    )
    missed = f"_gap + (1 - _c) * {_F} * _clairaut * (_arc + _c * _sin_arc * (_mid + _c * _wave)) - _lam"
    length = f"{scale} * (_arc - {shortening}) + {_A} * _clairaut * ({missed})"
    return with_optimizer_barrier(
        with_formula(df, steps, **{name: f"IF(_arc < 2 * {_EPSILON}, 0D, {length})"}),
        name,
    )


def with_position_km(df: DataFrame) -> DataFrame:
    """Add the Earth-centred ``x``, ``y`` and ``z`` of ``lat`` and ``lon``."""
    steps = ({"_reduced": f"atan({_tan_reduced('lat')})"},)
    return with_formula(
        df,
        steps,
        x=f"{_A} * cos(_reduced) * cos(radians(lon))",
        y=f"{_A} * cos(_reduced) * sin(radians(lon))",
        z=f"{_B} * sin(_reduced)",
    )


def _tan_reduced(lat: str) -> str:
    return f"(1 - {_F}) * tan(radians({lat}))"


def _sin_arc(lam: str) -> str:
    north = f"greatest(abs(_cos1 * (_tan2 - _tan1 * cos({lam}))), IF(_far, {_ANTIPODE_MARGIN}, {_EPSILON}))"
    return f"(_cos2 * sqrt(pow(sin({lam}), 2) + pow({north}, 2)))"


def _cos_arc(lam: str) -> str:
    return f"(_cos1 * _cos2 * (_tan1 * _tan2 + cos({lam})))"


def _longitude_correction(lam: str) -> str:
    """Roughly how much more longitude a path spans on the auxiliary sphere than on the ellipsoid."""
    clairaut = f"(_cos1 * _cos2 * sin({lam}) / {_sin_arc(lam)})"
    return f"{_F} * (1 - {_F} / 4 * (1 - pow({clairaut}, 2))) * {clairaut} * atan2({_sin_arc(lam)}, {_cos_arc(lam)})"

"""Standard H3 cell ids computed with built-in Spark expressions, for joining tables keyed by H3 index.

H3 defines a hexagonal lattice on each face of an icosahedron. A point is projected onto its face and rounded to
a lattice cell. Traversing to the parent cell at each coarser resolution yields one digit of the id, and ends at
one of 122 base cells. The digits are then rotated into the orientation of that base cell's home face.
"""

from __future__ import annotations

import itertools
import math
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from hexloom.functions.grid import NEAREST_CELL_STEPS, RESOLUTIONS
from hexloom.functions.sql import (
    array_of,
    codegen_split,
    constant,
    literal,
    with_optimizer_barrier,
    with_formula,
)

# The icosahedron of the H3 standard: latitude and longitude of each face's centre, and the azimuth of the
# face's first lattice axis, in radians.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# The home face of each base cell in the H3 standard. Base cells are numbered from north to south.
HOME_FACES = (
    1,
    2,
    1,
    2,
    0,
    1,
    1,
    2,
    0,
    2,
    1,
    1,
    3,
    3,
    11,
    4,
    0,
    6,
    0,
    2,
    7,
    2,
    0,
    6,
    10,
    6,
    3,
    11,
    4,
    3,
    0,
    4,
    5,
    0,
    7,
    11,
    7,
    10,
    12,
    6,
    7,
    4,
    3,
    3,
    4,
    6,
    11,
    8,
    5,
    14,
    5,
    12,
    10,
    4,
    12,
    7,
    11,
    10,
    13,
    10,
    11,
    9,
    8,
    6,
    8,
    9,
    14,
    5,
    16,
    8,
    5,
    12,
    7,
    12,
    10,
    9,
    13,
    16,
    15,
    15,
    16,
    14,
    13,
    5,
    8,
    14,
    9,
    14,
    17,
    12,
    16,
    17,
    15,
    16,
    9,
    15,
    13,
    8,
    13,
    17,
    19,
    14,
    19,
    17,
    13,
    17,
    16,
    9,
    15,
    15,
    18,
    18,
    19,
    17,
    19,
    18,
    18,
    19,
    19,
    18,
    19,
    18,
)

# The digits of the six lattice directions, counter-clockwise from the first axis, and their axial offsets.
DIGITS = "462315"
DIRECTIONS = ((1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1))
# A pentagon has no direction 1. Its five directions, counter-clockwise from the one pointing into its home face.
PENTAGON_DIGITS = "35462"

# The distance between neighbouring base cells on a face's tangent plane, in Earth radii.
BASE_SPACING = (3 - math.sqrt(5)) / 2
# Lattices at odd resolutions are rotated by this angle.
ODD_RESOLUTION_ROTATION = math.asin(math.sqrt(3 / 28))

# A digit has one bit for each of three axes. A 180-degree rotation inverts the bits of every non-zero digit, and a
# 120-degree rotation shifts them cyclically, so these steps rotate all 16 octal _digits at once by _turns * 60 degrees.
_LOW_BITS = f"{int('1' * 16, 8)}L"
_ROTATE_DIGITS_STEPS = (
    {
        "_thirds": "2 * _turns % 3",
        "_halved": f"_digits ^ (_turns % 2 * 7 * ((_digits | (_digits >> 1) | (_digits >> 2)) & {_LOW_BITS}))",
    },
    {"_staying": f"{_LOW_BITS} * (7 >> _thirds)"},
    {
        "_turned": f"((_halved >> _thirds) & _staying) | ((_halved << (3 - _thirds)) & (7 * {_LOW_BITS} - _staying))"
    },
)

# Range of a base cell's axial coordinates relative to a face.
_BASE_SPAN = range(-2, 3)
_LEVELS_PER_METHOD = 4


def with_h3_cell(points: DataFrame, resolution: int) -> DataFrame:
    """Add the H3 cell id as ``hex_id`` to points with valid coordinates."""
    if resolution not in RESOLUTIONS:
        raise ValueError(
            f"resolution must be from 0 to {RESOLUTIONS[-1]}, got {resolution}"
        )
    base_cells = constant(
        _base_cell_table(), "ARRAY<STRUCT<number: BIGINT, turns: ARRAY<INT>>>"
    )
    steps = (
        *_projection_steps(resolution),
        *NEAREST_CELL_STEPS,
        *_parent_traversal_steps(resolution),
        {"_base": f"get({base_cells}, int((_face * 5 + _top_q + 2) * 5 + _top_r + 2))"},
        {"_turns": "get(_base.turns, _leading)"},
        *_ROTATE_DIGITS_STEPS,
    )
    # Bit layout, most significant first: cell mode, resolution, base cell, and 15 octal digits padded with sevens.
    fixed_bits = (1 << 59) + (resolution << 52) + 8 ** (15 - resolution) - 1
    index = f"{fixed_bits} | shiftleft(_base.number, 45) | shiftright(_turned, 3)"
    return with_optimizer_barrier(
        with_formula(points, steps, hex_id=f"lower(hex({index}))"), "hex_id"
    )


def _projection_steps(resolution: int) -> tuple[dict[str, str], ...]:
    """Build the steps that find a point's nearest face and its fractional axial coordinates on that face."""
    spacing = BASE_SPACING / math.sqrt(7) ** resolution
    rotation = ODD_RESOLUTION_ROTATION * (resolution % 2)
    to_axial = [
        np.linalg.pinv(spacing * _lattice_axes(face, rotation)).T
        for face in range(len(FACES))
    ]
    weights = array_of(array_of(map(literal, matrix.ravel())) for matrix in to_axial)
    dot_products = (
        " + ".join(f"{literal(c)} * _{axis}" for c, axis in zip(centre, "xyz"))
        for centre in _face_centres()
    )
    return (
        {
            "_x": "cos(radians(lat)) * cos(radians(lon))",
            "_y": "cos(radians(lat)) * sin(radians(lon))",
            "_z": "sin(radians(lat))",
        },
        {"_heights": array_of(dot_products)},
        {"_face": "int(array_position(_heights, array_max(_heights))) - 1"},
        {"_w": f"get({weights}, _face)", "_height": "get(_heights, _face)"},
        {
            "_q": "(_w[0] * _x + _w[1] * _y + _w[2] * _z) / _height",
            "_r": "(_w[3] * _x + _w[4] * _y + _w[5] * _z) / _height",
        },
    )


def _parent_traversal_steps(resolution: int) -> list[dict[str, str]]:
    """Build the steps that compute a cell's base cell (``_top_q``, ``_top_r``), the 16 octal ``_digits`` of the path
    from it, and the ``_leading`` non-zero digit. The loop is unrolled because Spark has no codegen for array loops.

    Two resolution levels scale the lattice by exactly seven, so a cell's coordinates modulo seven determine its last
    two digits and its offset from its grandparent. At odd resolutions, traversal starts from the cell's centre child.
    """

    def get_centre_child(q: int, r: int) -> tuple[int, int]:
        return 2 * q - r, q + 3 * r

    descendants = {}
    for (first, outer), (second, inner) in itertools.product(
        [("0", (0, 0)), *zip(DIGITS, DIRECTIONS)], repeat=2
    ):
        q, r = map(sum, zip(get_centre_child(*outer), inner))
        digits = int(first + second, 8) << 42
        leading = int(first) or int(second) or None
        descendants[q % 7 * 7 + r % 7] = {
            "q": q,
            "r": r,
            "digits": digits,
            "leading": leading,
        }
    fields = "q: BIGINT, r: BIGINT, digits: BIGINT, leading: INT"
    lookup_table = constant(
        [descendants[n] for n in range(49)], f"ARRAY<STRUCT<{fields}>>"
    )
    q, r = (
        ("2 * _cell_q - _cell_r", "_cell_q + 3 * _cell_r")
        if resolution % 2
        else ("_cell_q", "_cell_r")
    )
    steps, digits, leading = [], "0L", "0"
    for n in range(math.ceil(resolution / 2)):
        steps.append(
            {f"_q{n}": q if n % _LEVELS_PER_METHOD else codegen_split(q), f"_r{n}": r}
        )
        steps.append(
            {
                f"_down{n}": f"get({lookup_table}, int(pmod(_q{n}, 7) * 7 + pmod(_r{n}, 7)))"
            }
        )
        q, r = f"(_q{n} - _down{n}.q) DIV 7", f"(_r{n} - _down{n}.r) DIV 7"
        digits = f"_down{n}.digits | shiftright({digits}, 6)"
        leading = f"_down{n}.leading, {leading}"
    return [
        *steps,
        {
            "_top_q": q,
            "_top_r": r,
            "_digits": digits,
            "_leading": f"coalesce({leading})",
        },
    ]


@cache
def _face_centres() -> np.ndarray:
    lat, lon, _ = np.array(FACES).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


@cache
def _lattice_axes(face: int, turn: float = 0.0) -> np.ndarray:
    """Return the unit vectors along a face's q and r axes."""
    _, lon, azimuth = FACES[face]
    east = np.array([-math.sin(lon), math.cos(lon), 0.0])
    north = np.cross(_face_centres()[face], east)
    bearings = (azimuth - turn, azimuth - turn - math.pi / 3)
    return np.array(
        [math.cos(bearing) * north + math.sin(bearing) * east for bearing in bearings]
    )


def _base_point(face: int, q: int, r: int) -> np.ndarray:
    point = _face_centres()[face] + BASE_SPACING * (
        np.array([q, r]) @ _lattice_axes(face)
    )
    return point / np.linalg.norm(point)


@cache
def base_cell_centres() -> np.ndarray:
    """Return unit vectors to the 122 base cells: each face's centre cell, its six neighbours and three vertices."""
    face_coords = [(0, 0), *DIRECTIONS, *((2 * q, 2 * r) for q, r in DIRECTIONS[::2])]
    points = np.array(
        [_base_point(face, q, r) for face in range(len(FACES)) for q, r in face_coords]
    )
    unique_points = points[np.unique((points @ points.T > 0.999).argmax(axis=1))]
    return unique_points[np.argsort(-unique_points[:, 2])]


@cache
def _base_cell_table() -> list[dict]:
    """Build a lookup from face and lattice position to the base cell and its 60-degree rotations per leading digit."""
    table = []
    for face, q, r in itertools.product(range(len(FACES)), _BASE_SPAN, _BASE_SPAN):
        base_cell = int((base_cell_centres() @ _base_point(face, q, r)).argmax())
        centre = base_cell_centres()[base_cell]
        home_face = HOME_FACES[base_cell]
        if (q / 2, r / 2) in DIRECTIONS[::2]:
            faces_from_home = round(
                5
                * _rotation_between(
                    centre, _face_centres()[home_face], _face_centres()[face]
                )
            )
            rotations = _pentagon_rotations(
                faces_from_home, inward=DIRECTIONS.index((-q / 2, -r / 2))
            )
        else:
            rotations = [
                round(
                    6
                    * _rotation_between(
                        centre, _lattice_axes(home_face)[0], _lattice_axes(face)[0]
                    )
                )
                % 6
            ] * 7
        table.append({"number": base_cell, "turns": rotations})
    return table


def _pentagon_rotations(faces_from_home: int, inward: int) -> list[int]:
    """Return a pentagon's rotation count per leading digit. Counts vary because the missing direction is skipped."""
    rotations = [0] * 7
    for direction, digit in enumerate(DIGITS):
        inward_offset = (direction - inward + 3) % 6 - 3
        rotations[int(digit)] = (
            DIGITS.index(PENTAGON_DIGITS[(faces_from_home + inward_offset) % 5])
            - direction
        ) % 6
    return rotations


def _rotation_between(axis: np.ndarray, start: np.ndarray, end: np.ndarray) -> float:
    """Return the counter-clockwise rotation from ``start`` to ``end`` about ``axis``, in revolutions."""
    return (
        math.atan2(
            axis @ np.cross(start, end), start @ end - (axis @ start) * (axis @ end)
        )
        / math.tau
    )

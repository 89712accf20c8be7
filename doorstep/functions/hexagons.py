"""Global hexagonal grid on an icosahedron, with each resolution seven times finer than the last.

The icosahedron has the same orientation as in H3, so cells and their centres match H3's, but the
ids are specific to this library. A cell centre is an integer-weighted combination of its face's
three vertices, and the id encodes those vertices with their barycentric weights. A cell that spans
two faces therefore gets the same id from either one.
"""

from collections.abc import Iterable

import numpy as np

from doorstep.functions.sql import array_of, literal

# Projections applied in order, each adding columns used by later steps.
ProjectionSteps = list[dict[str, str]]

LATTICE_COLUMNS = ("face", "cube0", "cube1", "cube2")
_AXES = range(3)

# A vertex weight must fit in three hex digits.
MAX_RESOLUTION = 6
_WEIGHT_BITS = 12
_CORNER_BITS = 16

# Orientation of the icosahedron, in radians: the latitude and longitude of one face's centre,
# and the bearing from there to one of its vertices.
_ANCHOR = (0.803582649718989942, 1.248397419617396099, 5.619958268523939882)


def _build_icosahedron() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 12 vertices, the faces (counter-clockwise) and the vertex across each edge."""
    latitude, longitude, bearing = _ANCHOR
    up = np.array([np.cos(longitude), np.sin(longitude), np.tan(latitude)]) * np.cos(
        latitude
    )
    east = np.array([-np.sin(longitude), np.cos(longitude), 0.0])
    north = np.cross(up, east)
    arc = np.arctan(3 - np.sqrt(5))
    vertices = [
        np.cos(arc) * up
        + np.sin(arc) * (np.cos(azimuth) * north + np.sin(azimuth) * east)
        for azimuth in bearing - np.arange(3) * 2 * np.pi / 3
    ]

    def reflect(a: int, b: int, c: int) -> int:
        """Return the index of vertex a's reflection across edge bc, adding the vertex if new."""
        reflection = (vertices[b] + vertices[c]) * (np.sqrt(5) - 1) / 2 - vertices[a]
        if not any(np.allclose(reflection, vertex) for vertex in vertices):
            vertices.append(reflection)
        return int(np.argmax(np.array(vertices) @ reflection))

    faces, opposite_vertices = [(0, 1, 2)], []
    while len(opposite_vertices) < len(faces):
        a, b, c = faces[len(opposite_vertices)]
        neighbours = [
            (reflect(p, q, r), r, q) for p, q, r in ((a, b, c), (b, c, a), (c, a, b))
        ]
        opposite_vertices.append([neighbour[0] for neighbour in neighbours])
        faces += [face for face in neighbours if set(face) not in map(set, faces)]
    return np.array(vertices), np.array(faces), np.array(opposite_vertices)


_CORNERS, _FACES, _ACROSS = _build_icosahedron()


def lattice_steps(latitude: str, longitude: str, resolution: int) -> ProjectionSteps:
    """Build projections that map a point to its face and cube coordinates (``LATTICE_COLUMNS``)."""
    to_weights = np.linalg.inv(_CORNERS[_FACES].transpose(0, 2, 1))
    to_cube = _weights_to_cube(resolution) @ to_weights
    xyz = ("x", "y", "z")
    # The face containing a point is the one with the largest sum of vertex weights.
    weight_sums = ", ".join(
        _dot(map(literal, face.sum(axis=0)), xyz) for face in to_weights
    )
    rounding_errors = ", ".join(f"abs(rint(exact{i}) - exact{i})" for i in _AXES)
    return [
        {
            "x": f"cos(radians({latitude})) * cos(radians({longitude}))",
            "y": f"cos(radians({latitude})) * sin(radians({longitude}))",
            "z": f"sin(radians({latitude}))",
        },
        {"sums": f"array({weight_sums})"},
        {
            "face": "int(array_position(sums, array_max(sums))) - 1",
            "height": "array_max(sums)",
        },
        {
            f"exact{i}": f"{_dot(map(_lookup_by_face, to_cube[:, i].T), xyz)} / height"
            for i in _AXES
        },
        # Cube coordinates must sum to zero: round each, then adjust the one with the largest error.
        {
            "worst": f"array_position(array({rounding_errors}), greatest({rounding_errors})) - 1",
            "rest": "rint(exact0) + rint(exact1) + rint(exact2)",
        },
        {f"cube{i}": f"rint(exact{i}) - IF(worst = {i}, rest, 0)" for i in _AXES},
    ]


def cell_steps(resolution: int) -> ProjectionSteps:
    """Build projections that map ``LATTICE_COLUMNS`` to ``cell``.

    ``cell`` is an integer that bit-packs three vertices and their weights.
    """
    total_weight = 6 * 7 ** ((resolution + 1) // 2)
    to_weights = np.linalg.pinv(_weights_to_cube(resolution)) * total_weight
    offsets = [_dot(map(literal, row), LATTICE_COLUMNS[1:]) for row in to_weights]
    # A negative weight means the centre lies beyond an edge, so unfold it onto the adjacent face.
    parts = ", ".join(
        f"""CASE WHEN weight{i} < 0 THEN {_lookup_by_face(_ACROSS[:, i] << _WEIGHT_BITS)} - weight{i}
                 WHEN weight{i} + overhang = 0 THEN 0
                 ELSE {_lookup_by_face(_FACES[:, i] << _WEIGHT_BITS)} + weight{i} + overhang END"""
        for i in _AXES
    )
    return [
        {
            f"weight{i}": f"{total_weight // 3} + bigint(rint({offsets[i]}))"
            for i in _AXES
        },
        {"overhang": "least(weight0, weight1, weight2, 0)"},
        {"parts": f"sort_array(array({parts}))"},
        {
            "cell": " + ".join(
                f"shiftleft(parts[{i}], {_CORNER_BITS * i})" for i in _AXES
            )
        },
    ]


def cell_zone_id(cell: str, resolution: int) -> str:
    """Format a cell as a 15-character zone id, such as ``h5_b1c1839e52ab``."""
    return f"format_string('h{resolution}_%012x', {cell})"


def cell_centre(cell: str) -> tuple[str, str]:
    """Return the latitude and longitude of a cell's centre."""
    parts = [
        f"(shiftright({cell}, {_CORNER_BITS * i}) % {2**_CORNER_BITS})" for i in _AXES
    ]
    weights = [f"({part} % {2**_WEIGHT_BITS})" for part in parts]
    x, y, z = (
        _dot(
            [f"{array_of(axis)}[int(shiftright({p}, {_WEIGHT_BITS}))]" for p in parts],
            weights,
        )
        for axis in _CORNERS.T.tolist()
    )
    return f"degrees(atan2({z}, hypot({x}, {y})))", f"degrees(atan2({y}, {x}))"


def _weights_to_cube(resolution: int) -> np.ndarray:
    """Return the matrix that maps a face's vertex weights to cube coordinates.

    At resolution 0, a face's vertices lie two cells from its centre. Each resolution scales cells
    down by the square root of 7, and odd resolutions are also rotated by about 19 degrees.
    """
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"The resolution must be from 0 to {MAX_RESOLUTION}, not {resolution}"
        )
    identity = np.eye(3)
    cyclic_shift = np.roll(np.eye(3), 1, axis=1)
    rotation = 3 * identity + cyclic_shift if resolution % 2 else identity
    return (identity - cyclic_shift) @ rotation * 2 * 7 ** (resolution // 2)


def _lookup_by_face(values: np.ndarray) -> str:
    return f"{array_of(values.tolist())}[face]"


def _dot(coefficients: Iterable[str], values: Iterable[str]) -> str:
    return f"({' + '.join(f'{a} * {b}' for a, b in zip(coefficients, values, strict=True))})"

"""Expressions for zip codes, the square zone grid and great-circle distances."""

from doorstep.functions.sql import literal

# Bounding box of the service area in degrees (inclusive).
SERVICE_LATITUDES = (-35, 5)
SERVICE_LONGITUDES = (-75, -30)

CELLS_PER_DEGREE = 16
EARTH_RADIUS_KM = 6371.0
ZIP_LENGTH = 5

# Rows are indexed from the south pole and columns from the antimeridian, so neither is negative.
_ROW_OFFSET = 90 * CELLS_PER_DEGREE
_COLUMN_OFFSET = 180 * CELLS_PER_DEGREE
_ROW_STRIDE = 10_000
_ZONE_ID_FORMAT = f"g{CELLS_PER_DEGREE}_r%04d_c%04d"


def normalize_zip(zip_code: str) -> str:
    """Fix a spreadsheet-formatted zip code: trim, drop a trailing ``.0``, restore leading zeros."""
    trimmed = f"trim({zip_code})"
    digits = f"IF(endswith({trimmed}, '.0'), left({trimmed}, length({trimmed}) - 2), {trimmed})"
    return f"lpad({digits}, greatest(length({digits}), {ZIP_LENGTH}), '0')"


def in_service_area(latitude: str, longitude: str) -> str:
    """Check whether a point is within the service area's bounding box."""
    (south, north), (west, east) = SERVICE_LATITUDES, SERVICE_LONGITUDES
    return f"({latitude} BETWEEN {south} AND {north} AND {longitude} BETWEEN {west} AND {east})"


def _row_and_column(latitude: str, longitude: str) -> tuple[str, str]:
    return (
        f"(floor({latitude} * {CELLS_PER_DEGREE}) + {_ROW_OFFSET})",
        f"(floor({longitude} * {CELLS_PER_DEGREE}) + {_COLUMN_OFFSET})",
    )


def _split_cell(cell: str) -> tuple[str, str]:
    return f"({cell} DIV {_ROW_STRIDE})", f"({cell} % {_ROW_STRIDE})"


def _zone_id(row: str, column: str) -> str:
    return f"format_string({literal(_ZONE_ID_FORMAT)}, {row}, {column})"


def grid_cell(latitude: str, longitude: str) -> str:
    """Return a point's numeric cell id, which sorts like the zone id and is cheaper to group by."""
    row, column = _row_and_column(latitude, longitude)
    return f"({row} * {_ROW_STRIDE} + {column})"


def cell_zone_id(cell: str) -> str:
    """Format a ``grid_cell`` as a zone id, such as ``g16_r1115_c2091``."""
    return _zone_id(*_split_cell(cell))


def zone_id_at(latitude: str, longitude: str) -> str:
    """Return the id of the zone that contains a point."""
    return _zone_id(*_row_and_column(latitude, longitude))


def cell_centre(cell: str) -> tuple[str, str]:
    """Return the latitude and longitude of the centre of a ``grid_cell``."""
    row, column = _split_cell(cell)
    return (
        f"(({row} - {_ROW_OFFSET} + 0.5D) / {CELLS_PER_DEGREE})",
        f"(({column} - {_COLUMN_OFFSET} + 0.5D) / {CELLS_PER_DEGREE})",
    )


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    """Return the haversine distance in kilometres between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    return f"({literal(2 * EARTH_RADIUS_KM)} * asin(sqrt(least({haversine}, 1D))))"

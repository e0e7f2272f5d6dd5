"""Geohash encoding and decoding as native Spark column arithmetic.

A geohash of precision ``p`` halves the longitude range [-180, 180] and the
latitude range [-90, 90] alternately, longitude first, giving ``5p`` bits.
Longitude gets ``ceil(5p / 2)`` bits and latitude ``floor(5p / 2)``. A point
exactly on a boundary belongs to the upper (north or east) half, and the
upper limits 90 and 180 fall in the last cell. Each group of five bits, most
significant first, is one character of the base-32 alphabet below.

Rather than bisecting in a loop, the cell index on each axis is computed at
once as ``floor(v / width)`` plus an offset, corrected by one step where
floating-point division rounded across a boundary. Each character then
takes a run of bits from each index and maps the pair through a 32-entry
table derived from the alphabet, so every character refers to each index
once and the generated code stays small. Everything is long and double
arithmetic, so tagging billions of readings stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet: digits, then lower-case letters without a, i, l and o.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MAX_PRECISION = 12


def _bits(precision: int) -> tuple[int, int]:
    """Return (longitude bits, latitude bits) for a precision."""
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must be 1 to {MAX_PRECISION}, got {precision}")
    lat_bits = (5 * precision) // 2
    return 5 * precision - lat_bits, lat_bits


def grid_size(precision: int) -> tuple[int, int]:
    """Number of cell columns (longitude) and rows (latitude) at a precision."""
    lon_bits, lat_bits = _bits(precision)
    return 1 << lon_bits, 1 << lat_bits


def cell_width(precision: int) -> tuple[float, float]:
    """Cell size in degrees of longitude and latitude; both are exact binary fractions."""
    cols, rows = grid_size(precision)
    return 360.0 / cols, 180.0 / rows


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _axis_index(v: Column, span: float, bits: int) -> Column:
    """Index of the cell holding ``v`` on one axis, for ``v`` within [-span/2, span/2].

    ``floor(v / width)`` can only be one too high: the true quotient of a
    point just below a boundary may round up onto the boundary's integer,
    but rounding never crosses an integer from above. Comparing ``v`` with
    the exact boundary ``q * width`` undoes that case.
    """
    width = F.lit(span / (1 << bits))
    q = F.floor(v / width)
    q = q - F.when(v < q * width, F.lit(1)).otherwise(F.lit(0))
    return F.least(q + F.lit(1 << (bits - 1)), F.lit((1 << bits) - 1))


def _char_layout(precision: int, i: int) -> tuple[int, int, int, int, bool]:
    """For character ``i``: (lon bits, lat bits, lon shift, lat shift, starts with lon).

    Character ``i`` covers interleaved bits ``5i .. 5i+4``; its longitude
    bits are a run of consecutive bits of the column index, and its latitude
    bits a run of the row index.
    """
    lon_bits, lat_bits = _bits(precision)
    starts_lon = (5 * i) % 2 == 0
    n_lon = 3 if starts_lon else 2
    n_lat = 5 - n_lon
    lon_before, lat_before = (5 * i + 1) // 2, (5 * i) // 2
    return n_lon, n_lat, lon_bits - lon_before - n_lon, lat_bits - lat_before - n_lat, starts_lon


def _interleaved_digit(xc: int, yc: int, starts_lon: bool) -> int:
    n_lon = 3 if starts_lon else 2
    n_lat = 5 - n_lon
    digit = 0
    for j in range(5):
        from_lon = (j % 2 == 0) == starts_lon
        if from_lon:
            n_lon -= 1
            bit = (xc >> n_lon) & 1
        else:
            n_lat -= 1
            bit = (yc >> n_lat) & 1
        digit = (digit << 1) | bit
    return digit


def _encode_table(starts_lon: bool) -> str:
    """Character for each (lon chunk, lat chunk) pair, indexed by ``lon_chunk * 2^lat_bits + lat_chunk``."""
    n_lon = 3 if starts_lon else 2
    n_lat = 5 - n_lon
    return "".join(
        ALPHABET[_interleaved_digit(xc, yc, starts_lon)] for xc in range(1 << n_lon) for yc in range(1 << n_lat)
    )


def _chunk_tables(starts_lon: bool) -> tuple[str, str]:
    """For each character of the alphabet, its lon chunk and its lat chunk, as digit strings."""
    n_lon = 3 if starts_lon else 2
    n_lat = 5 - n_lon
    lon_of, lat_of = ["0"] * 32, ["0"] * 32
    for xc in range(1 << n_lon):
        for yc in range(1 << n_lat):
            d = _interleaved_digit(xc, yc, starts_lon)
            lon_of[d], lat_of[d] = str(xc), str(yc)
    return "".join(lon_of), "".join(lat_of)


def _to_text(col_index: Column, row_index: Column, precision: int) -> Column:
    x, y = col_index.cast("long"), row_index.cast("long")
    chars = []
    for i in range(precision):
        n_lon, n_lat, lon_shift, lat_shift, starts_lon = _char_layout(precision, i)
        xc = F.shiftright(x, lon_shift).bitwiseAND(F.lit((1 << n_lon) - 1))
        yc = F.shiftright(y, lat_shift).bitwiseAND(F.lit((1 << n_lat) - 1))
        pos = (xc * F.lit(1 << n_lat) + yc + 1).cast("int")
        chars.append(F.substr(F.lit(_encode_table(starts_lon)), pos, F.lit(1)))
    return F.concat(*chars)


def in_range(lat: Column, lon: Column) -> Column:
    """True for a non-NULL, non-NaN point inside [-90, 90] x [-180, 180]."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def cell_index(lat: Column | str, lon: Column | str, precision: int) -> tuple[Column, Column]:
    """(column, row) of the cell holding a point; NULL unless the point is in range."""
    lat, lon = _as_col(lat).cast("double"), _as_col(lon).cast("double")
    lon_bits, lat_bits = _bits(precision)
    ok = in_range(lat, lon)
    return (
        F.when(ok, _axis_index(lon, 360.0, lon_bits)),
        F.when(ok, _axis_index(lat, 180.0, lat_bits)),
    )


def geohash(lat: Column | str, lon: Column | str, precision: int = 4) -> Column:
    """Geohash of a point; NULL when either coordinate is NULL, NaN or out of range.

    The range check wraps the whole expression once, so the cell indices
    inside it are plain arithmetic.
    """
    lat, lon = _as_col(lat).cast("double"), _as_col(lon).cast("double")
    lon_bits, lat_bits = _bits(precision)
    text = _to_text(_axis_index(lon, 360.0, lon_bits), _axis_index(lat, 180.0, lat_bits), precision)
    return F.when(in_range(lat, lon), text)


def geohash_from_index(col_index: Column, row_index: Column, precision: int) -> Column:
    """Geohash of the cell at (column, row) of the precision's grid."""
    return _to_text(col_index, row_index, precision)


def decode_index(cell: Column | str, precision: int) -> tuple[Column, Column]:
    """(column, row) of a geohash of the given precision; NULL for other text."""
    cell = _as_col(cell)
    x, y = F.lit(0).cast("long"), F.lit(0).cast("long")
    for i in range(precision):
        n_lon, n_lat, lon_shift, lat_shift, starts_lon = _char_layout(precision, i)
        lon_of, lat_of = _chunk_tables(starts_lon)
        pos = F.instr(F.lit(ALPHABET), F.substr(cell, F.lit(i + 1), F.lit(1)))
        xc = F.substr(F.lit(lon_of), pos, F.lit(1)).cast("long")
        yc = F.substr(F.lit(lat_of), pos, F.lit(1)).cast("long")
        x = x + F.shiftleft(xc, lon_shift)
        y = y + F.shiftleft(yc, lat_shift)
    valid = (F.length(cell) == precision) & cell.rlike(f"^[{ALPHABET}]+$")
    return F.when(valid, x), F.when(valid, y)


def cell_box(cell: Column | str, precision: int) -> dict[str, Column]:
    """South, north, west and east edges and centre of a geohash cell."""
    col_index, row_index = decode_index(cell, precision)
    lon_w, lat_h = cell_width(precision)
    south = row_index * F.lit(lat_h) - F.lit(90.0)
    west = col_index * F.lit(lon_w) - F.lit(180.0)
    north = (row_index + 1) * F.lit(lat_h) - F.lit(90.0)
    east = (col_index + 1) * F.lit(lon_w) - F.lit(180.0)
    return {
        "south": south,
        "north": north,
        "west": west,
        "east": east,
        "center_lat": (south + north) / 2,
        "center_lng": (west + east) / 2,
    }

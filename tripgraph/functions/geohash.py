"""Geohash cells as native column expressions (no UDF).

A geohash of precision ``p`` (1 to 12 characters) holds ``5p`` bits that
alternate between longitude and latitude, longitude first: ``ceil(5p/2)`` bits
halve the range [-180, 180] and ``floor(5p/2)`` bits halve [-90, 90]. Each bit
keeps the upper half when the value is strictly greater than the midpoint and
the lower half otherwise, so a value exactly on a midpoint belongs to the lower
cell and (0, 0) encodes as ``7zzzz...``.

Bisection has a closed form. With ``n`` bits on an axis of half-span ``h`` the
cell width is ``w = 2h / 2^n`` and cell ``i`` covers ``(-h + i w, -h + (i+1) w]``,
so ``i = ceil(x / w) - 1 + 2^(n-1)``. ``x / w`` can be off by one ulp, which can
move the ceiling by one, so the estimate is corrected with two exact comparisons
against the cell's edges (every edge is a short dyadic number, exact as a double).

Each character holds 3 bits of one axis and 2 of the other, which are
contiguous runs of that axis' cell index; a 32-entry table per parity turns the
pair of runs into the character, so every axis index is read once per character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash alphabet: digits and lower-case letters without a, i, l and o.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# A valid cell text: 1 to 12 characters of the alphabet, lower case.
VALID_CELL = r"^[0-9b-hjkmnp-z]{1,12}\z"
MAX_PRECISION = 12


def _char_table(first_is_lon: bool) -> list[str]:
    """Character for each (3-bit run of the first axis, 2-bit run of the other).

    Index ``major * 4 + minor``; the character's bits are major, minor, major,
    minor, major from the most significant end.
    """
    table = []
    for major in range(8):
        for minor in range(4):
            value = (((major >> 2) & 1) << 4 | ((minor >> 1) & 1) << 3 | ((major >> 1) & 1) << 2
                     | (minor & 1) << 1 | (major & 1))
            table.append(ALPHABET[value])
    return table


def _split_table() -> tuple[list[int], list[int]]:
    """For each character value: its 3-bit major run and its 2-bit minor run."""
    majors, minors = [], []
    for value in range(32):
        majors.append(((value >> 4) & 1) << 2 | ((value >> 2) & 1) << 1 | (value & 1))
        minors.append(((value >> 3) & 1) << 1 | ((value >> 1) & 1))
    return majors, minors


_CHAR_BY_RUNS = _char_table(True)
_MAJOR_OF, _MINOR_OF = _split_table()


def _shr(c: Column, bits) -> Column:
    return F.call_function("shiftright", c, bits if isinstance(bits, Column) else F.lit(bits))


def _shl(c: Column, bits) -> Column:
    return F.call_function("shiftleft", c, bits if isinstance(bits, Column) else F.lit(bits))


def axis_index(x: Column, half_span: float, n: int) -> Column:
    """Index of the cell holding ``x`` among the 2^n equal cells of (-h, h]."""
    width = 2.0 * half_span / (1 << n)
    top = (1 << n) - 1
    clipped = F.least(F.greatest(x, F.lit(-half_span)), F.lit(half_span))
    guess = F.least(F.greatest(F.ceil(clipped / width) - 1 + (1 << (n - 1)), F.lit(0)), F.lit(top))

    def edge(i: Column) -> Column:
        return F.lit(-half_span) + i.cast("double") * width

    up = F.when((guess < top) & (clipped > edge(guess + 1)), 1).otherwise(0)
    down = F.when((guess > 0) & (clipped <= edge(guess)), 1).otherwise(0)
    # NaN compares false with every midpoint, so bisection keeps the lower half
    return F.when(F.isnan(x), F.lit(0).cast("bigint")).otherwise(guess + up - down)


def axis_bits(precision: int) -> tuple[int, int]:
    """Bits of longitude and of latitude in a cell of ``precision`` characters."""
    bits = 5 * precision
    return (bits + 1) // 2, bits // 2


def cell_from_indexes(lon_i: Column, lat_i: Column, precision: int) -> Column:
    """Cell text from the two axis indexes of a ``precision``-character cell."""
    n_lon, n_lat = axis_bits(precision)
    table = F.array(*[F.lit(ch) for ch in _CHAR_BY_RUNS])
    chars = []
    for c in range(precision):
        first = 5 * c
        if first % 2 == 0:  # longitude holds bits 0, 2, 4 of this character
            t_last = (first + 4) // 2
            major = _shr(lon_i, n_lon - 1 - t_last).bitwiseAND(7)
            u_last = (first + 3) // 2
            minor = _shr(lat_i, n_lat - 1 - u_last).bitwiseAND(3)
        else:  # latitude holds bits 0, 2, 4
            u_last = (first + 3) // 2
            major = _shr(lat_i, n_lat - 1 - u_last).bitwiseAND(7)
            t_last = (first + 4) // 2
            minor = _shr(lon_i, n_lon - 1 - t_last).bitwiseAND(3)
        chars.append(F.element_at(table, (major * 4 + minor + 1).cast("int")))
    return F.concat(*chars)


def _check_precision(precision: int) -> None:
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must be 1..{MAX_PRECISION}, got {precision}")


def encode(lat: Column, lon: Column, precision: int) -> Column:
    """The ``precision``-character cell of (lat, lon); null if either is null.

    For wide projections prefer :func:`with_geohash`, which computes each axis
    index once in its own projection.
    """
    _check_precision(precision)
    n_lon, n_lat = axis_bits(precision)
    code = cell_from_indexes(axis_index(lon, 180.0, n_lon), axis_index(lat, 90.0, n_lat), precision)
    return F.when(lat.isNotNull() & lon.isNotNull(), code)


def with_geohash(df: DataFrame, lat: str, lon: str, precision: int, out: str) -> DataFrame:
    """Add column ``out``: the ``precision``-character cell of ``lat``/``lon``."""
    _check_precision(precision)
    n_lon, n_lat = axis_bits(precision)
    tmp_lon, tmp_lat = f"_{out}_lon_index", f"_{out}_lat_index"
    staged = df.withColumns({
        tmp_lon: axis_index(F.col(lon), 180.0, n_lon),
        tmp_lat: axis_index(F.col(lat), 90.0, n_lat),
    })
    code = cell_from_indexes(F.col(tmp_lon), F.col(tmp_lat), precision)
    return staged.withColumn(out, F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), code)).drop(tmp_lon, tmp_lat)


def is_valid(cell: Column) -> Column:
    """True for 1 to 12 characters of the alphabet in lower case; false for null."""
    return F.coalesce(cell.rlike(VALID_CELL), F.lit(False))


def decode(cell: Column) -> Column:
    """struct<lat, lon, lat_err, lon_err> of a cell: its center and half-widths.

    All four fields are null for an invalid cell. The cell is read as if padded
    to 12 characters, so each axis index is assembled in a fixed 30-bit frame
    and then shifted down to the cell's real number of bits.
    """
    majors = F.array(*[F.lit(v) for v in _MAJOR_OF])
    minors = F.array(*[F.lit(v) for v in _MINOR_OF])
    padded = F.rpad(cell, MAX_PRECISION, "0")
    frame_lon, frame_lat = axis_bits(MAX_PRECISION)
    lon_all = F.lit(0).cast("bigint")
    lat_all = F.lit(0).cast("bigint")
    for c in range(MAX_PRECISION):
        value = F.instr(F.lit(ALPHABET), F.substr(padded, F.lit(c + 1), F.lit(1)))
        major = F.get(majors, value - 1).cast("bigint")
        minor = F.get(minors, value - 1).cast("bigint")
        first = 5 * c
        t_last, u_last = (first + 4) // 2, (first + 3) // 2
        lon_shift, lat_shift = frame_lon - 1 - t_last, frame_lat - 1 - u_last
        if first % 2 == 0:
            lon_all = lon_all + _shl(major, lon_shift)
            lat_all = lat_all + _shl(minor, lat_shift)
        else:
            lat_all = lat_all + _shl(major, lat_shift)
            lon_all = lon_all + _shl(minor, lon_shift)
    bits = F.length(cell) * 5
    n_lon = F.floor((bits + 1) / 2).cast("int")
    n_lat = F.floor(bits / 2).cast("int")
    lon_i = _shr(lon_all, F.lit(frame_lon) - n_lon)
    lat_i = _shr(lat_all, F.lit(frame_lat) - n_lat)
    lon_w = F.lit(360.0) / _shl(F.lit(1).cast("bigint"), n_lon).cast("double")
    lat_w = F.lit(180.0) / _shl(F.lit(1).cast("bigint"), n_lat).cast("double")
    ok = is_valid(cell)
    return F.struct(
        F.when(ok, F.lit(-90.0) + (lat_i.cast("double") + 0.5) * lat_w).alias("lat"),
        F.when(ok, F.lit(-180.0) + (lon_i.cast("double") + 0.5) * lon_w).alias("lon"),
        F.when(ok, lat_w / 2).alias("lat_err"),
        F.when(ok, lon_w / 2).alias("lon_err"),
    )


def with_cell_center(df: DataFrame, cell: str, lat: str = "lat", lon: str = "lon",
                     lat_err: str | None = None, lon_err: str | None = None) -> DataFrame:
    """Add the center (and optionally the half-widths) of cell column ``cell``."""
    tmp = f"_{cell}_decoded"
    out = df.withColumn(tmp, decode(F.col(cell)))
    cols = {lat: F.col(f"{tmp}.lat"), lon: F.col(f"{tmp}.lon")}
    if lat_err:
        cols[lat_err] = F.col(f"{tmp}.lat_err")
    if lon_err:
        cols[lon_err] = F.col(f"{tmp}.lon_err")
    return out.withColumns(cols).drop(tmp)


def prefix(cell: Column, precision: int) -> Column:
    """The coarser cell containing ``cell``: its first ``precision`` characters."""
    return F.substr(cell, F.lit(1), F.lit(precision))

"""Plain-Python geohash by bisection: an independent statement of the cell rule for tests."""

from fractions import Fraction

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def encode(lat: float, lon: float, precision: int) -> str:
    lat_range, lon_range = [-90.0, 90.0], [-180.0, 180.0]
    bits = []
    use_lon = True
    while len(bits) < 5 * precision:
        rng, value = (lon_range, lon) if use_lon else (lat_range, lat)
        mid = (rng[0] + rng[1]) / 2
        if value > mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        use_lon = not use_lon
    return "".join(ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


def decode(cell: str) -> tuple[float, float, float, float]:
    """Center and half-widths in exact fractions: the cell is one number whose bits alternate between the axes."""
    size = 5 * len(cell)
    bits = f"{sum(ALPHABET.index(c) * 32 ** k for k, c in enumerate(reversed(cell))):0{size}b}"
    out = []
    for digits, span in ((bits[1::2], 180), (bits[0::2], 360)):
        half = Fraction(span, 2 ** (len(digits) + 1))
        out.append((half * (2 * int(digits or "0", 2) + 1) - Fraction(span, 2), half))
    (lat, lat_half), (lon, lon_half) = out
    return float(lat), float(lon), float(lat_half), float(lon_half)

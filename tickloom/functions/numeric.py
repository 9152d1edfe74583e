"""Price arithmetic: four decimal places, rounded once, with ties away from zero."""

PRICE_TYPE = "decimal(18,4)"

# The smallest double that rounds to 1e14 at 15 significant digits and so overflows PRICE_TYPE.
PRICE_LIMIT = "99999999999999.95D"


def _is_safe_to_round(value: str) -> str:
    """Check that reducing ``value`` to 15 significant digits cannot affect rounding to four places."""
    return (
        f"abs({value}) < 1e8 AND abs(({value}) * 1e4 - rint(({value}) * 1e4)) < 0.499D"
    )


def _cast_via_string(value: str) -> str:
    return f"CAST(format_number({value}, '0.00000000000000E0') AS {PRICE_TYPE})"


def to_price(value: str) -> str:
    """Convert a double to a price by rounding to 15 significant digits, then to four decimal places.

    The first step removes floating-point error, so 0.00015 rounds up even though its double is
    slightly smaller. NaN, infinities and out-of-range values become null. Only values near a tie
    need the cast via string, which is several times slower than the arithmetic fast path.
    """
    return (
        f"CASE WHEN {_is_safe_to_round(value)}"
        f" THEN CAST(bigint(rint(({value}) * 1e4)) AS decimal(13,0)) * 0.0001BD"
        f" WHEN abs({value}) < {PRICE_LIMIT} THEN {_cast_via_string(value)} END"
    )


def to_wire_precision(value: str) -> str:
    """Round like :func:`to_price`, but return a double. Very large or non-finite values are unchanged."""
    return (
        f"CASE WHEN {_is_safe_to_round(value)} THEN bigint(rint(({value}) * 1e4)) / 1e4"
        f" WHEN abs({value}) < 1e13 THEN double({_cast_via_string(value)}) ELSE {value} END"
    )


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite. NaN is excluded because Spark orders it above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def price_units(price: str) -> str:
    """Convert a price to an integer in units of 0.0001."""
    return f"bigint({price} * 10000)"


def exact_ratio(numerator: str, denominator: str, scale: int = 4) -> str:
    """Return the quotient rounded exactly once, or null on division by zero or overflow.

    Decimal division already rounds, so rounding its result would cause double rounding. Subtracting
    the remainder first truncates the quotient to ``scale + 1`` places, making the division exact.
    """
    dividend = f"CAST({numerator} AS decimal(30,4))"
    divisor = f"CAST({denominator} AS decimal(23,4))"
    truncated = f"try_divide({dividend} - try_mod({dividend}, {divisor} * 1E-{scale + 1}BD), {divisor})"
    return f"try_cast({truncated} AS decimal(18,{scale}))"


def rounded_percent_change(base: str, price: str) -> str:
    """Return the percent change from ``base`` to ``price``, rounded to four decimal places."""
    return exact_ratio(f"({price} - {base}) * 100", base)


def percent_change(base: str, price: str) -> str:
    """Return the percent change from ``base`` to ``price`` as a double, or null if ``base`` is zero."""
    return f"(try_divide(double({price} - {base}), double({base})) * 100)"


def moved_more_than(base: str, price: str, percent: float) -> str:
    """Check with exact arithmetic whether ``price`` differs from a positive ``base`` by over ``percent``."""
    return f"({base} > 0 AND abs({price} - {base}) * 100 > {base} * {percent}BD)"


def log_return(base: str, price: str) -> str:
    """Return the natural logarithm of ``price / base``. Equal ratios give identical doubles."""
    return f"ln(try_divide({price_units(price)}, {price_units(base)}))"

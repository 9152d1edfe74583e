"""Measures derived from a single tick."""

from tickloom.functions.clock import utc_text
from tickloom.functions.numeric import to_price


def price_id(symbol: str, timestamp: str) -> str:
    """Build the surrogate key as the MD5 of symbol and UTC timestamp. Duplicate ticks share a key."""
    return f"md5(concat({symbol}, '-', {utc_text(timestamp)}))"


def daily_range(high: str, low: str) -> str:
    """Compute the daily price range from a tick's unrounded high and low."""
    return to_price(f"{high} - {low}")


def volatility_pct(high: str, low: str, price: str) -> str:
    """Compute the reported high-low range as a percentage of the unrounded price."""
    return to_price(f"try_divide({high} - {low}, {price}) * 100")

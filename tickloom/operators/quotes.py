"""Convert raw quotes to wire ticks. All functions support both batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from tickloom.functions.columns import extend, first_match, aliased_columns
from tickloom.functions.numeric import to_wire_precision
from tickloom.schemas import QUOTES

# Reject reasons for quotes that can't be published, in order of precedence.
QUOTE_REJECT_RULES = {
    "missing_symbol": "symbol IS NULL",
    "unknown_symbol": "prev_close IS NULL",
    "zero_prev_close": "prev_close = 0",
    "missing_time": "quoted_at IS NULL",
    "missing_price": "price IS NULL",
    "missing_volume": "volume IS NULL",
}


def validate_quotes(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add the symbol's ``prev_close`` and a ``reject_reason`` (null if valid) to each quote.

    No join hint is used: Spark broadcasts the symbol table automatically if it is small enough.
    """
    with_prev_close = quotes.join(
        symbols.select("symbol", "prev_close"), "symbol", "left"
    )
    return extend(with_prev_close, reject_reason=first_match(**QUOTE_REJECT_RULES))


def to_wire_ticks(validated: DataFrame) -> DataFrame:
    """Return the valid quotes with their change from the previous close, rounded to wire precision."""
    return validated.filter("reject_reason IS NULL").select(
        *aliased_columns(
            symbol="symbol",
            timestamp="unix_millis(quoted_at)",
            price=to_wire_precision("price"),
            volume="volume",
            change=to_wire_precision("price - prev_close"),
            change_percent=to_wire_precision(
                "try_divide(price - prev_close, prev_close) * 100"
            ),
            open=to_wire_precision("open"),
            high=to_wire_precision("high"),
            low=to_wire_precision("low"),
            prev_close=to_wire_precision("prev_close"),
        )
    )


def enrich_quotes(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one wire tick for each valid quote of a known symbol."""
    return to_wire_ticks(validate_quotes(quotes, symbols))


def rejected_quotes(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the original quotes that :func:`enrich_quotes` drops, with a ``reject_reason``."""
    rejected = validate_quotes(quotes, symbols).filter("reject_reason IS NOT NULL")
    return rejected.select(*QUOTES.names, "reject_reason")

"""Normalization and validation of the ticker symbols entered by filers."""

from pyspark.sql import Column
from pyspark.sql.functions import upper

# Placeholder that filers enter when the issuer has no ticker.
NO_SYMBOL = "NONE"

# These characters mark a share class, an exchange prefix or a list of tickers.
SYMBOL_SEPARATORS = "[.,/:]"


def ticker(symbol: Column | str = "symbol") -> Column:
    """Normalize a symbol to the join key for quotes: uppercased but not trimmed."""
    return upper(symbol)


def is_quotable(symbol: Column) -> Column:
    """Check whether a quote page can be requested for the symbol. Never returns null."""
    is_unsupported = symbol.rlike(rf"\A(?i:{NO_SYMBOL})?\z|{SYMBOL_SEPARATORS}")
    return symbol.isNotNull() & ~is_unsupported

"""Strict numeric parsing and exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    rint,
    struct,
    try_add,
    try_multiply,
    when,
)

from insiderlens.functions.text import full_match, strip_text
from insiderlens.schemas import AMOUNT

DECIMAL_LITERAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
RATIO_SCALE = 100_000


def to_amount(text: Column) -> Column:
    """Parse a decimal, rounding half up to four places; return null if invalid or on overflow."""
    # The magnitude is checked as a double first, since rescaling a decimal such as 1e-999999999
    # would stall a task for minutes.
    magnitude = F.abs(when(full_match(text, DECIMAL_LITERAL), text.try_cast("double")))
    return when(magnitude < 1e-6, lit(0).cast(AMOUNT)).when(
        magnitude < 1e17, text.try_cast(AMOUNT)
    )


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; return null if invalid or on overflow."""
    digits = strip_text(text)
    return when(full_match(digits, "[+-]?[0-9]+"), digits.try_cast("long"))


def scale_market_cap(thousands: Column) -> Column:
    """Convert a string in thousands of dollars to dollars; return null if it is not an integer."""
    return try_multiply(to_integer(thousands), lit(1000))


def acquisition_ratio(acquired: Column, disposed: Column) -> Column:
    """Return acquired / (acquired + disposed), rounded half-even to five places; 1 if no disposals.

    The numerator is scaled before dividing, so rounding ties are exactly representable.
    """
    scaled_ratio = rint(acquired * RATIO_SCALE / (acquired + disposed))
    return when(disposed > 0, scaled_ratio / RATIO_SCALE).otherwise(1.0)


def sum_of_products(shares: Column, price: Column) -> Column:
    """Aggregate the exact sum of shares * price into a struct that sorts in numeric order.

    The product of two amounts needs 40 digits, and Spark would round it to fit 38. The struct
    holds the sum to four decimal places (`amount`) and the remainder (`rest`). Nulls are skipped.
    """
    fractional_shares = (shares % 1).cast("decimal(4,4)")
    whole_shares = (shares - fractional_shares).cast("decimal(16,0)")
    return _sum_with_carry(whole_shares * price, fractional_shares * price)


def merge_product_sums(product_sum: Column) -> Column:
    """Aggregate `sum_of_products` results into an exact total with the same schema."""
    return _sum_with_carry(product_sum["amount"], product_sum["rest"])


def _sum_with_carry(high_terms: Column, low_terms: Column) -> Column:
    high_sum, low_sum = (
        coalesce(F.sum(terms), lit(0)) for terms in (high_terms, low_terms)
    )
    carry = floor(low_sum, lit(4))
    return struct((high_sum + carry).alias("amount"), (low_sum - carry).alias("rest"))


def product_sum_as_double(total: Column) -> Column:
    """Convert a `sum_of_products` struct to a double."""
    exact = try_add(
        total["amount"].try_cast("decimal(33,4)"), total["rest"].cast("decimal(8,8)")
    )
    return coalesce(exact.cast("double"), total["amount"].cast("double"))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over a group or window, counting rows that fail `condition` as 0."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )

"""Column expressions for volume and monetary measures and their aggregates.

Internally, money is an exact decimal and volume is in cubic centimetres. Doubles sum integers
exactly, up to nine trillion liters here, so totals, ties and zero checks do not depend on the order
in which Spark aggregates rows. Fractional or larger volumes are still supported, subject to the
usual floating-point rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bevmart.functions import ColumnOrName, as_column

# Volume units used in the product catalogue, mapped to the power of ten that converts to liters.
UNIT_EXPONENTS = {"Liter": 0, "cm3": -3}

CM3_PER_LITER = 1000


def package_kind(package: ColumnOrName) -> Column:
    """Return `Can` if the package contains lowercase `can`, else `Bottle`; preserves nulls."""
    is_can = as_column(package).contains("can")
    return F.when(is_can, "Can").when(~is_can, "Bottle")


def package_liters(package: ColumnOrName) -> Column:
    """Parse liters from a package such as `1.5 Liter` or `330 cm3 can`; null for other formats."""

    def parse_with_unit(unit: str) -> Column:
        amount = F.regexp_extract(package, rf"\A(\d+(?:\.\d+)?) {unit}(?: |\z)", 1)
        return F.concat(amount, F.lit(f"e{UNIT_EXPONENTS[unit]}")).try_cast("double")

    return F.coalesce(*map(parse_with_unit, UNIT_EXPONENTS))


def liters_to_cm3(liters: ColumnOrName) -> Column:
    """Convert liters to cm3, exactly when the volume is a whole number of cm3, as 1.005 L is."""
    cm3 = as_column(liters) * CM3_PER_LITER
    is_integral = F.rint(cm3) / CM3_PER_LITER == as_column(liters)
    return F.when(is_integral, F.rint(cm3)).otherwise(cm3)


def multiply_by_quantity(
    unit_price: ColumnOrName, quantity: ColumnOrName = "quantity"
) -> Column:
    """Multiply a unit price by the quantity sold, using exact decimal arithmetic."""
    return as_column(unit_price) * as_column(quantity).cast("decimal(19,0)")


def total(measure: ColumnOrName) -> Column:
    """Sum a measure for reporting, ignoring nulls and returning 0 if there are no values."""
    return F.coalesce(F.sum(measure), F.lit(0))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning null where the divisor is 0 or null."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def has_multiple_values(col: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance test, this is exact."""
    return F.min(col) < F.max(col)


def clamp(col: Column, lower: float, upper: float) -> Column:
    """Clamp values to the range [lower, upper], preserving nulls."""
    return F.when(col < lower, lower).when(col > upper, upper).otherwise(col)

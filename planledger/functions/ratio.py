"""Quotients of exact totals that can be compared, rounded and sorted without floating-point error."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ratio:
    """A quotient of two integer or money SQL expressions, times `scale`.

    Real products sit exactly on thresholds such as a 10% rise, where a division in doubles falls on
    either side by chance. The two operands are therefore kept apart, and tests and rounding work on
    them in decimal arithmetic. A null operand or a zero denominator makes every result null.

    Operands are SQL text rather than columns, so that one formula serves DataFrames and stored views alike.
    """

    numerator: str
    denominator: str
    scale: int = 1

    def percent(self) -> Ratio:
        """The same quotient, times 100."""
        return replace(self, scale=100)

    def or_zero(self) -> Ratio:
        """The same ratio, but 0 where the denominator is 0."""
        undefined = f"({self.denominator}) = 0"
        return Ratio(
            f"if({undefined}, 0, {self.numerator})",
            f"if({undefined}, 1, {self.denominator})",
            self.scale,
        )

    def over(self, base: Ratio) -> Ratio:
        """This ratio as a multiple of `base`, which has the same scale."""
        # Starting from a decimal 1 keeps the product of two large counts from overflowing.
        return Ratio(
            f"1BD * ({self.numerator}) * nullif({base.denominator}, 0)",
            f"1BD * ({self.denominator}) * ({base.numerator})",
        )

    def change(self) -> Ratio:
        """The percent change that this growth factor stands for: a factor of 1.25 gives 25."""
        return Ratio(
            f"({self.numerator}) - ({self.denominator})", self.denominator
        ).percent()

    def sql(self) -> str:
        """The unrounded value as SQL text."""
        quotient = f"try_divide(double({self.numerator}), double({self.denominator}))"
        return quotient if self.scale == 1 else f"{quotient} * {self.scale}"

    def standard_sql(self) -> str:
        """The unrounded value as SQL text that other databases understand too."""
        return f"CAST(({self.numerator}) * {self.scale} AS DECIMAL(31, 10)) / NULLIF({self.denominator}, 0)"

    def value(self) -> Column:
        """The unrounded value as a double."""
        return F.expr(self.sql())

    def units(self, places: int) -> Column:
        """The value as a whole number of 10^-places units, with exact halves rounded away from zero."""
        return F.expr(f"bigint({self._units_sql(places)})")

    def rounded(self, places: int) -> Column:
        """The value to `places` decimals as a double, with exact halves rounded away from zero."""
        # A value whose units overflow 64 bits has no decimals left in a double anyway.
        has_decimals = f"abs({self.sql()}) < 1e{17 - places}"
        return F.expr(
            f"if({has_decimals}, {self._units_sql(places)} / 1e{places}, {self.sql()})"
        )

    def exceeds(self, threshold: float) -> Column:
        """Whether the exact value is above `threshold`."""
        excess = f"({self.numerator}) * {self.scale}BD - ({self.denominator}) * {Decimal(str(threshold)):f}BD"
        return F.expr(f"sign({excess}) * sign(nullif({self.denominator}, 0)) > 0")

    def of_cents(self) -> Column:
        """The value from a division of whole cents, so that equal ratios give the very same double."""
        return Ratio(
            f"({self.numerator}) * 100", f"({self.denominator}) * 100", self.scale
        ).value()

    def _units_sql(self, places: int) -> str:
        """Round in doubles, and turn to slow decimal division only where their error could cross a half."""
        units = replace(self, scale=self.scale * 10**places)
        near_half = f"0.5 - abs({units.sql()} - rint({units.sql()})) < 1e-15 * abs({units.sql()})"
        # Cutting off after one extra digit loses nothing that decides a half-up rounding.
        tenths = f"(({self.numerator}) * {units.scale * 10}BD) div nullif({self.denominator}, 0)"
        # Adding 0 turns a negative zero into a plain one.
        return f"if({near_half}, round({tenths}, -1) div 10, rint({units.sql()}) + 0)"

"""Fitting a sine wave by least squares, as aggregate expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HarmonicRegression:
    """The fit ``value = level + b * cos + c * sin`` over a group of rows.

    The fields name input columns; ``cos`` and ``sin`` must be null wherever ``value`` is. Compute
    :meth:`moments` per group or over a window first; the other expressions read those columns. Centred
    moments keep the two normal equations well conditioned when the rows cover only part of a period.
    """

    value: str
    cos: str
    sin: str

    def moments(self) -> dict[str, Column]:
        """The aggregates that the fit needs, by the column name to give each."""
        terms = {"v": self.value, "c": self.cos, "s": self.sin}
        means = {key: f"avg({name})" for key, name in terms.items()}
        products = {
            a + b: f"covar_pop({terms[a]}, {terms[b]})"
            for a, b in ("vc", "vs", "cc", "cs", "ss")
        }
        return {
            f"{self.value}_{key}": F.expr(moment)
            for key, moment in {**means, **products}.items()
        }

    @property
    def cos_weight(self) -> Column:
        """The coefficient ``b``; null if the rows do not determine it."""
        return self._formula(
            "try_divide({0}vc * {0}ss - {0}vs * {0}cs, {0}cc * {0}ss - {0}cs * {0}cs)"
        )

    @property
    def sin_weight(self) -> Column:
        """The coefficient ``c``; null if the rows do not determine it."""
        return self._formula(
            "try_divide({0}vs * {0}cc - {0}vc * {0}cs, {0}cc * {0}ss - {0}cs * {0}cs)"
        )

    @property
    def level(self) -> Column:
        """The value around which the wave swings."""
        return (
            self._formula("{0}v")
            - self.cos_weight * self._formula("{0}c")
            - self.sin_weight * self._formula("{0}s")
        )

    def _formula(self, template: str) -> Column:
        return F.expr(template.format(f"{self.value}_"))

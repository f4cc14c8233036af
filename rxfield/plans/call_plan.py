"""Target call frequency for prescribers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


@dataclass(frozen=True)
class CallPlan:
    """Annual call targets by potential decile.

    ``tiers`` holds ``(max_decile, calls)`` pairs; deciles beyond the last tier use ``other_calls``.
    """

    tiers: tuple[tuple[int, int], ...] = ((2, 12), (5, 6))
    other_calls: int = 2

    def ideal_calls(self, decile: Column) -> Column:
        """Return the annual call target for a prescriber in ``decile``."""
        cases = [
            when(decile <= max_decile, calls)
            for max_decile, calls in sorted(self.tiers)
        ]
        return coalesce(*cases, lit(self.other_calls))


STANDARD_CALL_PLAN = CallPlan()

"""Convert monetary amounts stored as doubles to exact integer cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def cents(amount: str) -> Column:
    """Convert the column ``amount`` to integer cents, rounding half away from zero.

    Amounts originate as decimal strings, so 1.005 must round to 101 cents even though its double is
    slightly lower. Only values near a rounding tie take the slower decimal cast.
    """
    rounded_cents = f"rint({amount} * 100)"
    return expr(
        f"CASE WHEN abs({amount} * 100 - {rounded_cents}) < 0.49D THEN try_cast({rounded_cents} AS BIGINT)"
        f" ELSE try_cast(try_cast({amount} AS DECIMAL(20, 2)) * 100 AS BIGINT) END"
    )

"""Money expressions.

Gross amounts are stored with two decimals. Net amounts are the gross amount
divided by the VAT divisor (1.1) in exact decimal arithmetic, rounded half up
to four decimals: 1100.00 gives 1000.0000 and 1000.00 gives 909.0909. A
floating-point division would give 999.9999999999999 for the first.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
NET_MONEY = T.DecimalType(22, 4)


def net_of_vat(amount: Column | str, divisor: Decimal = Decimal("1.1")) -> Column:
    col = F.col(amount) if isinstance(amount, str) else amount
    digits = len(divisor.as_tuple().digits)
    scale = max(0, -divisor.as_tuple().exponent)
    divisor_col = F.lit(divisor).cast(T.DecimalType(max(digits, scale + 1), scale))
    return F.round(col.cast(MONEY) / divisor_col, 4).cast(NET_MONEY)

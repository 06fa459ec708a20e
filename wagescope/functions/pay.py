"""Pay normalisation and currency conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_MONTH = 160
MONTHS_PER_YEAR = 12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def convert_currency(amount, rate) -> Column:
    """``amount * rate`` rounded to a whole number, halves away from zero; NULL rate gives NULL.

    Integer amounts are multiplied out first and the rate applied last.
    """
    return F.round(_col(amount) * _col(rate), 0)


def _times(a, k: int) -> Column:
    # An amount too large for a long gives NULL instead of failing the job.
    return F.try_multiply(a, F.lit(k))


def monthly_pay(amount, period, hours: int = HOURS_PER_MONTH) -> Column:
    """Monthly amount of a monthly or hourly figure; any other period gives NULL."""
    a, p = _col(amount), _col(period)
    return F.when(p == "monthly", a).when(p == "hourly", _times(a, hours)).cast("double")


def yearly_pay_exact(amount, period, hours: int = HOURS_PER_MONTH, months: int = MONTHS_PER_YEAR) -> Column:
    """Yearly amount kept in the amount's own type, so integers stay exact before conversion."""
    a, p = _col(amount), _col(period)
    return F.when(p == "monthly", _times(a, months)).when(p == "hourly", _times(a, hours * months))


def yearly_pay(amount, period, hours: int = HOURS_PER_MONTH, months: int = MONTHS_PER_YEAR) -> Column:
    """Yearly amount as a double: monthly times ``months``, hourly times ``hours * months``."""
    return yearly_pay_exact(amount, period, hours, months).cast("double")

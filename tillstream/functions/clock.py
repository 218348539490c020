"""Date and time expressions in the shop's time zone, independent of the Spark session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone in which the shop operates.
SHOP_TIMEZONE = "Australia/Melbourne"

HOUR_S = 3600
DAY_S = 24 * HOUR_S


def _local_epoch_seconds(instant: Column | str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(instant, SHOP_TIMEZONE))


def shop_date(instant: Column | str) -> Column:
    """Return the timestamp's date in the shop's time zone."""
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(instant) / DAY_S).cast("int")
    )


def shop_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month in the shop's time zone."""
    return F.trunc(shop_date(instant), "month")


def shop_weekday(instant: Column | str) -> Column:
    """Return the ISO weekday (1 = Monday, 7 = Sunday) in the shop's time zone."""
    return F.weekday(shop_date(instant)) + 1


def shop_hour(instant: Column | str) -> Column:
    """Return the hour (0-23) in the shop's time zone, accounting for daylight saving time."""
    return (F.pmod(_local_epoch_seconds(instant), DAY_S) / HOUR_S).cast("int")

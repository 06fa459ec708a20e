"""Column builders for keys, countries, locations, pay text and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Survey country labels whose long form differs from the country lookup.
COUNTRY_ALIASES = {
    "United Kingdom of Great Britain and Northern Ireland": "United Kingdom",
    "Republic of Moldova": "Moldova",
}

# Text that stands for NULL inside a hashed key, so NULL and '' hash differently.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"

# Unicode white space: the ASCII controls, NEL and every space separator.
UNICODE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# White space inside pay text: ASCII space, tab and line breaks only, so a
# no-break space separates two numbers.
PAY_SPACE = r"[ \t\r\n]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the string forms of ``cols`` joined by '-'."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def normalize_country(label) -> Column:
    """Map the survey's long country forms to the lookup's names; others pass through."""
    c = _col(label)
    expr = None
    for long_form, short in COUNTRY_ALIASES.items():
        expr = F.when(c == long_form, short) if expr is None else expr.when(c == long_form, short)
    return expr.otherwise(c)


def unicode_trim(text) -> Column:
    """Strip leading and trailing Unicode white space, no-break and thin spaces included."""
    return F.regexp_replace(_col(text), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def remote_flag(location) -> Column:
    """True when the location mentions working from home; NULL gives false."""
    lowered = F.lower(_col(location))
    return F.coalesce(lowered.contains("z domu") | lowered.contains("home office"), F.lit(False))


def location_city(location) -> Column:
    """Text before the first comma, trimmed of Unicode white space; NULL stays NULL."""
    return unicode_trim(F.substring_index(_col(location), ",", 1))


def salary_period(text) -> Column:
    """monthly for 'EUR/mesiac', else hourly for 'EUR/hod.', else NULL (case-sensitive)."""
    t = _col(text)
    return F.when(t.contains("EUR/mesiac"), "monthly").when(t.contains("EUR/hod."), "hourly")


def clean_pay_text(text) -> Column:
    """Join digit groups split by white space and drop decimal parts after a comma."""
    joined = F.regexp_replace(_col(text), rf"(\d){PAY_SPACE}(\d)", "$1$2")
    return F.regexp_replace(joined, r",\d+", "")


def _extract_long(text, pattern) -> Column:
    # Spark returns '' for no match; an empty or oversized number reads as NULL.
    return F.regexp_extract(text, pattern, 1).try_cast("long")


def salary_min(text) -> Column:
    """First run of digits of the cleaned pay text; an 'up to' amount lands here too."""
    return _extract_long(clean_pay_text(text), r"(\d+)")


def salary_max(text) -> Column:
    """Upper end of the first 'a - b' range with a hyphen-minus; NULL when there is none."""
    return _extract_long(clean_pay_text(text), rf"\d+{PAY_SPACE}*-{PAY_SPACE}*(\d+)")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_year(ts) -> Column:
    """Calendar year of an instant in UTC, as a long."""
    return F.year(utc_date(ts)).cast("long")


def offer_number(raw_id) -> Column:
    """The raw offer id read as a 64-bit integer; NULL when it is not one."""
    return _col(raw_id).try_cast("long")

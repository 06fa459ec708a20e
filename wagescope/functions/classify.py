"""Column builders that classify titles, role answers and experience.

All builders return plain ``Column`` expressions, so they stay inside
whole-stage code generation and Catalyst can push them around freely.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagescope.functions.rules import (
    EXPERIENCE_TIERS,
    IT_JOB_KEYWORDS,
    OTHER_ROLE,
    ROLE_FAMILY_ORDER,
    ROLE_FAMILY_RULES,
    TIER_ORDER,
    TITLE_SENIORITY_DEFAULT,
    TITLE_SENIORITY_RULES,
    UNKNOWN_TIER,
    flat_rules,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowered_once(text, condition) -> Column:
    """``condition`` on ``lower(text)``, for filters: they would lower-case a text again for every substring looked for."""
    return F.exists(F.array(F.lower(_col(text))), condition)


def first_match(text, rules, default) -> Column:
    """Label of the first (label, substrings) rule whose substring occurs in ``lower(text)``."""
    return first_match_lowered(F.lower(_col(text)), rules, default)


def first_match_lowered(lowered, rules, default) -> Column:
    """``first_match`` on a text that is lower-cased already."""
    expr = None
    for sub, label in flat_rules(rules):
        cond = lowered.contains(sub)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def role_family(title) -> Column:
    """Role family of a title or multi-select role answer; NULL or no match gives Other."""
    return first_match(title, ROLE_FAMILY_RULES, OTHER_ROLE)


def has_role_family(title) -> Column:
    """True when the title has a role family other than Other; meant for filters."""
    return lowered_once(title, lambda lowered: first_match_lowered(lowered, ROLE_FAMILY_RULES, OTHER_ROLE) != OTHER_ROLE)


def seniority_from_title(title) -> Column:
    """Seniority of a listing title; NULL or no match gives Mid, never Unknown."""
    return first_match(title, TITLE_SENIORITY_RULES, TITLE_SENIORITY_DEFAULT)


def is_it_job(title) -> Column:
    """True when the lower-cased title contains any IT keyword; NULL gives false."""
    return has_it_keyword(F.lower(_col(title)))


def has_it_keyword(lowered) -> Column:
    """``is_it_job`` on a title that is lower-cased already."""
    cond = None
    for kw in IT_JOB_KEYWORDS:
        c = lowered.contains(kw)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def experience_code(years) -> Column:
    """Experience code from years: below 3 EN, below 6 MI, below 10 SE, else EX.

    NULL and NaN give NULL. NaN has to be caught first because Spark orders it
    above every number, so ``NaN >= 10`` would otherwise read as EX.
    """
    y = _col(years)
    return (
        F.when(y.isNull() | F.isnan(y), F.lit(None).cast("string"))
        .when(y < 3, "EN")
        .when(y < 6, "MI")
        .when(y < 10, "SE")
        .otherwise("EX")
    )


def tier_from_code(code) -> Column:
    """Seniority tier of an experience code; anything else, NULL included, is Unknown."""
    c = _col(code)
    expr = None
    for k, tier in EXPERIENCE_TIERS:
        expr = F.when(c == k, tier) if expr is None else expr.when(c == k, tier)
    return expr.otherwise(UNKNOWN_TIER)


def tier_order(tier) -> Column:
    """Sort key of a seniority tier: Junior 1 .. Staff / Lead 4, anything else 9."""
    t = _col(tier)
    expr = None
    for name, pos in TIER_ORDER.items():
        expr = F.when(t == name, pos) if expr is None else expr.when(t == name, pos)
    return expr.otherwise(9)


def role_display_order(role) -> Column:
    """Display order of a role family: the five data families 1..5, anything else 9."""
    r = _col(role)
    expr = None
    for pos, name in enumerate(ROLE_FAMILY_ORDER, start=1):
        expr = F.when(r == name, pos) if expr is None else expr.when(r == name, pos)
    return expr.otherwise(9).cast("long")

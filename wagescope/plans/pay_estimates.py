"""Median pay estimates for every segment, also those with too few respondents to publish.

A respondent's pay is taken as a general level times a factor each for the
country, the role family and the seniority tier, times one for the segment
itself. Small groups have little say: every factor is pulled towards 1 as if
``PRIOR`` respondents had earned the expected pay, so a segment without
respondents gets what its country, role and tier suggest.

The fit needs only the number of respondents and the sum of their logarithmic
pay per segment. Spark adds those up; the fit itself sees one row per country
of the lookup, role family and tier, however many respondents there are.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope.functions.rules import TIER_ORDER
from wagescope.operators.ranks import discrete_quantiles
from wagescope.plans.survey import PAY_HI, PAY_LO

KEYS = ["country_name", "role_family", "seniority_tier"]

# Respondents at the expected pay that each factor is weighed against.
PRIOR = 5

# Left-out parts of the respondents on which the error is measured.
FOLDS = 10


def segment_logs(fact: DataFrame) -> DataFrame:
    """Respondents and their summed logarithmic pay per segment and part of the respondents, known tiers only."""
    part = F.pmod(F.xxhash64("response_id"), F.lit(FOLDS)).alias("part")
    return (
        fact.where(F.col("seniority_tier").isin(list(TIER_ORDER)))
        .groupBy(*KEYS, part)
        .agg(F.count("*").alias("n"), F.sum(F.ln("comp_yearly_usd")).alias("log_pay"))
    )


def fitted(segments, wanted) -> np.ndarray:
    """Estimated median pay of the ``wanted`` segments, from ``(*segment, n, log_pay)`` rows."""
    names = sorted({(i, key[i]) for key in [*wanted, *(s[:3] for s in segments)] for i in range(3)})
    column = {name: at for at, name in enumerate(names, 1)}

    def design(keys):
        matrix = np.zeros((len(keys), len(names) + 1))
        matrix[:, 0] = 1
        for row, key in enumerate(keys):
            matrix[row, [column[i, value] for i, value in enumerate(key)]] = 1
        return matrix

    if not segments:
        return np.full(len(wanted), (PAY_LO * PAY_HI) ** 0.5)
    known = design([s[:3] for s in segments])
    n, log_pay = np.array([s[3] for s in segments], float), np.array([s[4] for s in segments], float)
    pull = np.diag([0.0] + [float(PRIOR)] * len(names))
    effects = np.linalg.solve(known.T @ (known * n[:, None]) + pull, known.T @ log_pay)
    own = (log_pay - n * (known @ effects)) / (n + PRIOR)
    rest = {segment[:3]: value for segment, value in zip(segments, own)}
    logs = design(wanted) @ effects + np.array([rest.get(key, 0.0) for key in wanted])
    return np.clip(np.exp(logs), PAY_LO, PAY_HI)


def _summed(rows):
    """One row per segment from those of its parts."""
    totals = {}
    for *segment, n, log_pay in rows:
        before = totals.get(tuple(segment), (0, 0.0))
        totals[tuple(segment)] = (before[0] + n, before[1] + log_pay)
    return [(*segment, n, log_pay) for segment, (n, log_pay) in totals.items()]


def segment_pay_estimates(spark: SparkSession, fact: DataFrame, countries_dim: DataFrame, roles_dim: DataFrame) -> DataFrame:
    """``expected_salary_usd`` for every country, role family and tier, with the respondents it has."""
    segments = _summed([(*row[:3], row.n, row.log_pay) for row in segment_logs(fact).collect()])
    counts = {segment[:3]: segment[3] for segment in segments}
    countries = [row[0] for row in countries_dim.select("country_name").collect()]
    roles = [row[0] for row in roles_dim.select("role_family").collect()]
    wanted = [(country, role, tier) for country in countries for role in roles for tier in TIER_ORDER]
    pay = fitted(segments, wanted).tolist() if wanted else []
    schema = "country_name string, role_family string, seniority_tier string, respondent_count long, expected_salary_usd double"
    return spark.createDataFrame([(*key, counts.get(key, 0), value) for key, value in zip(wanted, pay)], schema)


def estimate_errors(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """How far estimates lie from respondents' pay, as the mean absolute difference of logarithms.

    One row per way to estimate: ``all`` learns from everyone, ``left_out``
    estimates each tenth of the respondents from the others, and ``median``
    takes the median of all for everyone.
    """
    rows = [(*r[:3], r.part, r.n, r.log_pay) for r in segment_logs(fact).collect()]
    keys = sorted({row[:3] for row in rows})
    whole = fitted(_summed([(*r[:3], *r[4:]) for r in rows]), keys).tolist() if keys else []
    estimates = []
    for part in range(FOLDS):
        others = fitted(_summed([(*r[:3], *r[4:]) for r in rows if r[3] != part]), keys).tolist() if keys else []
        estimates += [(*key, part, a, b) for key, a, b in zip(keys, whole, others)]
    table = spark.createDataFrame(estimates, "country_name string, role_family string, seniority_tier string, part long, all double, left_out double")
    known = fact.where(F.col("seniority_tier").isin(list(TIER_ORDER))).withColumn("part", F.pmod(F.xxhash64("response_id"), F.lit(FOLDS)))
    median = discrete_quantiles(known, [], "comp_yearly_usd", {"median": 0.5}).select("median").scalar()
    # At most FOLDS rows for each combination of a lookup country, role family and tier.
    joined = known.join(F.broadcast(table), [*KEYS, "part"]).withColumn("median", median)
    ways = ["all", "left_out", "median"]
    off = [F.avg(F.abs(F.ln("comp_yearly_usd") - F.ln(way))).alias(way) for way in ways]
    errors = joined.agg(F.count("*").alias("respondents"), *off)
    each = F.explode(F.array(*[F.struct(F.lit(way).alias("estimate"), F.col(way).alias("mean_error")) for way in ways]))
    return errors.select("respondents", each.alias("e")).select("e.estimate", "respondents", "e.mean_error")

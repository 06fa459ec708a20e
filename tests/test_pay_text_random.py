"""Pay-text parsing against a plain Python statement of the rules, on random texts."""

import random
import re

from wagescope.functions import text

SPACE = "[ \t\r\n]"


def expected(t):
    if t is None:
        return None, None, None
    period = "monthly" if "EUR/mesiac" in t else ("hourly" if "EUR/hod." in t else None)
    cleaned = re.sub(rf"(\d){SPACE}(\d)", r"\1\2", t, flags=re.ASCII)
    cleaned = re.sub(r",\d+", "", cleaned, flags=re.ASCII)
    m = re.search(r"(\d+)", cleaned, flags=re.ASCII)
    lo = int(m.group(1)) if m and int(m.group(1)) < 2**63 else None
    m2 = re.search(rf"\d+{SPACE}*-{SPACE}*(\d+)", cleaned, flags=re.ASCII)
    hi = int(m2.group(1)) if m2 and int(m2.group(1)) < 2**63 else None
    return period, lo, hi


def test_random_pay_texts(spark):
    rnd = random.Random(5)
    # Made-up pay texts mixing digits, separators, dashes, currencies and odd spaces.
    parts = ["1", "25", "3 500", "2 500", "7,50", " - ", "-", "–", " ", "\t", "Od ", "Do ", "EUR/mesiac",
             "EUR/hod.", "eur/mesiac", "CZK/mesiac", "Dohodou", ",", "0", "999", " ", "\n"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 8))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", text.salary_period("t").alias("p"), text.salary_min("t").alias("lo"),
                    text.salary_max("t").alias("hi")).collect()
    for r in got:
        assert (r.p, r.lo, r.hi) == expected(r.t), repr(r.t)

"""Ordered substring rule lists used to classify job titles.

Each list is matched against the lower-cased title; the first rule whose
substring occurs anywhere in the text wins. Spaces inside the substrings are
significant and there are no word boundaries, so "etl" also matches
"osvetlenia" and "dba" matches "feedback". Labels recur further down the
role list, so rules must be tried strictly in this order.
"""

DATA_ENGINEERING = "Data Engineering"
DATA_ANALYTICS = "Data Analytics"
DATA_SCIENCE = "Data Science"
ML_AI_ENGINEERING = "ML / AI Engineering"
DATABASE_ADMINISTRATION = "Database Administration"
OTHER_ROLE = "Other"

# The five data role families, in their display order.
ROLE_FAMILY_ORDER = [
    DATA_ENGINEERING,
    DATA_SCIENCE,
    DATA_ANALYTICS,
    ML_AI_ENGINEERING,
    DATABASE_ADMINISTRATION,
]

# Role family rules: (label, substrings), tried top to bottom. English rules
# first, then Slovak ones, then a broad Slovak analyst catch-all.
ROLE_FAMILY_RULES = [
    (DATA_ENGINEERING, [
        "data engineer", "analytics engineer", "data platform", "data pipeline",
        "data infrastructure", "data warehouse", "big data", "etl", "databricks",
        "lakehouse", "spark engineer", "spark developer", "airflow",
        "kafka engineer", "kafka developer", " dbt ", "dbt developer", "dbt engineer",
    ]),
    (DATA_ANALYTICS, ["data analyst", "business analyst", "bi ", "power bi", "tableau"]),
    (DATA_SCIENCE, ["data scientist", "research scientist"]),
    (ML_AI_ENGINEERING, ["machine learning", "ml engineer", "ai engineer", "nlp"]),
    (DATABASE_ADMINISTRATION, ["database", "dba"]),
    (DATA_ENGINEERING, [
        "dátový inžinier", "datový inžinier", "inžinier dát", "dátová platforma",
        "dátový sklad",
    ]),
    (DATA_ANALYTICS, [
        "dátový analytik", "datový analytik", "analytik dát", "bi analytik",
        "business analytik", "biznis analytik",
    ]),
    (DATA_SCIENCE, ["dátový vedec", "datový vedec"]),
    (ML_AI_ENGINEERING, ["strojové učenie"]),
    (DATABASE_ADMINISTRATION, ["správca databáz"]),
    (DATA_ANALYTICS, ["analytik"]),
]

# Seniority from a listing title: lead words before "senior" so that
# "Senior Lead" resolves to Staff / Lead. No match gives Mid.
TITLE_SENIORITY_RULES = [
    ("Staff / Lead", [
        "lead", "principal", "staff", "head of", " head ", "manager", "vedúci", "hlavný",
    ]),
    ("Senior", ["senior"]),
    ("Junior", ["junior", "trainee", "absolvent", "stáž", "intern"]),
]
TITLE_SENIORITY_DEFAULT = "Mid"

# Keywords that mark a listing title as an IT job (roles, stack, domains and
# Slovak terms). Any single occurrence is enough.
IT_JOB_KEYWORDS = [
    # roles
    "developer", "engineer", "software", "architect", "analyst", "tester", " qa ",
    "devops", " sre ", "tech lead",
    # stack
    "python", "java", "javascript", "typescript", "golang", "ruby", "rust", "swift",
    "react", "angular", "vue", " php",
    # domains
    "backend", "back-end", "frontend", "front-end", "fullstack", "full-stack", "mobile",
    " ios ", "android", "cloud", "security", "database", " dba ", "infrastructure",
    "platform", "network", "sysadmin", "it support", "data",
    # Slovak terms
    "programátor", "vývojár", "analytik", "administrátor", "správca", "technik",
]

# Survey experience codes and the seniority tier each maps to.
EXPERIENCE_TIERS = [("EN", "Junior"), ("MI", "Mid"), ("SE", "Senior"), ("EX", "Staff / Lead")]
UNKNOWN_TIER = "Unknown"

# Tier sort order used by the published KPI table; any other tier sorts as 9.
TIER_ORDER = {"Junior": 1, "Mid": 2, "Senior": 3, "Staff / Lead": 4}

# Accepted values checked by the quality suite.
ACCEPTED_SALARY_PERIODS = ["monthly", "hourly"]
ACCEPTED_TIERS = ["Junior", "Mid", "Senior", "Staff / Lead", "Unknown"]

# Display labels of the seniority dimension, in display order (en dashes).
SENIORITY_DIMENSION = [
    ("Junior", 1, "0–2 yrs"),
    ("Mid", 2, "3–5 yrs"),
    ("Senior", 3, "6–9 yrs"),
    ("Staff / Lead", 4, "10+ yrs"),
    ("Unknown", 9, "Not reported"),
]


def flat_rules(rules):
    """Expand (label, [substrings]) groups into ordered (substring, label) pairs."""
    return [(s, label) for label, subs in rules for s in subs]


def sql_first_match(expr, rules, default):
    """Render an ordered rule list as a SQL CASE over an already lower-cased expression."""
    parts = ["CASE"]
    for sub, label in flat_rules(rules):
        parts.append(f" WHEN strpos({expr}, {sql_literal(sub)}) > 0 THEN {sql_literal(label)}")
    parts.append(f" ELSE {sql_literal(default)} END")
    return "".join(parts)


def sql_any_match(expr, keywords):
    """Render a keyword list as a SQL predicate that is true when any keyword occurs."""
    ors = " OR ".join(f"strpos({expr}, {sql_literal(k)}) > 0" for k in keywords)
    return f"coalesce(({ors}), false)"


def sql_literal(text):
    return "'" + text.replace("'", "''") + "'"

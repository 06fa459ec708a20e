"""Personal data in texts: fixed patterns, and credentials that weak labelers agree on."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns by kind, in the order of the result. A match begins where a run of its first characters begins or where the
#: last match ended, which finds the same matches as trying every character, in one pass over the text.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that each kind's matches hold; most texts are passed over by it.
TELLTALE = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = [*BASE_PATTERNS, "secret"]

#: Long runs of key characters that may be credentials.
CANDIDATE = r"(?:\G|(?<![A-Za-z0-9_-]))[A-Za-z0-9_-]{16,}+"
#: Characters before a candidate that the context labeler reads.
CONTEXT_CHARS = 32
#: What the labelers look for: shapes of keys and of plain words or numbers, known beginnings of keys and placeholders,
#: and words before a key or before a checksum.
KEY_SHAPE, PLAIN_SHAPE = r"^(?=.*[0-9])(?=.*[A-Za-z])(?:[0-9a-f]{32,}|[A-Za-z0-9_-]{24,})$", r"^(?:[0-9_-]+|[A-Za-z_-]+)$"
KEY_STARTS, PLACEHOLDERS = r"^(?:ghp_|gho_|sk-|sk_live_|pk_live_|AKIA|AIza|xox[abp]-|glpat-|eyJ)", r"(?i)example|sample|dummy|placeholder|x{6}|0{8}|12345678"
BEFORE_KEYS, BEFORE_OTHERS = r"(?i)(?:token|secret|passw(?:or)?d|api.?key|auth|credential)\W{1,6}$", r"(?i)(?:commit|revision|checksum|sha-?\d*|md5|digest|isbn)\W{1,6}$"
LABELERS = ["shape", "gazetteer", "context"]


def running_ends(pairs: Column, begin: Column) -> Column:
    """Where each match ends, if the text before the first pair starts at `begin`."""
    return F.aggregate(
        pairs,
        F.array(begin),
        lambda ends, pair: F.concat(ends, F.array(F.element_at(ends, -1) + F.length(pair["before"]) + F.length(pair["found"]))),
    )


def matches(text: Column, pattern: str) -> Column:
    """Every match as (start, end, found, before): code points, end exclusive, and the text since the last match.

    Matches are added up in groups of about the square root of their number, since adding to an array copies it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("before"))

    def place(pairs: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        groups = F.transform(F.sequence(F.lit(1), F.size(pairs), size), lambda first: F.slice(pairs, first, size))
        lengths = F.transform(groups, lambda g: F.aggregate(g, F.lit(0), lambda n, pair: n + F.length(pair["before"]) + F.length(pair["found"])))
        begins = F.aggregate(lengths, F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))
        ends = F.flatten(F.zip_with(groups, F.slice(begins, 1, F.size(groups)), lambda g, begin: F.slice(running_ends(g, begin), 2, F.size(g))))
        return F.zip_with(
            pairs,
            ends,
            lambda pair, end: F.struct((end - F.length(pair["found"])).alias("start"), end.alias("end"), pair["found"].alias("found"), pair["before"].alias("before")),
        )

    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    held = F.slice(pairs, 1, F.size(found))
    return F.when(F.size(found) > 0, F.element_at(F.transform(F.array(held), place), 1)).otherwise(none)


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit at the end of a digit string is right."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + doubled

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def as_spans(kind: str, found: Column) -> Column:
    """Matches as (start, order, end, kind), which sort by start and then by kind."""
    order = KINDS.index(kind)
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("place"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def base_spans(text: Column, kind: str) -> Column:
    found = F.filter(matches(text, BASE_PATTERNS[kind]), lambda m: is_valid(kind, m["found"]))
    worth = text.rlike("[0-9]") if kind != "email" else F.lit(True)
    worth = worth & F.contains(text, F.lit(TELLTALE[kind])) if TELLTALE[kind] else worth
    return F.when(worth, as_spans(kind, found)).otherwise(F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>"))


def votes(match: Column) -> list[Column]:
    """Each labeler's vote on a candidate: 1 for a credential, -1 against, 0 for neither."""
    found, before = match["found"], F.right(match["before"], F.lit(CONTEXT_CHARS))
    rules = [(found, KEY_SHAPE, PLAIN_SHAPE), (found, KEY_STARTS, PLACEHOLDERS), (before, BEFORE_KEYS, BEFORE_OTHERS)]
    return [F.when(read.rlike(against), -1).when(read.rlike(wanted), 1).otherwise(0) for read, wanted, against in rules]


def candidates(text: Column) -> Column:
    """Possible credentials with their votes; only texts with a digit hold any."""
    found = F.filter(matches(text, CANDIDATE), lambda m: m["found"].rlike("[0-9]"))
    voted = F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.array(*votes(m), F.when(m["end"] - m["start"] >= 32, 1).otherwise(0)).alias("signs"))
    )
    return F.when(text.rlike("[0-9]"), voted)


def reliable_labels(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over vote patterns: the probability that each pattern marks a credential.

    Starts from the majority of votes; each round estimates how often every labeler votes which way on credentials and
    on other strings, and weighs the patterns anew by that. Counts start at one, so that no vote is ever certain.
    """
    likely = {p: 1 / (1 + math.exp(-2 * sum(p[: len(LABELERS)]))) for p in counts}
    for _ in range(rounds):
        share = {True: 1.0, False: 1.0}
        seen = {(i, vote, kind): 1.0 for i in range(len(LABELERS)) for vote in (-1, 0, 1) for kind in (True, False)}
        for pattern, n in counts.items():
            for kind in (True, False):
                weight = n * (likely[pattern] if kind else 1 - likely[pattern])
                share[kind] += weight
                for i in range(len(LABELERS)):
                    seen[i, pattern[i], kind] += weight
        for pattern in counts:
            odds = {k: math.log(share[k]) + sum(math.log(seen[i, pattern[i], k] / (share[k] + 2)) for i in range(len(LABELERS))) for k in share}
            likely[pattern] = 1 / (1 + math.exp(max(-500, min(500, odds[False] - odds[True]))))
    return likely


def fit_span_classifier(counts: dict[tuple[int, ...], int], likely: dict[tuple[int, ...], float], steps: int = 2000) -> list[float]:
    """Logistic regression of those probabilities on the signs of a span: a weight for each, and the constant."""
    total, weights = sum(counts.values()), [0.0] * (len(LABELERS) + 2)
    for _ in range(steps):
        slope = [0.0] * len(weights)
        for pattern, n in counts.items():
            signs = (*pattern, 1)
            error = likely[pattern] - 1 / (1 + math.exp(-sum(w * s for w, s in zip(weights, signs, strict=True))))
            slope = [g + n / total * error * s for g, s in zip(slope, signs, strict=True)]
        weights = [w + 0.5 * (g - 0.001 * w) for w, g in zip(weights, slope, strict=True)]
    return weights


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, counts by kind, base_sha256 and spans of the personal data in every document of `docs` (doc_id, text).

    E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern and checked (parts of an address
    up to 255, card numbers by their check digit, 10 to 15 digits in a phone number). Credentials are long key-like
    strings: labelers for shape, known beginnings and context vote on all of them in `docs`, the votes' reliabilities
    are estimated, and a classifier trained on the result decides. `spans` lists all as kind:start:end in code points,
    end exclusive, ordered by start and kind; base_sha256 is the digest of that list without credentials. Null and
    empty texts have no spans; repeated rows are searched each; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    signs = docs.select(F.explode(candidates(text)["signs"]).alias("signs")).groupBy("signs").count()
    counts = {tuple(row.signs): row["count"] for row in signs.collect()}
    *weights, constant = fit_span_classifier(counts, reliable_labels(counts)) if counts else [0.0] * len(LABELERS) + [0.0, -1.0]

    def is_secret(match: Column) -> Column:
        return sum((match["signs"][i] * weight for i, weight in enumerate(weights)), F.lit(constant)) > 0

    secrets = F.coalesce(as_spans("secret", F.filter(candidates(text), is_secret)), F.array())
    found = docs.select("doc_id", *(base_spans(text, kind).alias(kind) for kind in BASE_PATTERNS), secrets.alias("secret"))
    base = F.array_sort(F.concat(*BASE_PATTERNS))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat(*KINDS))).alias("spans"),
    )

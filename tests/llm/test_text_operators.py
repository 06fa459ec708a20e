"""Text operators against brute force, exact round trips and held-out labels, on small made-up tables with odd rows."""

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from wagescope.llm import byte_bpe, chat_format, decontaminate, line_dedup, near_duplicates, personal_data, quality, token_counts, top_k, toxicity
from wagescope.llm.pretokens import SPLIT_PATTERN

SENTENCE = "the quick brown fox jumps over the lazy dog while nine other animals watch from behind an old wooden fence"
#: Made-up texts: copies, near copies, nulls, blanks, control strings, long runs of one letter and repeated rows.
TEXTS = [
    SENTENCE,
    SENTENCE,
    SENTENCE.replace("nine", "ten"),
    SENTENCE.upper() + " Éa",
    None,
    "",
    " \n\t ",
    "one",
    "one",
    "<|endoftext|> it's 1234   \n\n x",
    "a" * 3000 + " " + "=-" * 200,
    "Mail a@b.co.uk or x_y@z.org, call +1 (212) 555-0147, from 10.0.0.1 or 300.1.1.1, card 4111 1111 1111 1111.",
    f"first line\n{SENTENCE}\nlast line of four words",
    "日本語 é\U0001f600 " * 50,
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with an extra column whose name clashes with one that operators use themselves."""
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, words string")


def low(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_token_counts_equal_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = by_id(token_counts.token_counts(spark, docs, path))
    assert [found[i].n_tokens for i in range(len(TEXTS))] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]


def test_encoding_equals_the_library_and_decodes(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    found = by_id(byte_bpe.encode_and_decode(spark, docs, path))
    for i, text in enumerate(TEXTS):
        assert found[i].token_ids == library.encode_ordinary(text or "")
        assert found[i].decoded == (text or "")
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_very_long_runs_are_encoded(spark):
    # Made-up runs without a break: random letters, one letter and characters of several bytes.
    random = np.random.RandomState(4)
    texts = ["".join(random.choice(list(letters), 100_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "a", "日本語中国人é")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    found = by_id(byte_bpe.encode_and_decode(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path))
    for i, text in enumerate(texts):
        assert found[i].token_ids == library.encode_ordinary(text) and found[i].decoded == text


def shingles(text, size):
    words = re.findall("[^ \t-\r]+", low(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    sets = [shingles(text, 3) for text in TEXTS]
    root = list(range(len(TEXTS)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 60 * len(one | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    found = by_id(near_duplicates.near_duplicates(docs, 3, 60))
    assert [found[i].component_id for i in range(len(TEXTS))] == root
    assert [found[i].n_shingles for i in range(len(TEXTS))] == [len(s) for s in sets]


def test_all_members_of_a_large_group_are_linked(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join(words[: i % 150] + [f"new{i}"] + words[i % 150 + 1 :])) for i in range(600)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string"), 3, 95)
    assert found.where("kept").count() == 1


def test_line_dedup_equals_brute_force(docs):
    lines = [(i, n, frozenset(re.findall("[^ \t-\r]+", line))) for i, t in enumerate(TEXTS) if t is not None for n, line in enumerate(t.split("\n"))]
    expected = {i: [] for i in range(len(TEXTS))}
    for place, (i, n, words) in enumerate(lines):
        if words and any(len(words & other) >= 0.8 * len(words | other) for _, _, other in lines[:place]):
            expected[i].append(n)
    assert {i: row.removed for i, row in by_id(line_dedup.repeated_lines(docs)).items()} == expected
    cut = by_id(line_dedup.without_repeated_lines(docs))
    assert cut[12].text == "first line\nlast line of four words" and cut[12].words == "clash"
    assert 1 not in cut and 4 in cut and 6 in cut


def test_copies_with_blank_lines_leave_no_empty_documents(spark):
    text = "one two three\n\n\t\r\n \nfour five six"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "\n\n")], "doc_id bigint, text string")
    assert {i: row.text for i, row in by_id(line_dedup.without_repeated_lines(docs)).items()} == {1: text, 3: "\n\n"}


def test_texts_of_many_lines_are_cut_once(spark):
    # Made-up texts of 100,000 lines, of which the second repeats every other line of the first.
    lines = [f"{n} is followed by {n + 1}" for n in range(100_000)]
    repeating = [line if n % 2 else f"not {n}" for n, line in enumerate(lines)]
    docs = spark.createDataFrame([(1, "\n".join(lines), 5), (2, "\n".join(repeating), 5)], "doc_id bigint, text string, removed int")
    found = by_id(line_dedup.without_repeated_lines(docs))
    assert found[1].text == "\n".join(lines) and found[2].text == "\n".join(repeating[::2]) and found[2].removed == 5


@pytest.mark.parametrize("size", [20, 260])
def test_line_dedup_of_lines_that_drift_apart(spark, size):
    # Made-up lines: each changes a few words of the one before, so that late ones resemble each other but not the first.
    lines = [[f"w{n}" for n in range(size)]]
    for step in range(1, 30):
        changed = {(step * 7 + k) % size for k in range(size // 12 + size // 8 * (step % 3 == 0))}
        lines.append([f"s{step}x{n}" if n in changed else word for n, word in enumerate(lines[-1])])
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    sets = [set(line) for line in lines]
    expected = {i for i, one in enumerate(sets) if any(len(one & other) >= 0.8 * len(one | other) for other in sets[:i])}
    assert 0 < len(expected) < len(lines) - 1
    assert {row.doc_id for row in line_dedup.repeated_lines(docs).where("n_removed > 0").collect()} == expected


def test_possible_repeats_are_found_in_one_shuffle_of_words(spark):
    # Made-up lines: near copies of one line, each with a word of its own, and as many lines like no other.
    copies = [(i, " ".join([f"own{i}", *(f"w{n}" for n in range(30))])) for i in range(60)]
    docs = spark.createDataFrame(copies + [(100 + i, f"a{i} b{i} c{i} d{i}") for i in range(60)], "doc_id long, text string")
    held = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in held}
    try:
        for name, value in held.items():
            spark.conf.set(name, value)
        lines = line_dedup.outlines(line_dedup.numbered_lines(docs), line_dedup.rarity_table(docs), 0.8)
        found = line_dedup.first_candidates(lines, 0.8)
        plan = found._jdf.queryExecution().executedPlan().toString()
        pairs = found.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(word" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 1
    assert {row.late.doc_id for row in pairs} == set(range(1, 60))
    assert len(pairs) < 3 * 60 and all(row.early.doc_id < row.late.doc_id for row in pairs if row.early)


def test_benchmark_passages_are_found(spark, docs):
    items = [(1, SENTENCE), (2, "Lazy, DOG"), (3, None), (4, ""), (10, SENTENCE + " and more")]
    found = by_id(decontaminate.benchmark_overlap(docs, spark.createDataFrame(items, "item_id bigint, text string")))
    assert (found[0].n_words, found[0].n_hit, found[0].n_items) == (20, 20, 3)
    assert found[0].items_sha256 == hashlib.sha256(b"1,10,2").hexdigest()
    assert found[3].n_hit == 20 and found[3].n_words == 21
    assert not found[4].contaminated and found[4].n_words == 0 and not found[9].contaminated


def test_benchmark_overlap_equals_brute_force(spark):
    # Made-up texts of few different words, so that passages repeat, overlap and return with the same smallest hash.
    random = np.random.RandomState(5)
    texts = [" ".join(f"w{n}" for n in random.randint(0, 3, size)) for size in random.randint(0, 80, 60)] + [None, "", "W1 w2"]
    tests = [" ".join(f"w{n}" for n in random.randint(0, 3, size)) for size in (1, 4, 9, 10, 11, 14, 30)] + [None, "..."]
    split = [re.findall("[a-z0-9]+", low(text or "")) for text in texts]
    passages = {}
    for item, test in enumerate(tests[1:], 1):
        parts = low(test or "").split() if test != "..." else []
        for start in range(max(len(parts) - 9, min(len(parts), 1))):
            passages.setdefault(tuple(parts[start : start + 10]), set()).add(item)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id bigint, text string, start int, span int")
    found = by_id(decontaminate.benchmark_overlap(docs, spark.createDataFrame(list(enumerate(tests))[1:], "item_id bigint, text string")))
    for i, parts in enumerate(split):
        hits = [(a, b) for a in range(len(parts)) for b in range(a + 1, min(a + 10, len(parts)) + 1) if tuple(parts[a:b]) in passages]
        items = sorted({str(item) for a, b in hits for item in passages[tuple(parts[a:b])]})
        assert (found[i].n_words, found[i].n_hit) == (len(parts), len({n for a, b in hits for n in range(a, b)}))
        assert found[i].items_sha256 == hashlib.sha256(",".join(items).encode()).hexdigest()
    assert any(row.contaminated for row in found.values()) and not all(row.contaminated for row in found.values())


def test_personal_data(docs):
    found = by_id(personal_data.personal_data(docs))
    text, row = TEXTS[11], found[11]
    kinds = [s.split(":") for s in row.spans.split(",")]
    assert [(kind, text[int(a) : int(b)]) for kind, a, b in kinds] == [
        ("email", "a@b.co.uk"), ("email", "x_y@z.org"), ("phone", "+1 (212) 555-0147"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
    ]
    assert found[4].spans == "" and found[10].n_card == 0


def test_personal_data_among_many_numbers(spark):
    # A made-up text of 100,000 numbers with an address after every thousandth.
    parts = [f"{n} no" if n % 1000 else f"{n} u{n}@example.org" for n in range(100_000)]
    text = "\n".join(parts)
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    expected = ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(r"u\d+@example\.org", text))
    assert row.spans == expected and row.n_email == 100 and row.n_card == 0


def test_top_k_equals_brute_force(spark):
    random = np.random.RandomState(3)
    vectors = random.normal(size=(500, 16)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 16), (1002, [float("nan")] * 16), (1003, []), (1050, [1.0, 2.0])]
    found = top_k.best_matches(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole, expected = np.floor(256 * vectors), []
    for q in range(0, 500, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(500) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_top_k_of_repeated_queries(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0])] + [(i, [float(i), float(-i)]) for i in range(1, 9)]
    found = top_k.best_matches(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0)
    best = [(rank, vec_id) for rank, vec_id in enumerate(range(8, 3, -1), 1)] + [(rank, rank) for rank in range(1, 6)]
    assert sorted((row["rank"], row.vec_id) for row in found.collect()) == sorted(best)


def test_chats_read_back(spark):
    # Made-up turns with control strings, a missing role, a missing text and two turns of one number.
    rows = [(1, 0, "user", r"[INST] \5b; </s>"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 1, None, "x"), (2, 1, "tool", None), (2, 2, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {row.conv_id: row for row in chat_format.read_back(chat_format.format_chats(turns)).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in rows if conv == 1)
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(rows[1][3].encode()).hexdigest()
    assert found[1].valid_order and not found[2].valid_order and found[2].n_turns == 3


@pytest.mark.parametrize(("score", "label", "least"), [(quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_classifiers_are_right_on_held_out_labels(spark, sf001, score, label, least):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = score(spark.read.parquet(f"{sf001}/documents.parquet"), labels).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


def test_rare_toxic_labels_are_learned_from(spark):
    # Made-up texts: one in a hundred insults the reader. Most labels belong to documents that are not in the table.
    random = np.random.RandomState(9)
    insults = ["stupid", "idiot", "filthy", "worthless", "moron"]
    texts = []
    for i in range(4000):
        words = [f"word{n}" for n in random.randint(0, 300, 25)]
        texts.append((i, " ".join(words if i % 100 else [w for pair in zip(words[:12], ["you", *insults] * 2) for w in pair])))
    labels = spark.range(40_000).select(F.col("id").alias("doc_id"), (F.col("id") % 100 == 0).cast("int").alias("toxic"))
    found = toxicity.toxicity_scores(spark.createDataFrame(texts, "doc_id bigint, text string"), labels, rows=400)
    assert {row.doc_id for row in found.where("predicted = 1").collect()} == set(range(0, 4000, 100))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert line_dedup.repeated_lines(none).count() == 0
    assert personal_data.personal_data(none).count() == 0
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert byte_bpe.encode_and_decode(spark, none, ranks).count() == 0
    assert decontaminate.benchmark_overlap(docs, items).where("contaminated").count() == 0
    assert quality.quality_scores(docs, labels).where("score = 0.5").count() == len(TEXTS)
    assert toxicity.toxicity_scores(docs, labels).where("score = 0").count() == len(TEXTS)
    assert top_k.best_matches(spark.createDataFrame([], "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0).count() == 0

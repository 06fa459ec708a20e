"""Packing, periodic runs and clustering against brute force, on small made-up tables with odd rows."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wagescope.llm import clusters, packing, periodic_runs

random = np.random.RandomState(11)


def said(n, vocabulary=500):
    return " ".join(f"w{i}" for i in random.randint(0, vocabulary, n))


#: Made-up texts: null, blank, very long, control strings, repeated rows and rows without an id.
TEXTS = [(i, said(random.randint(1, 900))) for i in range(120)]
TEXTS += [(200, None), (201, ""), (202, " \n\t "), (203, said(30_000)), (204, "<|endoftext|> it's 12 \n\n x"), (205, "x"), (205, "x"), (None, "y z")]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with extra columns whose names clash with those that operators use themselves."""
    rows = [(i, text, "clash", 0) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, tokens string, row int").repartition(3)


def test_packed_sequences_hold_every_token_once(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.packed(spark, docs, path).collect()
    sequences, texts = {}, {}
    for p in pieces:
        assert len(p.tokens) == 4 * p.length > 0
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault(p.doc_id, []).append((p.start, p.tokens))
    lengths = []
    for spans in sequences.values():
        spans.sort()
        assert [offset for offset, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        lengths.append(sum(n for _, n in spans))
    assert all(n == 1024 or n < 1024 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 1024 for n in lengths) <= 3 * 10
    for doc, text in TEXTS:
        if doc != 205:
            ids = np.frombuffer(b"".join(tokens for _, tokens in sorted(texts[doc])), "<u4").tolist()
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    assert sum(len(tokens) for _, tokens in texts[205]) == 4 * 4
    assert packing.packed(spark, docs.limit(0), path).count() == 0


def test_packing_balances_attention_cost():
    # Two long pieces and many short ones: the long ones part, and the short ones even out the cost.
    lengths = [900, 900, *[50] * 23, 122]
    packer = packing.Packer(1000, 100, 7)
    placed = list(packer.add([packing.Piece(i, n, 0, np.zeros(n, np.uint32)) for i, n in enumerate(lengths)]))
    cost = {}
    for piece, sequence, _ in placed:
        n = len(piece.tokens)
        cost[sequence] = cost.get(sequence, 0) + n + n * n / 600
    assert sorted(cost) == [7, 8, 9]
    assert {s for p, s, _ in placed if len(p.tokens) == 900} == {7, 8}
    assert sum(len(p.tokens) for p, _, _ in placed) == 3000 and sum(len(p.tokens) for p in packer.waiting) == sum(lengths) - 3000


def test_blanks_beyond_the_fast_library_are_encoded(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, " " * 2_000_000 + "x")], "doc_id bigint, text string")
    wanted = len(Tokenizer.from_file(path).encode(" " * 2_000_000 + "x", add_special_tokens=False).ids) + 1
    assert packing.packed(spark, docs, path).agg(F.sum("length")).first()[0] == wanted


def runs_by_brute_force(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        equal = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((start, q, length) for (start, length), q in found.items())


def looping_texts():
    yield None
    yield " \n "
    yield "a " * 23
    yield "\ta " * 24
    yield "a b " * 600 + "a c " * 300
    yield from (text for _, text in TEXTS[:20])
    for _ in range(60):
        # Made-up loops of words from a small vocabulary, some with a flaw, some nested in longer loops.
        words = []
        for _ in range(random.randint(1, 5)):
            loop = random.randint(0, random.choice([2, 3, 50]), random.randint(1, 60)).tolist() * random.randint(1, 9)
            if random.rand() < 0.3:
                loop[random.randint(len(loop))] = 99
            words += loop * random.randint(1, 4)
        yield "\n".join(map(str, words))


def test_runs_equal_brute_force(spark):
    texts = list(looping_texts())
    ids = [None if i == 7 else i // 2 * 2 for i in range(len(texts))]
    rows = [(i, text, 1) for i, text in zip(ids, texts)]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs int").repartition(4))
    wanted, total = [], 0
    for i, text in zip(ids, texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        runs = runs_by_brute_force(words)
        total += len(runs)
        dropped = {w for start, q, length in runs for w in range(start + q, start + length)}
        wanted.append((str(i), runs, " ".join(w for n, w in enumerate(words) if n not in dropped)))
    assert total > 100
    assert sorted((str(r.doc_id), [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()) == sorted(wanted)


def test_run_summary(spark):
    docs = spark.createDataFrame([(1, "x " * 30 + "a b " * 50), (2, "once")], "doc_id bigint, text string")
    found = {row.doc_id: row for row in periodic_runs.run_summary(periodic_runs.periodic_runs(docs)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:6] == (2, 30, 100, 2, 50000)
    assert found[1].runs_sha256 == digest("0,30,1\n30,100,2\n") and found[1].collapsed_sha256 == digest("x a b")
    assert tuple(found[2]) == (2, 0, None, None, None, None, digest(""), digest("once"))
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_a_very_long_loop_is_searched_in_tiles(spark):
    # Made-up text of 200,000 words that loops with a long and, inside it, a short period.
    loop = ["a"] * 40 + [f"w{i}" for i in range(20_000)]
    docs = spark.createDataFrame([(1, " ".join(loop * 10))], "doc_id bigint, text string")
    runs = periodic_runs.periodic_runs(docs).first().runs
    assert [tuple(run) for run in runs if run.period > 1] == [(0, 20_040, 200_400)]
    assert [tuple(run) for run in runs if run.period == 1] == [(i * 20_040, 1, 40) for i in range(10)]


def test_tiles_of_a_long_loop_are_handed_on_in_small_batches():
    # A made-up menu that repeats all through a long text, so that every boundary of every octave has a tile.
    text = "home news shop " * 20_000
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["row", "text"])
    sizes = [len(tiles.column(4).flatten()) for tiles in periodic_runs.tiles(iter([batch]))]
    assert sum(sizes) > 3_000_000 and max(sizes) < periodic_runs.TILE_WORDS + 60_000


def test_clusters_equal_brute_force(spark):
    # Made-up vectors with few different components, so that many distances tie, and rows that take no part.
    vectors = (random.randint(-3, 4, (400, 64)) / 8).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(5, vectors[5]), (None, vectors[6])]
    odd = [(900, None), (901, []), (902, [None] * 64), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [1.0] * 63)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id bigint, embedding array<float>, cluster string")
    whole = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in rows]
    order = sorted((r for r in whole if r[0] is not None), key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    points = [v for _, v in order[:16]]

    def assign():
        return [min((int(((v - p) ** 2).sum()), c) for c, p in enumerate(points)) for _, v in whole]

    for _ in range(3):
        nearest = assign()
        for c in range(16):
            own = [v for (_, v), (_, at) in zip(whole, nearest) if at == c]
            points[c] = np.sum(own, 0) // len(own) if own else points[c]
    nearest = assign()
    wanted = [
        (str(i), c, d, sum(e for e, at in nearest if at == c), sum(e for e, _ in nearest), hashlib.sha256(",".join(map(str, points[c])).encode()).hexdigest())
        for (i, _), (d, c) in zip(whole, nearest)
    ]
    found = clusters.clustered(frame).collect()
    assert sorted((str(r.vec_id), *r[1:]) for r in found) == sorted(wanted)
    assert clusters.clustered(frame.limit(0)).count() == 0
    assert {r.distance for r in clusters.clustered(frame.where("vec_id < 3")).collect()} == {0}

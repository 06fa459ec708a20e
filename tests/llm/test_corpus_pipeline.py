"""The corpus pipeline on small made-up tables whose documents lack ids or share them."""

import hashlib

import numpy as np

import corpus_pipeline


def test_every_row_is_judged_by_its_own_text(spark, tmp_path):
    random = np.random.RandomState(5)
    said = lambda: " ".join(f"word{n}" for n in random.randint(0, 400, 30))
    # Made-up texts of poor quality: signs and capitals in place of words.
    poor = lambda: " ".join(f"!!{'XQZ'[n % 3] * 3}{n}$$" for n in random.randint(0, 400, 30))
    labelled = [(i, poor() if i % 2 else said()) for i in range(400)]
    twice, shared, copied, leaked, unnamed = said(), said(), said(), said(), said()
    odd = [
        (1000, twice), (1000, twice), (1001, shared), (1001, poor()), (None, poor()), (None, unnamed),
        (1002, copied), (None, copied + " more"), (None, leaked), (1003, said()),
    ]
    tables = {
        "documents": (labelled + odd, "doc_id bigint, text string"),
        "labels": ([(i, 1 - i % 2) for i in range(400)], "doc_id bigint, quality int"),
        "benchmark": ([(1, " ".join(leaked.split()[5:20]))], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "decoded_sha256").collect()
    wanted = [row for row in labelled if not row[0] % 2] + [(1000, twice), (1001, shared), (None, unnamed), odd[-1]]
    # Rows without an id come first, so theirs is the copy that stays.
    wanted.append((None, copied + " more"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(str, found)) == sorted(f"Row(doc_id={i}, decoded_sha256='{digest(text)}')" for i, text in wanted)

"""Delivered files load into typed raw tables."""

import os
import tempfile
import uuid

import pytest

from wagescope import schemas
from wagescope.sources import loads, published
from wagescope.sources.csv_records import csv_records

# A made-up two-record export: a two-line note with quotes and NA pay, then a stray quote and a comma.
CSV = ('\ufeff"ResponseId","Note","ConvertedCompYearly","Country",'
       '"DevType","WorkExp","Currency","Employment","LanguageHaveWorkedWith"\n'
       '1,"first line\nsecond ""quoted"" line",NA,"N/A",a,5d,,,\n'
       '2,"a ""stray"" quote, then a comma",50000,"Slovakia\tSK",b,5.5,,,\n'
       '3,"",1e5,"",c, 7 ,,,\n')


def _dir():
    return tempfile.mkdtemp(prefix="wagescope-load-")


def test_survey_csv(spark):
    d = _dir()
    with open(os.path.join(d, "export.csv"), "w", encoding="utf-8") as f:
        f.write(CSV)
    table, count = loads.load_survey_csv(spark, d, "2026-02-01T00:00:00Z", f"{d}/raw/{uuid.uuid4().hex}")
    assert count == 3
    rows = sorted(table.collect())
    assert [r.ResponseId for r in rows] == [1, 2, 3]
    assert rows[0].ConvertedCompYearly is None and rows[0].Country is None
    assert rows[1].ConvertedCompYearly == 50000.0 and rows[1].Country == "Slovakia\tSK"
    assert rows[2].ConvertedCompYearly == 100000.0 and rows[2].Country is None
    assert [r.WorkExp for r in rows] == [None, 5.5, 7.0]
    assert table.columns == schemas.SURVEY_RAW.fieldNames()


def test_large_survey_export_is_read_in_parts(spark):
    """Records cut by the blocks of a file, with line breaks, quotes and commas in their texts, stay whole."""
    d = _dir()
    names = [name for name in schemas.SURVEY_RAW.fieldNames() if name != "_bq_loaded_at"]
    # Made-up answers; the fourth kind is longer than several blocks, the fifth has a stray quote in a bare field.
    texts = ['a\nb', '",\n"', '\r\n""\n\n1,2,"x",', 'long\n' * 400, '5" disk', '']
    rows = [(i, texts[i % len(texts)]) for i in range(60)]
    with open(os.path.join(d, "export.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + ",".join(f'"{name}"' for name in names) + "\r\n")
        for i, text in rows:
            quoted = text if text.startswith("5") else '"' + text.replace('"', '""') + '"'
            f.write(",".join([str(i), *([quoted] * (len(names) - 1))]) + "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert csv_records(spark, d).count() == len(rows)
        assert spark.read.text(d).rdd.getNumPartitions() > 20
        found = loads.read_survey_csv(spark, d).select("ResponseId", "DevType", "LanguageHaveWorkedWith").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == [(i, text or None, text or None) for i, text in rows]


def test_survey_export_without_its_id_column_is_refused(spark):
    d = _dir()
    with open(os.path.join(d, "export.csv"), "w", encoding="utf-8") as f:
        f.write(CSV.replace("ResponseId", "Id"))
    with pytest.raises(ValueError, match="ResponseId"):
        loads.read_survey_csv(spark, d)


def test_files_of_one_name_in_two_folders_both_load(spark):
    d = _dir()
    files = []
    for day in ("2026-01-01", "2026-01-02"):
        os.makedirs(f"{d}/{day}")
        files.append(f"{d}/{day}/day 1+é%.json")
        with open(files[-1], "w", encoding="utf-8") as f:
            f.write('{"offer_id": "%s", "_scraped_at": "2026-01-02T06:00:00Z"}\n' % day)
    assert loads.load_listing_json(spark, files[:1], f"{d}/log") == {files[0]: 1}
    assert loads.load_listing_json(spark, files, f"{d}/log") == {files[0]: 1, files[1]: 1}
    assert published.read_appends(spark, f"{d}/log", schemas.LISTING_RAW).count() == 2


def test_listing_json_batches(spark):
    d = _dir()
    files = []
    for name, body in [
        ("b1.json", '{"offer_id": "7", "title": "Dátový analytik", "_scraped_at": "2026-01-02T06:00:00.123456+00:00", "extra": 1}\n'
                    '{"offer_id": null, "title": "X Y", "_scraped_at": "2026-01-02T06:00:00.123456+00:00"}\n'),
        ("b2.json", ""),
        ("b3.json", '{"offer_id": "007", "_scraped_at": "2026-01-03T07:00:00+01:00"}\n'),
    ]:
        path = os.path.join(d, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
        files.append(path)
    target = f"{d}/log"
    counts = loads.load_listing_json(spark, files, target)
    assert counts == dict(zip(files, [2, 0, 1], strict=True))
    again = loads.load_listing_json(spark, files, target)
    assert again == counts
    rows = sorted(published.read_appends(spark, target, schemas.LISTING_RAW).collect(), key=lambda r: str(r.offer_id))
    assert [r.offer_id for r in rows] == ["007", "7", None]
    assert rows[2].title == "X Y"
    assert rows[0]._scraped_at.hour == 6


def test_seed_files(spark):
    d = _dir()
    with open(os.path.join(d, "c.csv"), "w") as f:
        f.write("country_code,country_name,eu_region,eu_member,typical_currency\nSK,Slovakia,Central Europe,true,EUR\n")
    with open(os.path.join(d, "r.csv"), "w") as f:
        f.write("year,eur_to_usd,usd_to_eur\n2025,1.0802,0.9258\n")
    c = loads.load_countries(spark, os.path.join(d, "c.csv")).first()
    r = loads.load_rates(spark, os.path.join(d, "r.csv")).first()
    assert (c.country_code, c.eu_member) == ("SK", True)
    assert (r.year, r.eur_to_usd, r.usd_to_eur) == (2025, 1.0802, 0.9258)

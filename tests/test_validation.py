import pytest
from pyspark.sql import functions as F

from feedledger.operators.validate import InvalidInputError, dedupe_per_pull, type_landed_postings

LANDED = (
    "pull_id bigint, snapshot_date date, line_no bigint, id bigint, title string, category string, "
    "job_type string, url string, company_name string, company_logo string, publication_date string, "
    "candidate_required_location string, salary string, description string, tags array<string>"
)


def landed_row(line, id_, pub, logo="a.png", title="T"):
    return (1, None, line, id_, title, "C", "full_time", "u", "Acme", logo, pub, "USA", "$1", "d", ["x"])


def test_landed_rows_typed_and_rejected(spark):
    df = spark.createDataFrame([
        landed_row(1, 10, "2026-05-03T14:22:10"), landed_row(2, 11, "2026-05-03 14:22:10"),
        landed_row(3, None, "2026-05-03T14:22:10"), landed_row(4, 12, "N/A"), landed_row(5, 13, None),
        landed_row(6, 14, ""),
    ], LANDED)
    v = type_landed_postings(df)
    assert sorted(r.job_id for r in v.valid.collect()) == [10, 11, 13]
    reasons = {r.line_no: r.reason for r in v.rejects.collect()}
    assert reasons == {3: "missing id", 4: "unparseable publication_date", 6: "unparseable publication_date"}
    with pytest.raises(InvalidInputError):
        v.strict()
    # A change of date spelling alone does not change the content digest.
    same = v.valid.where(F.col("job_id").isin(10, 11)).select("meta_hash").collect()
    a = spark.createDataFrame([landed_row(1, 10, "2026-05-03T14:22:10")], LANDED)
    b = spark.createDataFrame([landed_row(1, 10, "2026-05-03 14:22:10")], LANDED)
    assert type_landed_postings(a).valid.collect()[0].meta_hash == type_landed_postings(b).valid.collect()[0].meta_hash
    assert len(same) == 2


def test_dedupe_is_order_independent(spark):
    rows = [landed_row(1, 10, None, logo=None), landed_row(2, 10, None, logo="b.png"),
            landed_row(3, 10, None, logo="a.png"), landed_row(4, 10, None, logo="b.png")]
    for order in (rows, list(reversed(rows))):
        out = dedupe_per_pull(type_landed_postings(spark.createDataFrame(order, LANDED)).valid).collect()
        assert len(out) == 1 and out[0].company_logo == "b.png" and out[0].line_no == 2


# Made-up landed files covering each format and the kinds of damage they can carry.
FILES = [
    ("e.json", 1, "envelope",
     '{"job-count": 3, "jobs": [{"id": 1, "title": "A", "tags": "sql", "source_ref": {"k": 1}},'
     ' {"id": "2", "title": "B", "tags": ["x", null]}, {"id": 2.5}, {"id": "JOB-123"}, 7,'
     ' {"title": "no id"}, {"id": 3, "publication_date": "2026-02-30T10:00:00"}]}'),
    ("a.json", 1, "json_array", '[\n  {"id": 4, "title": "caf\\u00e9"},\n  {"id": 5, "tags": null}\n]'),
    ("n.ndjson", 1, "ndjson", '{"id": 6}\n\n{"id": 7, "title": "trunc\n{"id": 8}'),
    ("bad.json", 1, "json_array", '[{"id": 9}'),
]

"""Report documents: references, redaction, canonical text and the export."""

from __future__ import annotations

import json

import pytest

from tracklake.functions.documents import redact_text
from tracklake.operators import documents

# Made-up documents: the key values are invented placeholders, not secrets.
PARENT = {
    "id": 31,
    "name": "Night shift",
    "api_key": "board-value",
    "is_archived": False,
    "widgets": [
        {"visualization": {"query": {"id": 8, "api_key": "widget-value"}}},
        {"visualization": None},
        {"text": "note"},
        {"visualization": {"query": None}},
        {"visualization": {"query": {"id": 8}}},
        {"visualization": {"query": {"id": 10}}},
        {"visualization": {"query": {"id": 0}}},
    ],
    "user": {"auth": [{"Token": "t", "access_token": "kept", "Token_id": 1}], "PASSWORD": "p"},
}
ARCHIVED = {"id": 10, "is_archived": True, "widgets": [{"visualization": {"query": {"id": 99}}}]}
CHILDREN = {
    "8": {"id": 8, "name": "q8", "query": "select 1", "api_key": "q-key"},
    "10": {"id": 10, "name": "q10", "secret": {"nested": 1}},
    "0": {"id": 0, "name": "q0"},
}


def _frames(spark):
    parents = spark.createDataFrame([("31", json.dumps(PARENT)), ("10", json.dumps(ARCHIVED))], "doc_id string, body string")
    children = spark.createDataFrame([(k, json.dumps(v)) for k, v in CHILDREN.items()], "doc_id string, body string")
    return parents, children


def _keys(value):
    if isinstance(value, dict):
        for k, v in value.items():
            yield k
            yield from _keys(v)
    elif isinstance(value, list):
        for v in value:
            yield from _keys(v)


def test_reference_ids(spark):
    parents, _ = _frames(spark)
    got = sorted(tuple(r) for r in documents.reference_ids(parents).collect())
    assert got == [("10", "99"), ("31", "0"), ("31", "10"), ("31", "8")]
    assert sorted(r.query_id for r in documents.distinct_references(parents).collect()) == ["0", "10", "8"]


def test_dangling_and_missing_children(spark):
    parents, children = _frames(spark)
    assert [tuple(r) for r in documents.dangling_references(parents, children).collect()] == [("10", "99", True)]
    assert sorted(r.doc_id for r in documents.select_referenced(parents, children).collect()) == ["0", "10", "8"]
    with pytest.raises(Exception, match="10"):
        documents.select_referenced(parents, children.filter("doc_id != '10'")).collect()


def test_redaction_at_any_depth_and_idempotent(spark):
    parents, children = _frames(spark)
    for r in documents.redact(documents.all_documents(parents, children)).collect():
        body = json.loads(r.body)
        assert not {k.lower() for k in _keys(body)} & {"api_key", "secret", "token", "password"}
        assert redact_text(r.body) == r.body
    clean = json.loads(redact_text(json.dumps(PARENT)))
    assert clean["user"]["auth"] == [{"access_token": "kept", "Token_id": 1}]


def test_canonical_json(spark):
    doc = '{"b": [1, {"z": 1, "a": "é"}], "a": null, "c": 1.5}'
    df = spark.createDataFrame([("1", doc)], "doc_id string, body string")
    out = documents.canonical(df.withColumn("kind", documents.F.lit("query"))).collect()[0].body
    assert out == json.dumps(json.loads(doc), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_manifest_orders(spark):
    parents, _ = _frames(spark)
    more = parents.unionByName(
        spark.createDataFrame([("8", json.dumps({"id": 8, "is_archived": False, "widgets": []}))], "doc_id string, body string")
    )
    got = [(r.kind, r.position, r.doc_id) for r in documents.manifest(more).orderBy("kind", "position").collect()]
    assert got == [("dashboards", 1, "31"), ("dashboards", 2, "8"), ("queries", 1, "0"), ("queries", 2, "8"), ("queries", 3, "10")]


def test_export_writes_redacted_documents(spark, tmp_path):
    parents, children = _frames(spark)
    exported = documents.export_set(parents, children)
    documents.write_export(exported, documents.manifest(parents), str(tmp_path))
    back = spark.read.json(str(tmp_path / "documents")).collect()
    assert sorted((r.kind, r.doc_id) for r in back) == [("dashboard", "31"), ("query", "0"), ("query", "10"), ("query", "8")]
    text = " ".join(r.body for r in back)
    assert "board-value" not in text and "widget-value" not in text and "q-key" not in text


def test_numbers_and_key_order_are_kept(spark):
    body = '{"\uFF21":1,"\U0001D11E":2,"a":[100000000000000000000.5,1.50,1e400,-0,' + "9" * 50 + ',{"Token":1}],"bad":"\\ud800"}'
    other = '{"a":[100000000000000000000.50,1.5,10E399,0,' + "9" * 50 + ',{"Token":1}],"bad":"\\ud800","\uFF21":1,"\U0001D11E":2}'
    docs = spark.createDataFrame([("query", "1", body), ("query", "2", other), ("query", "3", None)], "kind string, doc_id string, body string")
    redacted = [r.body for r in documents.redact(docs).collect()]
    assert redacted[0] == '{"a":[100000000000000000000.5,1.50,1e400,-0,' + "9" * 50 + ',{}],"bad":"\\ud800","\uFF21":1,"\U0001D11E":2}'
    canonical = [r.body for r in documents.canonical(docs).collect()]
    assert canonical[0] == canonical[1] and canonical[2] is None and '"\uFF21":1,"\U0001D11E":2}' in canonical[0] and "9" * 50 in canonical[0]
    assert json.loads(canonical[0]) == json.loads(body)
    again = documents.canonical(docs.withColumn("body", documents.docfn.canonical_json(docs.body))).collect()
    assert [r.body for r in again] == canonical

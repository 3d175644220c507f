"""Operators on pages, vectors, files and tool calls, against brute force over made-up rows."""

import base64
import gzip
import hashlib
import json
import random

from pyspark.sql import functions as F

from lodgeflow.llm import license_scan, tool_calls, vector_search, warc


def test_archives_survive_records_inside_payloads(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a/", "plain"), (2, "http://b/", "plain"), (3, "http://c/", f"x{inner}y"), (4, None, None),
             (5, "http://e/", f"{inner}{inner}"), (6, "http://f/", "WARC/1.1\r\n"), (7, "http://g/é\r\nX: 1", "é\r\n\r\n"),
             (8, "http://h/", ""), (None, "http://i/", "no id"), (2, "http://b/", "plain")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    found = warc.read_archives(spark, path).collect()
    number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
    assert sorted(str(number(r.record_id)) for r in found) == sorted(str(p[0]) for p in pages)
    html = {p[0]: (p[2] or "").encode() for p in pages}
    for row in found:
        page = number(row.record_id)
        digest = "sha1:" + base64.b32encode(hashlib.sha1(html[page]).digest()).decode()
        assert (row.digest, row.http_length) == (digest, len(html[page]))
        if row.type == "response":
            assert bytes(row.payload) == html[page] and "sha1:" + row.payload_digest == digest
    assert {number(r.record_id): number(r.refers_to) for r in found if r.type == "revisit"} == {1: 2, 4: 8}


def test_archives_end_where_the_chain_breaks(spark, tmp_path):
    record = lambda i: f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    inner = record(5).replace("ok", record(6)).replace("Length: 2", f"Length: {len(record(6))}", 1)
    files = {   # deliberately damaged archives, and the records that are still proven
        "a.warc.gz": (record(1) + "damage" + record(2), [1]), "b.warc": (record(3) + record(4), [3, 4]),
        "c.warc": ("stray" + record(7) + record(8), []), "d.warc": (inner + "damage" + record(9), [5]),
        "e.warc": ((record(10) + record(11)).replace("WARC/1.1", "WARC/1.0"), [10, 11]),
        "f.warc": (record(12) + record(13)[:-3], [12, 13]), "g.warc": (record(14) + record(15)[:-5], [14]), "h.warc": ("", [])}
    for name, (text, _) in files.items():
        (tmp_path / name).write_bytes(gzip.compress(text.encode()) if name.endswith("gz") else text.encode())
    read = lambda path: sorted(int(r.record_id[10:-1]) for r in warc.read_archives(spark, path).collect())
    assert read(str(tmp_path)) == sorted(i for _, proven in files.values() for i in proven)
    for name in "acde":   # a file's records don't depend on the files beside it
        path = next(p for p in files if p.startswith(name))
        assert read(str(tmp_path / path)) == files[path][1]


def test_vector_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 0.2) for _ in range(12)] for i in range(400)}
    vectors |= {400 + i: vectors[0] for i in range(20)}   # ties
    odd = [(900, None), (950, [0.1, None]), (1000, [float("nan")] * 12), (1050, [float("inf")] * 12), (None, [0.1] * 12)]
    monkeypatch.setattr(vector_search, "CANDIDATES", 100)
    frame = spark.createDataFrame([*vectors.items(), *odd, (50, vectors[50])], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()
    import numpy as np
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    want = []
    for q in range(0, 420, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == want


def test_licences_are_found_and_inherited(spark):
    files = spark.createDataFrame([
        (1, "p/LICENSE", "Released under the MIT License."), (2, "p/src/a.py", "x = 1"),
        (3, "p/src/deep/b.py", "text\nLicensed under the Apache License, Version 2.0.\nmore"),
        (4, "p/lib/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (5, "p/lib/x/y/c.py", None), (6, "q/d.py", "You need a license to drive."), (7, None, ""), (8, "e.py", "")],
        "file_id long, path string, text string")
    found = {r.file_id: (r.license, r.inherited_from) for r in license_scan.scan_licenses(files).collect()}
    assert found == {1: ("MIT", None), 2: ("MIT", "p"), 3: ("Apache-2.0", None), 4: ("GPL-3.0", None),
                     5: ("GPL-3.0", "p/lib"), 6: (None, None), 7: (None, None), 8: (None, None)}


def test_tool_calls_are_linked_checked_and_ordered(spark):
    schemas = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"],
                        "additionalProperties": False}}
    call = lambda i, arguments, name="find": (i, name, arguments)
    rows = [   # made-up calls
        (1, 0, "assistant", None, [call("b", '{"q": "$result:a"}'), call("a", '{"q":"x", "n": 2}')], None),
        (1, 1, "tool", "found", None, "a"), (1, 2, "tool", "again", None, "a"), (1, 3, "tool", "lost", None, "zz"),
        (2, 0, "assistant", "t", [call("a", '{"n": "2", "z": 1}'), call("c", "no json"), call("d", "{}", "other"),
                                  call(None, "{}")], None),
        (3, 0, "assistant", "t", [call("a", '{"q":"$result:b"}'), call("b", '{"q":"$result:a"}')], None), (4, 0, "user", "t", None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                  "calls array<struct<id: string, name: string, arguments: string>>, call_id string")
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(frame, schemas).collect()}
    assert len(found) == 8 and found[2, None].errors == ["no call id", "missing q"] and found[2, None].result_turn is None
    assert (found[1, "a"].round, found[1, "b"].round, found[3, "a"].round) == (0, 1, None)
    assert found[1, "a"].json == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"found"}'
    assert json.loads(found[2, "c"].json)["arguments"] == "no json"
    assert found[1, "a"].errors == found[1, "b"].errors == []
    assert found[2, "a"].errors == ["missing q", "n is not of type integer", "unexpected z"]
    assert found[2, "c"].errors == ["arguments are not an object"] and found[2, "d"].errors == ["unknown tool other"]


CALLS = ("conv_id long, turn long, role string, text string, "
         "calls array<struct<id: string, name: string, arguments: string>>, call_id string")


def _valid(value, schema) -> bool:
    """A plain reading of JSON Schema for the words that are supported."""
    if isinstance(schema, bool):
        return schema
    kinds = {"string": str, "boolean": bool, "array": list, "object": dict, "null": type(None)}
    is_a = lambda kind: (isinstance(value, kinds[kind]) if kind in kinds else not isinstance(value, bool) and isinstance(
        value, int if kind == "integer" else (int, float)))
    types = schema.get("type")
    if types and not any(map(is_a, [types] if isinstance(types, str) else types)):
        return False
    if "enum" in schema and not any(value == v and type(value) is type(v) for v in schema["enum"]):
        return False
    if isinstance(value, dict):
        named, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        return all(key in value for key in schema.get("required", [])) and all(
            _valid(v, named.get(key, others)) for key, v in value.items())
    return not isinstance(value, list) or all(_valid(v, schema.get("items", True)) for v in value)


def test_arguments_are_judged_as_by_json_schema(spark):
    schemas = {
        "kinds": {"properties": {"a": {"type": ["integer", "null"]}, "b": {"enum": ["x", 1, None]}, "c": {}}, "required": ["a"]},
        "nested": {"properties": {"a": {"type": "object", "properties": {"b": {"type": "array", "items": {
            "type": "object", "properties": {"c": {"type": "number"}}, "required": ["c"]}}}, "additionalProperties": False}}},
        "others": {"properties": {"a": {"type": "string", "enum": ["x", "y"]}}, "additionalProperties": {"type": "boolean"}},
        "closed": {"additionalProperties": False}, "open": {}}
    rng = random.Random(4)

    def value(depth):
        plain = [None, 1, 1.5, True, "x", "y", ""]
        if depth == 0 or rng.random() < 0.4:
            return rng.choice(plain)
        return ([value(depth - 1) for _ in range(rng.randint(0, 2))] if rng.random() < 0.3 else
                {key: value(depth - 1) for key in rng.sample("abc", rng.randint(0, 3))})

    given = [(rng.choice([*schemas]), {key: value(3) for key in rng.sample("abcd", rng.randint(0, 3))}) for _ in range(600)]
    given += [("nested", {"a": {"b": [{"c": 1}, {"c": 2.5}]}}), ("nested", {"a": {"b": [{"c": 1}, {}]}})]
    frame = spark.createDataFrame([(i, name, json.dumps(v)) for i, (name, v) in enumerate(given)], "i int, name string, arguments string")
    found = frame.select("i", tool_calls.argument_errors(F.col("name"), F.col("arguments"), schemas).alias("errors"))
    errors = {r.i: r.errors for r in found.collect()}
    wrong = [(given[i], errors[i]) for i, (name, v) in enumerate(given) if _valid(v, schemas[name]) != (errors[i] == [])]
    assert not wrong
    assert errors[len(given) - 1] == ["missing a.b[1].c"]


def test_long_chains_in_reverse_take_few_rounds(spark, monkeypatch):
    n, written = 300, []
    chain = [(f"c{i}", "f", json.dumps({"x": f"$result:c{i + 1}", "y": f"$result:c{min(i + 2, n)}"})) for i in range(n)]   # made up
    store = tool_calls.stored
    monkeypatch.setattr(tool_calls, "stored", lambda df, name, *rest: written.append(name) or store(df, name, *rest))
    rows = [(1, 0, "assistant", None, [*chain, (f"c{n}", "f", "{}")], None)]
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, CALLS), {"f": {}}).collect()
    assert {r.call_id: r.round for r in found} == {f"c{i}": n - i for i in range(n + 1)}
    assert written.count("ahead") <= 10


def test_no_messages_at_all(spark):
    assert tool_calls.link_tool_calls(spark.createDataFrame([], CALLS), {"f": {}}).count() == 0


def test_calls_that_share_an_id_keep_their_own_results(spark):
    rows = [   # made-up calls
        (1, 0, "assistant", None, [("a", "f", '{"x":1}')], None), (1, 1, "tool", "one", None, "a"),
        (1, 2, "assistant", None, [("a", "f", '{"x":2}')], None),
        (1, 3, "assistant", None, [("a", "f", '{"x":3}'), ("a", "f", '{"x":4}')], None),
        (1, 3, "assistant", None, [("a", "f", '{"x":3}'), ("a", "f", '{"x":4}')], None),
        (1, 4, "tool", "three", None, "a"), (1, 5, "tool", "four", None, "a"), (1, 6, "tool", "again", None, "a"),
        (1, 7, "assistant", None, [("a", "f", '{"x":"$result:a"}'), (None, "f", '{"x":5}'), (None, "f", '{"x":6}')], None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                  "calls array<struct<id: string, name: string, arguments: string>>, call_id string")
    found = tool_calls.link_tool_calls(frame, {}).orderBy("turn", "place").collect()
    assert [(r.turn, r.place, json.loads(r.json).get("result"), r.round) for r in found] == [
        (0, 0, "one", 0), (2, 0, None, 0), (3, 0, "three", 0), (3, 1, "four", 0), (7, 0, None, 0), (7, 1, None, 0), (7, 2, None, 0)]


def test_headers_texts_and_identifiers_name_licences(spark):
    """Made-up source files with standard headers, full texts and identifiers."""
    full = lambda name: license_scan.TEMPLATES[name]
    header = lambda name: next(t for t in full(name) if 200 < len(t) < 1500)
    comment = lambda text: "".join(f"# {line}\n" for line in ["Copyright 2020 Jane Doe", "", *text.splitlines()])
    code = "\nimport os\n" + "".join(f"value{i} = os.getenv('name{i}')\n" for i in range(200))
    texts = {"GPL-3.0": comment(header("GPL-3.0")) + code, "MPL-2.0": comment(min(full("MPL-2.0")[1:], key=len)) + code,
             "BSD-2-Clause": full("BSD-2-Clause")[0], "BSD-3-Clause": full("BSD-3-Clause")[-1], "ISC": f"/*\n{full('ISC')[0]}*/{code}",
             "Apache-2.0": max(full("Apache-2.0"), key=len), "MIT": "// SPDX-License-Identifier: MIT\n" + code,
             "MIT OR Zlib": "/* SPDX-License-Identifier: MIT OR Zlib */", "CC0-1.0": "License: CC0-1.0"}
    files = spark.createDataFrame([(name, f"{i}/a", text) for i, (name, text) in enumerate(texts.items())], "file_id string, path string, text string")
    assert {r.file_id: r.license for r in license_scan.scan_licenses(files).collect()} == {name: name for name in texts}


def test_archives_keep_both_texts_of_a_shared_id(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "other"), (2, "u", "same")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    found = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert sorted((r.type, bytes(r.payload)) for r in found) == [("response", b"other"), ("response", b"same"), ("revisit", b"")]

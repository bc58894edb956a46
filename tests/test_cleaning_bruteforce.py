"""Name cleaning, graph components and request parsing against plain-Python versions."""

import json
import re
import urllib.parse

import pyarrow.parquet as pq
import pytest

from docketflow.operators import cases as case_ops
from docketflow.operators import parties, requests
from docketflow.sources.tables import read_table
from tests.conftest import table_dir

SCALES = ["sf0.01", "odd"]
WS = " \t\n\x0b\x0c\r"
SUFFIX = {"JR": "Jr", "JR.": "Jr", "SR": "Sr", "SR.": "Sr", "II": "II", "III": "III", "IV": "IV"}


def _ws(s):
    return re.sub(f"[{WS}]+", " ", s.strip(WS))


def _repair(s):
    if all(ord(c) <= 0xFF for c in s) and any(ord(c) >= 0x80 for c in s):
        try:
            return s.encode("latin-1").decode("utf-8")
        except UnicodeDecodeError:
            return s
    return s


def _title(p):
    if p is None or p == "":
        return None
    if p == p.upper() and p != p.lower():
        low = p.lower()
        return "".join(ch.upper() if i == 0 or low[i - 1] in " -'" else ch for i, ch in enumerate(low))
    return p


def py_clean_name(first, last):
    f = _ws(_repair(first)) if first is not None else None
    l = _ws(_repair(last)) if last is not None else None
    if (f or "") == "" and l is not None and l.count(",") == 1:
        a, b = l.split(",")
        l, f = _ws(a), _ws(b)
    if f is not None and f.upper() == "FNU":
        f = None
    if l is not None and l.upper() == "LNU":
        l = None
    suffix = None
    if l is not None:
        words = l.split(" ")
        if words[-1].upper() in SUFFIX:
            suffix = SUFFIX[words[-1].upper()]
            l = " ".join(words[:-1])
    middle = None
    if f is not None:
        words = f.split(" ")
        f = words[0]
        middle = " ".join(words[1:]) if len(words) > 1 else None
    return _title(f), _title(middle), _title(l), suffix


@pytest.mark.parametrize("scale", SCALES)
def test_clean_names_matches_python(spark, scale):
    rows = pq.read_table(f"{table_dir(scale)}/parties.parquet").to_pylist()
    want = sorted((r["PartyID"], *py_clean_name(r["FirstName"], r["LastName"])) for r in rows)
    got = sorted(tuple(r) for r in parties.run_clean_party_names(spark, table_dir(scale)).collect())
    assert got == want


def test_clean_names_rules(spark):
    # Names invented for the test.
    cases = {
        ("ILSE", "VANTONGEREN"): ("Ilse", None, "Vantongeren", None),
        ("Bram", "Okonjo Jr."): ("Bram", None, "Okonjo", "Jr"),
        (" Yara", "Quist "): ("Yara", None, "Quist", None),
        ("\tTeun  Abel ", "van der Zwaluw"): ("Teun", "Abel", "van der Zwaluw", None),
        ("", "PELLEGRIN, ODA"): ("Oda", None, "Pellegrin", None),
        ("FNU", "LNU"): (None, None, None, None),
        ("ANNE-LOU", "D'ARCOIS III"): ("Anne-Lou", None, "D'Arcois", "III"),
        ("ZoÃ«", "Brandt"): ("Zoë", None, "Brandt", None),
    }
    df = spark.createDataFrame([(k, *name) for k, name in enumerate(cases)], "PartyID long, FirstName string, LastName string")
    assert [tuple(r)[1:] for r in parties.clean_names(df).orderBy("PartyID").collect()] == list(cases.values())


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def components(nodes, edges):
    uf = UnionFind()
    for n in nodes:
        uf.find(n)
    hub_first = {}
    for node, hub in edges:
        if node not in uf.parent:
            continue
        if hub in hub_first:
            uf.union(node, hub_first[hub])
        else:
            hub_first[hub] = node
    groups = {}
    for n in nodes:
        groups.setdefault(uf.find(n), []).append(n)
    out = {}
    for members in groups.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


def _py_e164(number):
    digits = re.sub(r"[^0-9]", "", re.sub(r"(?i)\s*(?:ext\.?|x)\s*([0-9]+)\s*$", "", number))
    m = re.match(r"^1?([2-9][0-9]{2}[2-9][0-9]{6})$", digits)
    return "+1" + m.group(1) if m else None


@pytest.mark.parametrize("scale", SCALES)
def test_case_link_components_match_union_find(spark, scale):
    cases = pq.read_table(f"{table_dir(scale)}/cases.parquet").to_pylist()
    links = pq.read_table(f"{table_dir(scale)}/case_parties.parquet").to_pylist()
    ids = {c["CaseID"] for c in cases if c["CaseID"] is not None}
    edges = [(c["CaseID"], c["FirstDefendantID"]) for c in cases if c["FirstDefendantID"] is not None]
    edges += [
        (l["CaseID"], l["PartyID"])
        for l in links
        if l["CaseID"] in ids and l["PartyID"] is not None
        and (l["ConnectionType"] or "").strip(WS).upper() in ("DEFENDANT", "CO-DEFENDANT")
    ]
    want = components(ids, edges)
    got = case_ops.run_case_link_components(spark, table_dir(scale)).collect()
    assert len(got) == len([c for c in cases if c["CaseID"] is not None])
    for r in got:
        assert (r.ComponentID, r.ComponentSize) == want[r.CaseID]


@pytest.mark.parametrize("scale", SCALES)
def test_party_clusters_match_union_find(spark, scale):
    ps = pq.read_table(f"{table_dir(scale)}/parties.parquet").to_pylist()
    phones = pq.read_table(f"{table_dir(scale)}/party_phones.parquet").to_pylist()
    last = {}
    for p in ps:
        if p["LastName"] is not None:
            last.setdefault(p["PartyID"], set()).add(_ws(p["LastName"]).upper())
    ids = {p["PartyID"] for p in ps if p["PartyID"] is not None}
    edges = []
    for ph in phones:
        e = _py_e164(ph["PhoneNumber"]) if ph["PhoneNumber"] is not None else None
        if e and ph["PartyID"] in last:
            edges += [(ph["PartyID"], f"{e}|{k}") for k in last[ph["PartyID"]]]
    want = components(ids, edges)
    got = parties.run_party_identity_clusters(spark, table_dir(scale)).collect()
    for r in got:
        assert (r.ClusterID, r.ClusterSize) == want[r.PartyID]


def _py_payload(payload):
    if payload is None:
        return None
    try:
        return json.loads(payload, object_pairs_hook=_no_duplicates)
    except ValueError:
        return None


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _form(body):
    """The first value of each name; a percent sign that encodes nothing stays."""
    out = {}
    for pair in body.split("&"):
        name, _, value = pair.partition("=")
        out.setdefault(urllib.parse.unquote_plus(name), urllib.parse.unquote_plus(value))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_request_jobs_match_python(spark, scale):
    rows = pq.read_table(f"{table_dir(scale)}/webhook_requests.parquet").to_pylist()
    df = read_table(spark, table_dir(scale), "webhook_requests")

    want_lines, want_env, want_bad = [], [], []
    for r in rows:
        obj = _py_payload(r["Payload"])
        is_obj = isinstance(obj, dict)
        want_lines.append((r["RequestID"], r["Handler"], obj if is_obj else None))
        path = obj.get("path") if is_obj and isinstance(obj.get("path"), str) else None
        valid = is_obj and (r["Handler"] != "main" or path is not None)
        want_env.append((r["RequestID"], r["Handler"], path, valid))
        reason = "null_payload" if r["Payload"] is None else "bad_json" if not is_obj else "no_path" if path is None else None
        if reason:
            want_bad.append((r["RequestID"], r["Handler"], reason))

    got_lines = [
        (x.RequestID, x.Handler, json.loads(x.LogLine[len("request: "):]) if x.LogLine else None)
        for x in requests.request_log_lines(df).collect()
    ]
    assert sorted(got_lines, key=repr) == sorted(want_lines, key=repr)
    env = requests.request_envelopes(df).collect()
    assert sorted(((x.RequestID, x.Handler, x.Path, x.Valid) for x in env), key=repr) == sorted(want_env, key=repr)
    for x in env:
        if x.Valid:
            assert x.StatusCode == 200 and x.Headers == {"Content-Type": "application/json"}
            if x.Handler == "main":
                assert x.Body == f"hello cdk. path hit: {x.Path}\n"
        else:
            assert x.StatusCode is None and x.Body is None
    _, bad = requests.split_requests(df)
    assert sorted((x.RequestID, x.Handler, x.Reason) for x in bad.collect()) == sorted(want_bad)


@pytest.mark.parametrize("scale", SCALES)
def test_webhook_parsing_matches_python(spark, scale):
    rows = pq.read_table(f"{table_dir(scale)}/webhook_requests.parquet").to_pylist()
    df = read_table(spark, table_dir(scale), "webhook_requests")
    status, replies = {}, {}
    for r in rows:
        obj = _py_payload(r["Payload"])
        if not isinstance(obj, dict) or not isinstance(obj.get("body"), str):
            continue
        form = _form(obj["body"])
        if r["Handler"] == "status":
            mid, st = form.get("MessageID"), form.get("MessageStatus")
            if mid is not None and re.fullmatch(r"[0-9]+", mid) and int(mid) < 2**63 and st:
                status[r["RequestID"]] = (int(mid), st)
        elif r["Handler"] == "response" and form.get("From") is not None:
            body = form.get("Body")
            replies[r["RequestID"]] = (form["From"], "" if body is None else body)
    got_status = {x.RequestID: (x.MessageID, x.Status) for x in requests.parse_status_webhooks(df).collect()}
    got_replies = {x.RequestID: (x.FromNumber, x.Body) for x in requests.parse_reply_webhooks(df).collect()}
    assert got_status == status
    assert got_replies == replies


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for node, hub in edges:
        if node in parent and hub is not None:
            by_hub.setdefault(hub, []).append(node)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(x for x in nodes if find(x) == find(n)) for n in nodes}


def test_components_on_a_long_chain_and_a_large_hub(spark):
    from docketflow.operators.graph import connected_components

    # A chain of 300 nodes linked pairwise (many propagation rounds), a hub
    # holding 2000 nodes (one hot key), nodes with no edges, and a NULL hub.
    chain = [(i, f"c{i // 2}") for i in range(1, 301)] + [(i, f"c{(i + 1) // 2}") for i in range(1, 301)]
    star = [(1000 + i, "hot") for i in range(2000)]
    edges = chain + star + [(5000, None), (3005, "hot")]
    nodes = list(range(1, 301)) + list(range(1000, 3000)) + [5000, 6000]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "node long, hub string"),
    ).collect()
    assert {r["node"]: r["component"] for r in got} == _union_find(nodes, edges)

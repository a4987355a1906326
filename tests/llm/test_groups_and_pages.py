"""Near duplicates against brute force; archives and URL verdicts on made-up pages."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from churnwise.llm import near_duplicates, url_filter, vector_duplicates, warc
from churnwise.llm.components import connected_components


def smallest_reachable(ids, linked):
    """Component of each id by repeated passes over all pairs."""
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    base = [f"w{k}" for k in range(60)]
    texts = {0: None, 1: "", 2: " \n", 3: "Two words", 4: "two  WORDS", 5: "words two", 6: "É b c d e", 7: "é b c d e"}
    for i in range(8, 90):
        words = [w if draw.random() > 0.03 * (i % 4) else f"x{i}" for w in base[: draw.choice([40, 55, 60])]]
        texts[i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    similar = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    expected = smallest_reachable(list(texts), similar)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == expected[r["doc_id"]]) for r in rows)
    kept = near_duplicates.first_of_each_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(expected.values())
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_rows_sent_again_and_other_texts_of_one_id(spark):
    words = lambda name: " ".join(f"{name}{k}" for k in range(30))
    rows = [(1, words("a")), (3, words("a")), (3, words("b")), (3, words("b")), (4, words("c")), (4, words("c")), (5, words("b") + " b")]
    rows += [(6, None), (6, None), (None, words("a")), (None, words("a"))]
    kept = near_duplicates.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(1, words("a")), (3, words("b")), (4, words("c")), (6, None), (None, words("a")), (None, words("a"))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("size", [0, 1, 200, 20_000])
def test_parity_sketches_never_overstate_a_difference(size):
    draw = np.random.default_rng(size)
    common, a, b = (np.unique(draw.integers(0, 2**63, n, dtype=np.uint64)) for n in (size, size // 5, size // 7))
    sketches = [near_duplicates.parity_sketch(np.union1d(common, own)).view(np.uint64) for own in (a, b)]
    differing = int(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
    assert differing <= len(a) + len(b)
    assert size != 200 or differing > 0.8 * (len(a) + len(b))


@pytest.mark.parametrize("block", [2000, 16])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", 60)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] * (1 + i % 3) + draw.normal(size=16) * 0.12 * (i % 4)).astype(np.float32).tolist()) for i in range(300)]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] + [1.0] * 15, rows[0][1], [2e-30] + [0.0] * 15, [3e30]]
    rows += [(300 + i, vector) for i, vector in enumerate(odd)]
    unit = {i: vector_duplicates.unit_rows([v], 16)[0] for i, v in rows if i < 300 or i >= 306}
    similar = lambda a, b: a in unit and b in unit and unit[a] @ unit[b] >= 0.95
    expected = smallest_reachable([i for i, _ in rows], similar)
    found = vector_duplicates.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: r["component_id"] for r in found} == expected
    assert {r["vec_id"]: r["n_links"] for r in found} == {i: sum(similar(i, j) for j, _ in rows if i != j) for i, _ in rows}
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_duplicates.near_vectors(none).collect()[0]["kept"]


def test_links_across_cells_of_vectors_that_vary_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", 60)
    angles = np.random.default_rng(3).uniform(0, 2 * np.pi, 300)
    unit = np.zeros((300, 384))
    unit[:, 0], unit[:, 1] = np.cos(angles), np.sin(angles)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in vector_duplicates.near_vectors(rows).collect()}
    assert found == dict(enumerate(((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()))


def test_archives_read_back(spark):
    pages = [(1, "http://a.org/", "same"), (2, None, "same"), (3, "http://b.org/\r\nX: y", None), (4, "http://c.org/ü", ""), (5, "u", "WARC/1.1\r\n\r\nü" * 9000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    records = warc.write_archives(frame)
    rows = {r["id"]: r for r in warc.read_archives(warc.normalise_archives(warc.shared_payloads(records))).collect()}
    for key, _, html in pages:
        payload = (html or "").encode()
        assert rows[key]["payload_bytes"] == len(payload)
        assert rows[key]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[key]["payload"] == (None if key in (1, 3) else payload)
    assert [rows[k]["refers_to"] for k in range(1, 6)] == [2, None, 4, None, None]
    assert rows[3]["url"] == "http://b.org/%0D%0AX: y"
    assert warc.read_archives(warc.normalise_archives(warc.shared_payloads(warc.write_archives(frame.limit(0))))).count() == 0


def test_urls_by_rule_and_by_links(spark):
    pages = [
        (1, "HTTP://Good.COM/?q", '<a href="http://mid.org/x">'), (2, "http://good.com/", '<a href="http://mid.org/x">'),
        (3, "http://good.com/a", None), (4, "http://mid.org", "<a  href=//far.org>"), (5, "http://bad.net/es/1#x", "x"),
        (6, "http://links.org/", '<a HREF="http://bad.net/q">'), (7, "http://far.org/a", None), (8, None, None), (9, "no scheme", ""),
        (10, "x://www.example.com/en/a", ""), (11, "x://m.example.com/en/a?b", ""), (12, "x://notexample.com/en/", ""),
    ]
    found = {r["page_id"]: r[1:5] for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {
        1: ("good.com", "/", "com/", "allow"), 2: ("good.com", "/", "com/", "allow"), 3: ("good.com", "/a", "com/", "allow"),
        4: ("mid.org", "", None, "allow"), 5: ("bad.net", "/es/1", "net/es/", "block"), 6: ("links.org", "/", None, "block"),
        7: ("far.org", "/a", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        11: ("m.example.com", "/en/a", "example.com/en/", "block"), 12: ("notexample.com", "/en/", "com/", "allow"),
    }


def test_host_verdicts_do_not_depend_on_the_number_of_seeds(spark):
    judged = [(f"good{i}.com", "allow") for i in range(40)] + [("bad.net", "block"), ("liked.org", None)]
    judged += [("spam.net", "block")] * 2 + [("spam.net", None)]
    edges = [(f"good{i}.com", "liked.org", 1.0) for i in range(3)] + [("liked.org", "bad.net", 0.5), ("liked.org", "good9.com", 0.5)]
    edges = spark.createDataFrame(edges, "source string, target string, share double")
    limits = url_filter.Propagation(min_distrust=0.1)
    for more in (0, 50):
        rows = spark.createDataFrame(judged + [(f"bad{i}.net", "block") for i in range(more)], "host string, verdict string")
        found = {r["host"]: r["host_verdict"] for r in url_filter.host_verdicts(rows, edges, limits).collect()}
        assert (found["liked.org"], found["spam.net"]) == ("allow", "block")

"""Scores of linked hosts against a plain solution of their equations."""

from __future__ import annotations

import numpy as np
import pytest

from churnwise.llm import host_links

PAGES = "page_id long, url string, links array<string>"


def test_scores_solve_the_equations(spark):
    # Made-up hosts h0 to h11, linked at random.
    random = np.random.default_rng(3)
    edges = {(int(a), int(b)) for a, b in random.integers(0, 12, (30, 2))}
    pages = [(i, f"http://H{a}.org:80/x", [f"https://me@h{b}.org?q", f"HTTP://h{b}.org"]) for i, (a, b) in enumerate(sorted(edges))]
    pages += [(100, "ftp://h1.org", ["http://h2.org"]), (101, None, None), (102, "http://alone.org", [None, "http://", "mailto:x"])]
    reviews = [("H1.ORG", "trusted"), ("h1.org", "trusted"), ("h2.org", "blocked"), ("h3.org", "pending"), ("unseen.org", "blocked"), ("h4.org", None)]
    found = {r["host"]: (r["trust"], r["distrust"]) for r in host_links.score_hosts(
        spark.createDataFrame(pages, PAGES), spark.createDataFrame(reviews, "host string, verdict string")).collect()}
    links = np.zeros((12, 12))
    for a, b in edges:
        links[a, b] = a != b
    seen = {f"h{k}.org" for edge in edges for k in edge} | {"alone.org", "h2.org"}
    assert found.keys() == seen and found["alone.org"] == (0, 0)
    for k, (start, flow) in enumerate([(1, links), (2, links.T)]):
        parts = flow / np.maximum(flow.sum(axis=1, keepdims=True), 1)
        wanted = np.linalg.solve(np.eye(12) - 0.85 * parts.T, 0.15 * (np.arange(12) == start))
        for host in seen - {"alone.org"}:
            assert found[host][k] == pytest.approx(wanted[int(host[1:-4])], abs=1e-9)


def test_tables_without_rows(spark):
    none, reviews = spark.createDataFrame([], PAGES), spark.createDataFrame([], "host string, verdict string")
    assert host_links.score_hosts(none, reviews).isEmpty()
    pages = spark.createDataFrame([(1, "http://a.org", ["http://b.org"])], PAGES)
    assert {tuple(r) for r in host_links.score_hosts(pages, reviews).collect()} == {("a.org", 0.0, 0.0), ("b.org", 0.0, 0.0)}


def test_a_mixture_of_few_rounds_solves_small_equations():
    step, start = np.array([[0.1, 0.7, 0.0], [0.5, 0.0, 0.8], [0.2, 0.1, 0.05]]), np.array([0.15, 0.0, 0.0])
    rounds = [start]
    for _ in range(4):
        rounds.append(start + step @ rounds[-1])
    changes = np.diff(rounds, axis=0)
    mixed = host_links._mixture(changes @ changes.T) @ np.array(rounds[1:])
    assert mixed == pytest.approx(np.linalg.solve(np.eye(3) - step, start), abs=1e-6)

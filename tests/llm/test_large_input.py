"""Ids beyond the whole numbers that doubles hold, and inputs with very many small parts.

All texts are made up, hexadecimal strings that look like keys included.
"""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import near_duplicates, packing, secret_scan, subwords, token_files, warc, word_encoding
from churnwise.llm.tables import running

BIG = 2**60
IDS = [BIG + 1, None, BIG + 3, BIG + 4]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["one two three four five six", None, "one two three four five six", "something else altogether"]
    return spark.createDataFrame(list(zip(IDS, texts)), "doc_id long, text string").coalesce(1)


def test_large_ids_next_to_a_null_stay_exact(docs):
    path, words = subwords.tokenizer_file("byte_bpe_50k.json"), subwords.tokenizer_file("word_bpe_49k.json")
    ids = lambda frame, name="doc_id": sorted((r[name] for r in frame.select(name).distinct().collect()), key=str)
    expected = sorted(IDS, key=str)
    assert ids(packing.pack_documents(docs, path)) == expected
    assert ids(word_encoding.encode_texts(docs, words)) == expected
    assert ids(token_files.read_token_files(token_files.write_token_files(docs, path)), "id") == expected
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {BIG + 1: BIG + 1, BIG + 3: BIG + 1, BIG + 4: BIG + 4, None: None}


def test_archives_keep_large_ids_and_all_payloads_of_one_id(spark):
    pages = [(BIG + 1, "A"), (BIG + 3, "A"), (BIG + 1, "only here"), (None, "B"), (5, "B"), (0, "C"), (-3, "C")]
    frame = spark.createDataFrame([(i, "http://a.org/", html) for i, html in pages], "page_id long, url string, html string").coalesce(1)
    records = warc.read_archives(warc.normalise_archives(warc.shared_payloads(warc.write_archives(frame)))).collect()
    found = {(r["id"], r["payload"] and r["payload"].decode(), r["refers_to"]) for r in records}
    assert found >= {(BIG + 1, None, BIG + 3), (BIG + 3, "A", None), (BIG + 1, "only here", None), (5, "B", None), (0, "C", None), (-3, None, 0)}
    assert len(records) == len(pages)


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 128, 5000])
def test_running_values_of_arrays(spark, size):
    draw = random.Random(size)
    values = [draw.randint(0, 99) for _ in range(size)]
    row = spark.createDataFrame([(values,)], "v array<int>").select(
        running(F.col("v"), F.lit(0), lambda a, b: a + b).alias("sums"), running(F.col("v"), F.lit(0), F.greatest).alias("tops")).first()
    assert row["sums"] == [int(n) for n in np.cumsum([0, *values])[:-1]] if values else row["sums"] == []
    assert row["tops"] == [max([0, *values[:k]]) for k in range(size)]


def test_very_many_tiny_examples_are_packed_in_seconds():
    packer, began = packing.Packer(packing.SequenceLimits()), time.monotonic()
    pieces = [piece for i in range(400_000) for piece in packer.take(i, np.ones(1, np.uint32))] + list(packer.finish())
    assert {piece[0] for piece in pieces} == set(range(400_000)) and len(pieces) == 400_000
    assert max(piece[5] for piece in pieces) == packing.SequenceLimits().segments - 1
    assert time.monotonic() - began < 60


def test_a_text_with_very_many_checksums(spark):
    draw = random.Random(4)
    sums = [f"{draw.getrandbits(128):032x}" for _ in range(20_000)]
    text = "".join(f"é {s}\n" for s in sums)
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = secret_scan.scan_documents(frame, carry=["doc_id"]).first()
    spans = [span.split(":") for span in row["spans"].split(",") if span.startswith("hex:")]
    assert row["n_hex"] == len(sums) and all(text[int(a) : int(b)] == s for (_, a, b), s in zip(spans, sums, strict=True))
    assert secret_scan.redact_secrets(frame).first()["text"] == f"é {secret_scan.MASK}\n" * len(sums)

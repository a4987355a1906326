"""Token ids, packing, token files and word encoding against the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import lexicon, packing, subwords, token_coder, token_files, word_encoding

PARTS = [" ", "\n", "a", "B", "'s", "1", "!", "\xa0", "\t", "é", "É", "Σ", "İ", "\x1c", "\x85", "\u3000", "<|endoftext|>", "日本", "½", "the", "Thing", "\x00"]


def odd_texts(count):
    draw = random.Random(7)
    return ["", None, "word " * 4000, *("".join(draw.choices(PARTS, k=draw.randint(1, 20))) for _ in range(count))]


@pytest.fixture(scope="module")
def docs(spark):
    texts = odd_texts(300)
    return spark.createDataFrame([(7 * i % 303, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)


def library_ids(name, text):
    tokenizer = Tokenizer.from_file(subwords.tokenizer_file(name))
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in text]


def test_pieces_give_the_ids_of_whole_texts():
    texts = odd_texts(3000)
    _, expected = library_ids("byte_bpe_50k.json", texts)
    found = subwords.PieceEncoder(subwords.tokenizer_file("byte_bpe_50k.json")).encode(texts)
    assert all(a.tolist() == b for a, b in zip(found, expected, strict=True))


def test_packing_places_every_id_once(docs):
    pieces = packing.pack_documents(docs, subwords.tokenizer_file("byte_bpe_50k.json")).toPandas()
    rows = docs.collect()
    _, ids = library_ids("byte_bpe_50k.json", [r["text"] for r in rows])
    for row, expected in zip(rows, ids):
        own = pieces[pieces["doc_id"] == row["doc_id"]].sort_values("start")
        assert b"".join(own["ids"]) == np.array([*expected, packing.END_ID], "<u4").tobytes()
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
    placed = pieces.sort_values(["sequence_id", "offset"])
    sequences = placed.groupby("sequence_id")["length"]
    assert (placed["offset"] == sequences.cumsum() - placed["length"]).all() and sequences.sum().max() <= 2048


def test_packer_keeps_all_three_limits():
    limits = packing.SequenceLimits(tokens=100, segments=4, loss_tokens=50, min_piece=1)
    draw, packer, sizes = random.Random(3), packing.Packer(limits), {}
    pieces = []
    for i in range(500):
        sizes[i] = draw.randint(1, 130)
        pieces += packer.take(i, np.arange(sizes[i], dtype=np.uint32), draw.randint(0, sizes[i]))
    pieces += packer.finish()
    used = {}
    for example, start, length, loss, sequence, offset, ids in pieces:
        total = used.setdefault(sequence, [0, 0, 0])
        assert offset == total[0] and ids.tolist() == list(range(start, start + length))
        used[sequence] = [total[0] + length, total[1] + 1, total[2] + loss]
        sizes[example] -= length
    assert not any(sizes.values())
    assert all(t <= 100 and s <= 4 and x <= 50 for t, s, x in used.values())


@pytest.mark.parametrize("tokens", [1, 2, 127, 128, 1000, 70_000])
@pytest.mark.parametrize("vocabulary", [3, 50_257])
def test_coded_blocks_decode_exactly(tokens, vocabulary):
    draw = np.random.default_rng(tokens)
    for ids in (draw.integers(0, vocabulary, tokens), np.minimum(draw.zipf(1.3, tokens) - 1, vocabulary - 1), np.zeros(tokens)):
        data = token_coder.encode_block(ids.astype(np.uint32), vocabulary)
        header, body = data[: token_coder.HEADER.size], data[token_coder.HEADER.size :]
        assert (token_coder.decode_block(header, body) == ids).all()


def test_contexts_save_what_frequencies_alone_can_not():
    # Made-up ids: each is one of three followers of the id before it, all ids about as frequent.
    random = np.random.default_rng(5)
    ids = [0]
    for step in random.integers(1, 4, 60_000):
        ids.append((ids[-1] * 7 + int(step) * 131) % 1000)
    data = token_coder.encode_block(np.array(ids, np.uint32), 1000)
    assert len(data) * 8 / len(ids) < 0.5 * np.log2(1000)


@pytest.mark.parametrize(("vocabulary", "checksum"), [(3000, 3525944154), (50_257, 3322878901), (100_000, 791711434)])
def test_blocks_stay_readable_by_other_versions(vocabulary, checksum):
    # Made-up ids, some of them frequent. Files outlive the code, so their bytes must not change.
    n = np.arange(70_000, dtype=np.uint64)
    ids = n * n // 7 % 1009 * (n % 5) * max(1, vocabulary // 4100) % vocabulary
    assert zlib.crc32(token_coder.encode_block(ids.astype(np.uint32), vocabulary)) == checksum


def test_a_damaged_block_is_noticed():
    data = bytearray(token_coder.encode_block(np.arange(2000, dtype=np.uint32), 3000))
    data[-9] ^= 1  # damaged for the test
    with pytest.raises((ValueError, IndexError)):
        token_coder.decode_block(bytes(data[: token_coder.HEADER.size]), bytes(data[token_coder.HEADER.size :]))


def test_token_files_read_back(docs):
    path = subwords.tokenizer_file("byte_bpe_50k.json")
    rows = sorted(docs.collect())
    _, ids = library_ids("byte_bpe_50k.json", [r["text"] for r in rows])
    start, expected = 0, []
    for row, found in zip(rows, ids):
        data = np.array([*found, token_files.END_ID], "<u4").tobytes()
        expected.append((row["doc_id"], start, len(found) + 1, zlib.crc32(data)))
        start += len(found) + 1
    found = token_files.read_token_files(token_files.write_token_files(docs, path))
    assert sorted((r["id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in found.collect()) == expected
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), path)).count() == 0


def test_lexicon_finds_its_words_only(tmp_path):
    words = {w.encode(): [len(w), i] for i, w in enumerate(["a", "sing", "ring", "rings", "thing", "things", "ünder"])}
    path = tmp_path / "words.lexicon"
    for known in (words, {}):
        path.write_bytes(lexicon.compile_lexicon(known))
        book = lexicon.Lexicon(str(path))
        asked = [*words, b"", b"ri", b"ringss", b"zz"]
        for word, rank in zip(asked, book.ranks(asked)):
            ids = book.ids[book.starts[rank] : book.starts[rank + 1]].tolist() if rank >= 0 else None
            assert ids == known.get(word)


def test_word_encoding_equals_the_library(docs):
    path = subwords.tokenizer_file("word_bpe_49k.json")
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    tokenizer, ids = library_ids("word_bpe_49k.json", rows.values())
    expected = {key: (found, tokenizer.decode(found, skip_special_tokens=False)) for key, found in zip(rows, ids)}
    found = word_encoding.encode_texts(docs, path).collect()
    assert {r["doc_id"]: (list(r["ids"]), r["decoded"]) for r in found} == expected

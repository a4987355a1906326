"""Piece ids, offsets and decoded texts against the sentencepiece library."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from churnwise.llm import piece_encoding
from churnwise.llm.subwords import tokenizer_file

PARTS = [" ", "  ", "\n", "a", "The", "thing", "'s", "12", "!", "\xa0", "\t", "é", "é", "ﬁ", "ｆ", "½", "日本", "　", "▁", "<s>", "<0x0A>",
         "</s>", "\x00", "𝔘", "👍🏽", "​", "가", "가"]


def odd_texts(count):
    draw = random.Random(5)
    return ["", " ", "   ", "\n", " a", "a ", "word " * 4000, *("".join(draw.choices(PARTS, k=draw.randint(1, 20))) for _ in range(count))]


@pytest.fixture(scope="module")
def folding_model(tmp_path_factory):
    """The model file with a character map for compatibility forms, which also merges spaces."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    rules = sentencepiece_model_pb2.ModelProto()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    paths = []
    for single_spaces in (False, True):
        model.normalizer_spec.remove_extra_whitespaces = single_spaces
        paths.append(tmp_path_factory.mktemp("models") / "folding.model")
        paths[-1].write_bytes(model.SerializeToString())
    return [str(path) for path in paths]


def assert_equal_to_library(path, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = piece_encoding.PieceModel(path)
    for text, (ids, starts) in zip(texts, model.place(texts), strict=True):
        expected = library.encode(text, add_eos=True)
        assert ids.tolist() == expected, repr(text)
        assert model.decode(expected) == library.decode(expected), repr(text)
        size = len(text.encode())
        assert len(starts) == len(ids) and (starts[1:] >= starts[:-1]).all() and 0 <= starts[0] <= starts[-1] <= size
        for piece, start in zip(library.encode(text, return_type="proto").pieces, starts):
            if not library.is_byte(piece.id):
                assert piece.begin == start, (text, piece.piece)


def test_ids_offsets_and_decoded_texts_equal_the_library():
    assert_equal_to_library(tokenizer_file("piece_bpe_32k.model"), odd_texts(3000))


def test_character_map_equals_the_library(folding_model):
    for path in folding_model:
        assert_equal_to_library(path, odd_texts(1500))


def test_encoding_a_table(spark):
    big = 2**60 + 1
    rows = [(big + i, text, "x") for i, text in enumerate(odd_texts(50))] + [(None, None, "x"), (big, "twice", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = sorted(((i or 0), library.encode(text or "", add_eos=True), text or "") for i, text, _ in rows)
    found = piece_encoding.encode_texts(docs, path).collect()
    assert sorted((r["doc_id"] or 0, list(r["ids"]), r["decoded"].replace("▁", " ")) for r in found) == [
        (i, ids, text.replace("▁", " ")) for i, ids, text in expected]
    assert piece_encoding.encode_texts(docs.limit(0), path).count() == 0

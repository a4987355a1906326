"""Encoding and decoding by a BPE vocabulary with word ends, with a lexicon of frequent words.

One pass over all texts finds the frequent words with a sketch of bounded size. Their ids go
into a compiled lexicon, which is written once to shared storage and which every executor
fetches and maps into memory. Words outside the lexicon are merged exactly, so the lexicon
changes the speed and never the ids.
"""

from __future__ import annotations

import json
import posixpath
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.files import located, new_shared_folder, unique_name
from churnwise.llm.lexicon import Lexicon, compile_lexicon
from churnwise.llm.subwords import PieceCache, tokenizer_file
from churnwise.llm.tables import exact_id
from churnwise.sources.tables import read_table

#: Words in the lexicon, and candidates that the sketch keeps track of.
LEXICON_WORDS, TRACKED_WORDS = 50_000, 200_000
#: Sketches that words are dealt to by hash, so that no task merges those of the whole corpus.
SKETCHES = 64
WORD_END = "</w>"
_RESULT_TOKENS = 1_000_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordVocabulary:
    """Normalisation, word pattern, merges and tokens of a ``tokenizers`` file of this kind."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.order = {(a, b): k for k, (a, b) in enumerate(pairs)}
        self.id_of = dict(spec["model"]["vocab"])
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special = special
        self.tokens = [""] * (max(*self.id_of.values(), *special.values()) + 1)
        for token, i in [*self.id_of.items(), *special.items()]:
            self.tokens[i] = token
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._letters = _byte_letters()

    def words(self, text: str) -> list[str]:
        """The words of a text in order, special tokens among them as they are."""
        parts = self._special.split(text) if self._special and "<" in text else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(part)
            elif part.isascii():
                found += self._word.findall(part.lower())
            else:  # character by character: a final sigma is no special case here
                found += self._word.findall("".join(c.lower() for c in unicodedata.normalize("NFC", part)))
        return found

    def merged(self, word: str) -> list[int]:
        """Ids of one word: its bytes, merged in the order of the merge list."""
        if word in self.special:
            return [self.special[word]]
        parts = [self._letters[b] for b in word.encode()]
        parts[-1] += WORD_END
        never = len(self.order)
        while len(parts) > 1:
            ranks = [self.order.get(pair, never) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == never:
                break
            joined, k = [], 0
            while k < len(parts):
                if k < len(ranks) and ranks[k] == best:
                    joined.append(parts[k] + parts[k + 1])
                    k += 2
                else:
                    joined.append(parts[k])
                    k += 1
            parts = joined
        return [self.id_of[p] for p in parts if p in self.id_of]

    def decode(self, ids: Sequence[int]) -> str:
        """The tokens of the ids, special ones included, with spaces between them."""
        return " ".join(map(self.tokens.__getitem__, ids))


class WordEncoder(PieceCache):
    """Ids of texts, frequent words by lexicon and the others by merging."""

    def __init__(self, vocabulary: WordVocabulary, lexicon: Lexicon):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon

    def _cut(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def _spell(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, counts = [], []
        for piece in pieces:
            found = self.vocabulary.words(piece)
            words += found
            counts.append(len(found))
        ranks = self.lexicon.ranks([word.encode() for word in words]).tolist()
        starts, known = self.lexicon.starts, self.lexicon.ids
        spelt = [known[starts[r] : starts[r + 1]] if r >= 0 else self.vocabulary.merged(w) for w, r in zip(words, ranks)]
        sizes = np.cumsum([0, *map(len, spelt)])
        ends = np.cumsum(counts)
        first = sizes[ends - counts]
        ids = np.fromiter((i for s in spelt for i in s), np.uint32, int(sizes[-1]))
        return ids, first, sizes[ends] - first


@cache
def _vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)


@cache
def _encoder(path: str, lexicon: str) -> WordEncoder:
    return WordEncoder(_vocabulary(path), Lexicon(SparkFiles.get(lexicon)))


def frequent_words(docs: DataFrame, text: str = "text", words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent runs of letters in all texts, lower-cased, by mergeable sketches."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    top = F.expr(f"approx_top_k(word, {-(-words // SKETCHES)}, {TRACKED_WORDS // SKETCHES})")
    found = runs.groupBy(F.pmod(F.xxhash64("word"), F.lit(SKETCHES)).alias("part")).agg(top.alias("top"))
    return [item["item"] for row in found.collect() for item in row["top"]]  # at most ``words`` and a few


def publish_lexicon(docs: DataFrame, vocabulary: str, text: str = "text") -> str:
    """Compile the frequent words of ``docs``, hand the file to the executors and return its name."""
    spark = docs.sparkSession
    model = _vocabulary(vocabulary)
    words = {word.encode(): model.merged(word) for word in frequent_words(docs, text) if model.words(word) == [word]}
    uri = unique_name(new_shared_folder(spark, "lexicon"), ".lexicon")
    system, path = located(uri)
    with system.open_output_stream(path, compression=None) as file:
        file.write(compile_lexicon(words))
    spark.sparkContext.addFile(uri)
    return posixpath.basename(uri)


def encode_texts(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids, decoded) for every document: its token ids and the text they decode to.

    Null and empty texts have no ids and decode to the empty text. Repeated rows are encoded
    each for itself; an empty table gives an empty result.
    """
    lexicon = publish_lexicon(docs, vocabulary, text)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary, lexicon)
        decode = encoder.vocabulary.decode
        for batch in batches:
            keys, ids, tokens = [], [], 0
            for key, found in zip(batch["id"], encoder.encode(batch["text"].tolist())):
                keys.append(None if pd.isna(key) else int(key))
                ids.append(found.view(np.int32))
                tokens += len(found)
                if tokens >= _RESULT_TOKENS or len(keys) == len(batch):
                    yield pd.DataFrame({"id": pd.array(keys, "Int64"), "ids": ids, "decoded": [decode(i.tolist()) for i in ids]})
                    batch = batch.iloc[len(keys) :]
                    keys, ids, tokens = [], [], 0

    rows = docs.select(exact_id(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(encode, "id long, ids array<int>, decoded string").withColumnRenamed("id", id)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of the ids of all ``documents``, and the digest of what they decode to."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

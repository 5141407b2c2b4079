"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Byte-pair merges never cross from one word into the next, and text repeats its words. So Spark counts the
distinct words of all texts, encodes each frequent one once, and hands the tasks that table, whose size is
bounded. Texts are split into words and get their ids by position. Decoding looks each id up in the
vocabulary's table of pieces. The ids equal those of the tokenizers library on the whole text.

Words that are too rare for the table, most of which occur only once, are encoded where they occur. To
join them across the cluster would move every text that has one, which is nearly all.

A word here ends before a single space that stands between two characters that cannot be white space: no
split rule of a byte-level tokenizer looks across such a place.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blockstats.llm.tables import map_arrow, stored
from blockstats.llm.word_counts import count_units, frequent_words, text_slices

TABLE_WORDS = 1 << 18
# first bytes of the characters beyond ASCII among which all other white space lies
_MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def split_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(codes, starts, distinct words): text ``r`` is made of the words ``codes[starts[r]:starts[r + 1]]``.

    Each word has the space before it, so joined together the words are the text.
    """
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    opens = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 2:
        visible, lead = data > 32, _MAYBE_SPACE[data]
        after = visible.copy()
        after[1:] &= ~lead[:-1]
        after[2:] &= ~lead[:-2]
        opens[1:-2] = (data[1:-1] == 32) & after[:-2] & visible[2:] & ~lead[2:]
        ends = offsets[1:]
        opens[np.maximum(ends - 1, 0)] = False
    opens[offsets] = True
    begins = np.flatnonzero(opens[:-1])
    bounds = np.append(begins, len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
    return words.indices.to_numpy(), np.searchsorted(begins, offsets), words.dictionary


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def encode_words(words: pa.Array, tokenizer_json: str) -> pa.ListArray:
    """The ids of each word."""
    found = [e.ids for e in _tokenizer(tokenizer_json).encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
    bounds = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
    flat = np.fromiter((i for ids in found for i in ids), np.int32, count=bounds[-1])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))


def byte_pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, added tokens included.

    Such vocabularies write printable bytes as themselves, and the others, in order, as the characters
    from U+0100 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    described = json.loads(tokenizer_json)
    ids = described["model"]["vocab"] | {t["content"]: t["id"] for t in described.get("added_tokens", [])}
    pieces = [b""] * (max(ids.values()) + 1)
    for piece, k in ids.items():
        pieces[k] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
    return pieces


@dataclass
class WordTable:
    """Frequent words with their ids, and the tokenizer for all others."""

    tokenizer_json: str
    words: pa.Array
    ids: pa.ListArray

    @staticmethod
    def of_texts(texts: DataFrame, tokenizer_json: str, most: int = TABLE_WORDS) -> WordTable:
        """Counts the words of the first column of ``texts`` and encodes the ``most`` frequent, each once."""

        def units_of(column):
            codes, _, distinct = split_texts(column)
            return codes, distinct

        def encode(batches):
            for batch in batches:
                yield pa.record_batch([batch.column(0), encode_words(batch.column(0), tokenizer_json)], names=["word", "ids"])

        counts = stored(count_units(texts, units_of), "word-counts")
        # a word that occurs once is encoded where it occurs
        frequent = frequent_words(counts.filter("n > 1"), most).select("word")
        table = map_arrow(frequent, encode, "word string, ids array<int>").toArrow().combine_chunks()
        words, ids = (pa.concat_arrays(table.column(k).chunks) if table.num_rows else pa.array([], table.schema.types[k])
                      for k in range(2))
        return WordTable(tokenizer_json, words, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, starts): the ids of text ``r`` are ``ids[starts[r]:starts[r + 1]]``."""
        codes, starts, distinct = split_texts(texts)
        place = pc.index_in(distinct, value_set=self.words)
        rare = np.flatnonzero(place.is_null().to_numpy(zero_copy_only=False))
        place = pc.fill_null(place, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        others = encode_words(distinct.take(pa.array(rare)), self.tokenizer_json)
        place[rare] = len(self.words) + np.arange(len(rare))

        known, more = (x.flatten().to_numpy() for x in (self.ids, others))
        first = np.concatenate([self.ids.offsets.to_numpy()[:-1], len(known) + others.offsets.to_numpy()[:-1].astype(np.int64)])
        length = np.concatenate([np.diff(self.ids.offsets.to_numpy()), np.diff(others.offsets.to_numpy())])
        first, length = first[place], length[place]
        ends = np.concatenate([[0], np.cumsum(length[codes], dtype=np.int64)])
        return np.concatenate([known, more])[_ranges(first[codes], length[codes])], ends[starts]


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``first[k]``, ``first[k] + 1``, … for ``length[k]`` numbers, one range after another."""
    ends = np.cumsum(length, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + length, length)


def encode_documents(docs: DataFrame, tokenizer_json: str, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``ids`` (array of int): the text's token ids. A null text counts as empty.

    ``tokenizer_json`` is the content of a byte-level tokenizer file of the tokenizers library, a few
    megabytes at most. No special tokens are added; one that is written in a text gets its own id.
    """
    others = [c for c in docs.columns if c != "ids"]
    table = WordTable.of_texts(docs.select(text_column), tokenizer_json)

    def encode(batches):
        for whole in batches:
            for part in text_slices(whole, others.index(text_column)):
                ids, starts = table.encode(part.column(others.index(text_column)))
                column = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))
                yield pa.record_batch([*part.columns, column], names=[*others, "ids"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return map_arrow(docs.select(others), encode, f"{schema}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Adds ``decoded``: the text that the ``ids`` stand for, special tokens included.

    Bytes that are not UTF-8, which ids cut out of a longer text can yield, come back as U+FFFD.
    """
    pieces = byte_pieces(tokenizer_json)

    def decode(batches):
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = [b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace") if ids else ""
                         for ids in part.column("ids").to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_arrow(encoded, decode, f"{schema}, decoded string")


def encode_and_check(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of every whole text.

    The digests are of the ids as little-endian unsigned 32-bit integers and of the decoded text in
    UTF-8, so two runs or two tokenizers can be compared without keeping the ids.
    """
    pieces = byte_pieces(tokenizer_json)
    kind = docs.schema[id_column].dataType.simpleString()
    table = WordTable.of_texts(docs.select(text_column), tokenizer_json)

    def digest(batches):
        for whole in batches:
            for part in text_slices(whole, 1):
                ids, starts = table.encode(part.column(1))
                encoded, decoded = [], []
                for a, b in zip(starts[:-1], starts[1:]):
                    encoded.append(hashlib.sha256(ids[a:b].astype("<u4")).hexdigest())
                    text = b"".join(map(pieces.__getitem__, ids[a:b].tolist())).decode("utf-8", "replace")
                    decoded.append(hashlib.sha256(text.encode()).hexdigest())
                yield pa.record_batch([part.column(0), pa.array(np.diff(starts)), pa.array(encoded, pa.string()),
                                       pa.array(decoded, pa.string())], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_arrow(docs.select(id_column, text_column), digest,
                     f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_column)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark, folder: str) -> DataFrame:
    """Token counts and digests of every text of the ``documents`` table, encoded and decoded again."""
    return encode_and_check(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer())

"""Scores texts with a hidden Markov language model that is trained on the corpus itself.

Each latent state prefers some words, and the states follow one another by learned odds, so the model
follows changes of language, topic and layout within a text. Baum-Welch runs on Spark: every pass counts
starts, moves and emissions in each partition, and their sums give the next model.

Frequent words are symbols of their own. All others share symbols by a hash, so the model has a fixed size
while the corpus grows; within a shared symbol a word's share follows its count in the whole corpus. The
probability of a text is exact under this model: the scaled forward recursion sums over all state sequences.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockstats.llm import markov
from blockstats.llm.tables import map_arrow, stored
from blockstats.llm.word_counts import frequent_words, read_words, stored_counts, text_slices

OWN_SYMBOLS = 24_000
SHARED_SYMBOLS = 8_767
SYMBOLS = 1 + OWN_SYMBOLS + SHARED_SYMBOLS
STATES = 12
PASSES = 4
SEED = 7
_UNIGRAM_STRENGTH = 300
_STAY = 30


def shared_symbol(word: str) -> int:
    """The symbol of a word that has none of its own."""
    return 1 + OWN_SYMBOLS + zlib.crc32(word.encode()) % SHARED_SYMBOLS


@dataclass
class Vocabulary:
    """Frequent words by falling count, and what is known of all training tokens.

    ``symbol_counts`` and ``symbol_words`` tell how many tokens and distinct words each symbol has.
    Symbol 0 is the end of a text.
    """

    words: pa.Array
    counts: np.ndarray
    texts: int
    tokens: int
    distinct: int
    symbol_counts: np.ndarray
    symbol_words: np.ndarray

    def symbols_of(self, words: pa.Array, rank: np.ndarray) -> np.ndarray:
        """The symbol of each word; ``rank`` is its place among the frequent words, or -1."""
        own = (rank >= 0) & (rank < OWN_SYMBOLS)
        symbols = rank + 1
        others = np.flatnonzero(~own)
        symbols[others] = [shared_symbol(w) for w in words.take(pa.array(others)).to_pylist()]
        return symbols


def read_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The vocabulary of stored word counts (word, n) of ``texts`` training texts."""
    frequent = frequent_words(counts).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, n = frequent.column("word").combine_chunks(), frequent.column("n").to_numpy()
    if isinstance(words, pa.ChunkedArray):
        words = pa.concat_arrays(words.chunks) if words.num_chunks else pa.array([], pa.string())
    own = len(words[:OWN_SYMBOLS])
    # all words by the hash that shares symbols out, then without those that have a symbol of their own
    hashed = counts.groupBy((F.crc32("word") % SHARED_SYMBOLS).cast("int").alias("place")) \
        .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    symbol_counts, symbol_words = np.zeros(SYMBOLS, np.int64), np.zeros(SYMBOLS, np.int64)
    place = 1 + OWN_SYMBOLS + hashed["place"].to_numpy(dtype=np.int64)
    symbol_counts[place], symbol_words[place] = hashed["n"], hashed["words"]
    taken = np.array([shared_symbol(w) for w in words[:own].to_pylist()], np.int64)
    np.subtract.at(symbol_counts, taken, n[:own])
    np.subtract.at(symbol_words, taken, 1)
    symbol_counts[0], symbol_words[0] = texts, texts > 0
    symbol_counts[1:1 + own], symbol_words[1:1 + own] = n[:own], 1
    return Vocabulary(words, n, texts, int(symbol_counts.sum()), int(symbol_words.sum()), symbol_counts, symbol_words)


def encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds to (id, text, training) what the model needs of each text, and drops the text.

    ``symbols`` are 16-bit numbers, the end of the text last. ``log_counts`` sums log10(count + 1) over
    the tokens with a known count, ``log_shared`` over those among them whose symbol is shared. ``rare``
    has the words whose counts are still to be looked up, with their number in the text.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def encode(batches):
        for whole in batches:
            for batch in text_slices(whole, 1):
                words, rows = read_words(batch.column(1), lower=True), len(batch)
                rank = pc.fill_null(pc.index_in(words.distinct, value_set=vocabulary.words), -1).to_numpy(zero_copy_only=False)
                rank = rank.astype(np.int64)
                logs = np.where(rank >= 0, np.log10(np.append(vocabulary.counts, 0)[rank] + 1.0), 0.0)
                symbols = vocabulary.symbols_of(words.distinct, rank)
                lengths = np.diff(words.starts)
                row = np.repeat(np.arange(rows), lengths)
                sequence = np.zeros(len(row) + rows, np.int16)
                sequence[np.arange(len(row)) + row] = symbols[words.codes]
                ends = (words.starts + np.arange(rows + 1)) * 2

                known = rank[words.codes] >= 0
                pairs, times = np.unique(row[~known] * len(rank) + words.codes[~known], return_counts=True)
                of_row, code = np.divmod(pairs, max(1, len(rank)))
                rare = pa.StructArray.from_arrays([words.distinct.take(pa.array(code)), pa.array(times.astype(np.int32))],
                                                  names=["word", "times"])
                bounds = np.concatenate([[0], np.cumsum(np.bincount(of_row, minlength=rows))])
                token_logs = logs[words.codes]
                yield pa.record_batch([
                    batch.column(0), batch.column(2), pa.array(lengths + 1),
                    pa.array(np.bincount(row, known, minlength=rows).astype(np.int64) + (vocabulary.texts > 0)),
                    pa.array(np.bincount(row, token_logs, minlength=rows) + np.log10(vocabulary.texts + 1.0)),
                    pa.array(np.bincount(row, token_logs * (symbols[words.codes] > OWN_SYMBOLS), minlength=rows)),
                    pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(sequence)]),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), rare)],
                    names=["id", "training", "n_tokens", "n_known", "log_counts", "log_shared", "symbols", "rare"])

    return map_arrow(texts, encode, f"id {kind}, training boolean, n_tokens bigint, n_known bigint, log_counts double, "
                                    "log_shared double, symbols binary, rare array<struct<word:string,times:int>>")


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of a batch of encoded texts, and where each text begins."""
    starts = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 2
    data = np.frombuffer(column.buffers()[2], np.int16) if len(column) else np.zeros(0, np.int16)
    return data[starts[0]:starts[-1]], (starts - starts[0]).astype(np.int64)


def first_model(prior: np.ndarray, states: int = STATES, seed: int = SEED) -> markov.Model:
    """States that tend to stay, each with its own random leaning around the words' shares."""
    emit = prior[:, None] * np.exp(2 * np.random.default_rng(seed).normal(size=(len(prior), states)))
    move = np.full((states, states), 1 / states) + _STAY * np.eye(states)
    return markov.Model(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, passes: int = PASSES) -> markov.Model:
    """Baum-Welch over all encoded training texts, ``passes`` times."""
    prior = (vocabulary.symbol_counts + 1) / (vocabulary.symbol_counts + 1).sum()
    model = first_model(prior, states)
    names = [f"s{k}" for k in range(states)]
    training = encoded.filter("training").select("symbols")
    for _ in range(passes):
        narrow = markov.Model(*[x.astype(np.float32) for x in (model.start, model.move, model.emit)])

        def count(batches, narrow=narrow):
            total = markov.Expected.none(narrow)
            for batch in batches:
                total.add(markov.expected_counts(narrow, *_sequences(batch.column(0))))
            table = np.vstack([total.emit, total.move, total.start])
            used = np.flatnonzero(table.any(axis=1))
            yield pa.record_batch([pa.array(used.astype(np.int32)), *[pa.array(c) for c in table[used].T.astype(np.float32)]],
                                  names=["place", *names])

        sums = map_arrow(training, count, "place int, " + ", ".join(f"{n} float" for n in names)) \
            .groupBy("place").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        table = np.zeros((SYMBOLS + states + 1, states))
        table[sums["place"].to_numpy(dtype=np.int64)] = sums[names].to_numpy(dtype=float)
        model = markov.refit(markov.Expected(table[-1], table[SYMBOLS:-1], table[:SYMBOLS]), prior, _UNIGRAM_STRENGTH)
    return model


def score_documents(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores every text of ``docs`` by a model learned from the rows where ``training`` holds.

    Gives for each row: id, ``training``, ``n_tokens`` (words, A-Z folded to lower case, and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10 probability by
    single word counts, one added to each) and ``score`` (log10 probability by the model).

    A null or empty text is only an end. A null ``training`` counts as false. Repeated rows and null ids
    are scored like any other; other columns are ignored. Without any training text all tokens are alike.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored_counts(texts.filter("training").select("text"), lower=True)
    vocabulary = read_vocabulary(counts, texts.filter("training").count())
    encoded = stored(encode_texts(texts, vocabulary).withColumn("key", F.monotonically_increasing_id()), "encoded-texts")

    hidden = train(encoded, vocabulary)
    # what all words of a symbol share: log10 of its tokens and distinct words, and one for unknown words
    shared = np.log10(vocabulary.symbol_counts + vocabulary.symbol_words + 1.0)
    shared[:1 + OWN_SYMBOLS] = 0

    def score(batches):
        for batch in batches:
            symbols, starts = _sequences(batch.column(1))
            within = np.concatenate([[0], np.cumsum(shared[symbols])])
            logs = markov.log_likelihoods(hidden, symbols, starts) / np.log(10) - np.diff(within[starts])
            yield pa.record_batch([batch.column(0), pa.array(logs)], names=["key", "log_symbols"])

    scored = map_arrow(encoded.select("key", "symbols"), score, "key bigint, log_symbols double")
    times, log_count = F.col("rare.times"), F.log10(F.col("n") + 1)
    looked_up = encoded.select("key", F.explode("rare").alias("rare")) \
        .join(counts, F.col("rare.word") == counts.word) \
        .groupBy("key").agg(F.sum(times).alias("more_known"), F.sum(times * log_count).alias("more_logs"))
    more = F.coalesce("more_logs", F.lit(0.0))
    every = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return encoded.drop("symbols", "rare").join(scored, "key").join(looked_up, "key", "left").select(
        F.col("id").alias(id_column), "training", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * every).alias("base_score"),
        (F.col("log_symbols") + F.col("log_shared") + more).alias("score"))


def scored_documents(spark, folder: str) -> DataFrame:
    """Language-model scores of the ``documents`` table; a seventh of it, by a hash of the ids, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return score_documents(docs, ~held_out).withColumn("held_out", ~F.col("training")).drop("training")

"""Document quality from many weak rules, combined by weak supervision.

Each rule votes for good or bad, or abstains. How often each rule is right is not known; it is estimated
by expectation-maximisation from how the rules agree over the whole corpus (votes independent given the
document's true quality). A document's score is its posterior probability of being good. This replaces a
filter that every rule must pass, in which one mistaken rule rejects a good document.

Only the patterns of votes matter, and there are at most 3 to the power of the number of rules. So the
corpus is reduced to a count for each pattern, and the estimation runs on those counts alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockstats.llm.tables import map_arrow, stored
from blockstats.llm.text_sets import range_hashes, split_lines, split_words, text_blocks

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_letters"]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """Each rule's condition for voting good and for voting bad; it abstains where neither holds."""
    length = _share("word_chars", "n_words")
    symbols = _share("n_symbols", "n_words")
    letters = _share("n_letters", "word_chars")
    capitals = _share("n_capitals", "n_letters")
    repeats = _share("n_repeat_words", "n_words")
    return {
        "word_length": (length.between(3, 9), ~length.between(2, 14)),
        "symbols": (symbols < 0.02, symbols > 0.1),
        "letters": (letters > 0.92, letters < 0.87),
        "capitals": (capitals < 0.15, capitals > 0.4),
        "repetition": (repeats < 0.05, repeats > 0.25),
        "length": (F.col("n_words") >= 50, F.col("n_words") < 20),
    }


def _repeated_windows(unit: np.ndarray, words: np.ndarray, units: int) -> np.ndarray:
    """For each unit, how many words lie in a run of ``WINDOW`` words that occurs in it more than once."""
    at = np.arange(max(0, len(words) - WINDOW + 1))
    at = at[unit[at] == unit[at + WINDOW - 1]] if len(at) else at
    value = unit[at].astype(np.uint64)
    for k in range(WINDOW):
        value = value * np.uint64(0xD6E8FEB86659FD93) + words[at + k]
    order = np.argsort(value)
    value, at = value[order], at[order]
    same = value[1:] == value[:-1]
    repeated = np.zeros(len(at), dtype=bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    steps = np.bincount(at[repeated], minlength=len(words) + WINDOW) \
        - np.bincount(at[repeated] + WINDOW, minlength=len(words) + WINDOW)
    covered = np.cumsum(steps)[:len(words)] > 0
    return np.bincount(unit[covered], minlength=units)


def _measure(batches):
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            data, rows = block.data, block.rows
            words = split_words(data, block.offsets, lower=False)

            def total(mask):
                sums = np.concatenate([[0], np.cumsum(mask)])
                return sums[block.offsets[1:]] - sums[block.offsets[:-1]]

            space = (data == 32) | ((data - np.uint8(9)) < 5)
            capital, small = (data - np.uint8(65)) < 26, (data - np.uint8(97)) < 26
            begins = split_lines(block)
            row = np.searchsorted(block.offsets, begins[:-1], side="right") - 1
            ends = begins[1:] - (data[begins[1:] - 1] == 10) if len(row) else begins[1:]
            worded = np.bincount(np.searchsorted(begins, words.starts, side="right") - 1, minlength=len(row)) > 0
            lines = range_hashes(data, begins[:-1], ends)[worded]
            distinct = np.unique(np.stack([row[worded].astype(np.uint64), lines]), axis=1)[0].astype(np.int64) \
                if worded.any() else row[:0]
            columns = [np.bincount(words.unit, minlength=rows), total(((data & 0xC0) != 0x80) & ~space),
                       total(_SYMBOL[data]), np.bincount(row[worded], minlength=rows) - np.bincount(distinct, minlength=rows),
                       _repeated_windows(words.unit, words.hashes, rows), total(capital), total(capital | small | (data >= 0xC0))]
            yield pa.record_batch([batch.column(0).slice(block.first_row, rows), *[pa.array(c, pa.int64()) for c in columns]],
                                  names=["id", *MEASURES])


def measure_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts over each whole text: words, code points in words, symbols, repeated lines, words in repeated
    8-word windows, the capitals A-Z, and letters (a-z, A-Z and all beyond ASCII). A null text counts as empty."""
    kind = docs.schema[id_column].dataType.simpleString()
    return map_arrow(docs.select(id_column, text_column), _measure,
                     f"id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES)).withColumnRenamed("id", id_column)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, passes: int = 200) -> np.ndarray:
    """Posterior probability of good for each pattern of votes (1 good, -1 bad, 0 abstain).

    Starts from documents that two rules or more call bad, since one rule alone may be mistaken, and
    repeats estimation and maximisation until the posteriors settle. One imaginary vote of each kind keeps every rate above 0.
    """
    good = np.where((votes < 0).sum(axis=1) >= 2, 0.05, 0.95)
    kinds = np.stack([votes == v for v in (-1, 0, 1)])
    for _ in range(passes):
        logs = []
        for side in (good, 1 - good):
            weight = counts * side
            rate = (kinds * weight[:, None]).sum(axis=1) + 1
            rate = rate / rate.sum(axis=0)
            logs.append((kinds * np.log(rate)[:, None, :]).sum(axis=(0, 2)) + np.log(weight.sum() + 1))
        settled = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        done = np.abs(settled - good).max(initial=0) < 1e-9
        good = settled
        if done:
            break
    return good


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = 0.5) -> DataFrame:
    """A row for each document: id, its measures, ``base_failed``, ``quality`` (posterior) and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words, or with over 30% of their words in repeated 8-word
    windows; they are never kept. The others are kept if their quality reaches ``threshold``. Null and
    empty texts fail. Repeated rows and rows with a null id are scored like any other.
    """
    measured = stored(measure_documents(docs, id_column, text_column), "measures")
    names = list(rules())
    voted = measured.select("*", *[F.when(good, 1).when(bad, -1).otherwise(0).alias(f"vote_{name}")
                                   for name, (good, bad) in rules().items()])
    pattern = [f"vote_{name}" for name in names]
    counts = voted.filter("n_words > 0").groupBy(*pattern).count().toPandas()
    votes = counts[pattern].to_numpy(dtype=np.int64).reshape(-1, len(pattern))
    posterior = estimate_accuracies(votes, counts["count"].to_numpy(dtype=float))
    table = docs.sparkSession.createDataFrame(
        [(*map(int, v), float(q)) for v, q in zip(votes, posterior)], ", ".join(f"{p} int" for p in pattern) + ", quality double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # a row for each pattern of votes, so at most 3 ** rules rows
    return voted.join(F.broadcast(table), pattern, "left").select(
        id_column, *MEASURES[:5], failed.alias("base_failed"), F.coalesce("quality", F.lit(0.0)).alias("quality"),
        (~failed & (F.coalesce("quality", F.lit(0.0)) >= threshold)).alias("kept"))


def scored_documents(spark, folder: str) -> DataFrame:
    """Quality of every document of the ``documents`` table by combined weak rules."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))

"""Quality verdicts on documents from the rule failures of their hosts.

Rules are measured on whole texts. Failures are counted by host, and each host's failure rate is
shrunk towards the corpus rate with a beta prior fitted to all hosts, so that a host with few
documents is not judged by chance. A host whose shrunk rate is too high loses all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.llm.tables import keep, table
from quercus.llm.words import hash_words, portions, runs, text_bytes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Documents at which a host has half the say of a very large one in the prior.
HALF_SAY = 9

#: Documents the prior weighs at most, so that a host with many is judged by its own.
MOST_STRENGTH = 100.0

_SPACES = " \t\n\r\x0b\x0c"


def host_verdicts(docs: DataFrame, host: str = "source", worst_rate: float = 0.5) -> DataFrame:
    """Measure every document and keep those that pass the base rules on an acceptable host.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``host``; others are ignored. Words
    are runs of characters other than ASCII white space, told apart by case; a null text has none.
    Returns one row per input row: ``doc_id``, the measures (``n_repeat_words`` counts words in runs of three
    that the text holds twice or more), ``base_failed`` (under 50 words, or more than half of them
    repeated), ``rules_failed`` (that, or one of: more than one symbol for ten words, more than
    three in ten lines repeated, an average word outside 2 to 15 characters), the ``host`` with
    its ``host_rate``, and ``kept``. A null host counts as the host with an empty name. Repeated
    rows each count. An empty table gives an empty result.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules_failed = (F.col("base_failed") | (10 * F.col("n_symbols") > F.col("n_words"))
                    | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
                    | ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")))
    measured = keep(_measure(docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")))
                    .withColumn("base_failed", base_failed).withColumn("rules_failed", rules_failed), "measures")
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("rules_failed").cast("long")).alias("failed"))
    say = F.col("n") / (F.col("n") + HALF_SAY)
    rate = F.col("failed") / F.col("n")
    strength, mean = beta_prior(*hosts.agg(F.sum(say), F.sum(say * rate), F.sum(say * rate**2), F.sum(say / F.col("n"))).first())
    rated = hosts.select("host", ((F.col("failed") + strength * mean) / (F.col("n") + strength)).alias("host_rate"))
    return (measured.join(rated, "host")
            .select("doc_id", *MEASURES, "base_failed", "rules_failed", "host", "host_rate",
                    (~F.col("base_failed") & (F.col("host_rate") <= worst_rate)).alias("kept")))


def document_host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the whole ``documents`` table, with the source as host."""
    return host_verdicts(table(spark, folder, "documents"))


def beta_prior(say: float | None, rates: float | None, squares: float | None, single: float | None) -> tuple[float, float]:
    """Strength (in documents) and mean of a beta prior on hosts' failure rates, by moments.

    Takes sums over hosts of their say, and of that times the failure rate, its square, and one
    over the host's documents. Large hosts have the same say whatever their size, so the prior does
    not grow with the corpus. What binomial chance explains of the spread between hosts is taken
    off; if nothing is left, hosts differ by chance alone and the prior is as strong as it gets.
    """
    if not say:
        return 1.0, 0.5
    mean = rates / say
    chance = mean * (1 - mean)
    between = squares - mean * rates - single * chance
    if between <= 1e-9 * say:
        return MOST_STRENGTH, mean
    return min(MOST_STRENGTH, max(chance * (say - single) / between - 1, 1.0)), mean


def _measure(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, starts = text_bytes(batch["text"])
            words, places = hash_words(data, starts, exact=True)
            cuts = np.searchsorted(places, starts)
            rows = [(b - a, *_characters(text.as_py() or ""), repeated_words(words[a:b]))
                    for a, b, text in zip(cuts[:-1], cuts[1:], batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                             ["doc_id", "host", *MEASURES])

    return docs.select(F.col("doc_id").cast("long"), "host", F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def _characters(text: str) -> tuple[int, int, int, int]:
    """Characters in words, symbols, lines with a word, and such lines equal to an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, "#*$%&|<>")), len(lines), len(lines) - len(set(lines)))


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of three which occurs twice or more."""
    _, at, count = np.unique(runs(words, 3), return_inverse=True, return_counts=True)
    if len(count) == len(at):
        return 0
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k : k + len(at)] |= count[at] > 1
    return int(inside.sum())

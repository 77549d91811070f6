"""Toxicity scores from character models of toxic and of ordinary text, and from telling words.

Two Kneser-Ney models, one of each kind of text, predict each character from the three before it. They discount their own counts
and give what that frees to shared backoff counts: how many contexts of either kind of text
a shorter sequence follows. A rare expression is then judged by its parts, which is what
catches new endings of a known slur. A text's score compares its two log-likelihoods per
character, so long and short texts are on one scale.

An expression made of common letters is lost in that mean. So words and their starts of every
length are counted too, and a text's evidence is the one most typical of toxic text: a word
that was never seen is judged by the longest start that was. A regression on the labels turns
both figures into a probability. It weighs them on texts that its counts leave out, as each
would look too good on the texts it was counted from; the final counts take in all.

Characters are folded to 64 symbols (letters without case, digits, blanks, other signs, and
bytes of other scripts), so there are at most 64^4 sequences however large the corpus is.
Word starts stay in a Spark table, except those that several toxic texts have and that are
more typical of toxic than of other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.shingles import mix_bits, powers
from scorewright.llm.text import only_columns
from scorewright.session import materialize
from scorewright.sources.tables import read_table

ORDER = 4
BITS = 6
DISCOUNT = 0.75
CHUNK = 4_000_000
#: Lengths in bytes at which a longer word also counts as a start.
STARTS = range(4, 17)
#: Toxic texts that must have a word start before it says anything about others.
LEAST_TEXTS = 3
#: Codes from here on are word starts; this one is the empty start, which every text has.
EMPTY_START = 1 << 62
#: Labelled rows, at most, that the calibration is fitted on. The counts use all of them.
CALIBRATION_ROWS = 50_000


def _symbols() -> np.ndarray:
    folded = np.empty(256, np.uint32)
    for byte in range(256):
        char = chr(byte)
        if byte >= 128:
            folded[byte] = 32 + byte % 32
        elif char.isalpha():
            folded[byte] = 1 + ord(char.lower()) - ord("a")
        elif char.isdigit():
            folded[byte] = 27
        else:
            folded[byte] = 0 if char.isspace() else 28 + byte % 4
    return folded


SYMBOLS = _symbols()


def sequences(text: str | None) -> np.ndarray:
    """A code for each run of ``ORDER`` symbols of the text, which a blank on each side ends."""
    symbols = SYMBOLS[np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), np.uint8)]
    n = max(len(symbols) - ORDER + 1, 0)
    codes = np.zeros(n, np.uint32)
    for k in range(ORDER):
        codes = (codes << BITS) | symbols[k : k + n]
    return codes


def word_starts(text: str | None) -> np.ndarray:
    """A code for each distinct word of the text and each start of it, and the empty start."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    letters = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 128)
    edges = np.flatnonzero(np.diff(np.pad(letters.astype(np.int8), 1)))
    begins, ends = edges[::2], edges[1::2]
    up, down = powers(1 << max(len(data), 1 << 16).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    found = [np.zeros(1, np.uint64), (sums[ends] - sums[begins]) * down[begins]]
    for length in STARTS:
        longer = begins[ends - begins > length]
        found.append((sums[longer + length] - sums[longer]) * down[longer])
    return np.unique((mix_bits(np.concatenate(found)) >> np.uint64(2)) | np.uint64(EMPTY_START))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(code, toxic, spare, n) for every few million characters, to be summed by Spark.

    Sequences count as often as they occur, word starts once for each text."""
    held: dict[tuple[bool, bool], list[np.ndarray]] = {(toxic, spare): [] for toxic in (True, False) for spare in (True, False)}

    def flush(kind: tuple[bool, bool]) -> pa.RecordBatch:
        codes, n = np.unique(np.concatenate(held[kind]), return_counts=True)
        held[kind] = []
        columns = [pa.array(codes.astype(np.int64)), *(pa.array(np.full(len(codes), value)) for value in kind), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["code", "toxic", "spare", "n"])

    for batch in batches:
        for text, *kind in zip(batch.column("text"), batch.column("toxic").to_pylist(), batch.column("spare").to_pylist(), strict=True):
            own = held[tuple(kind)]
            own += [word_starts(text.as_py()), sequences(text.as_py()).astype(np.uint64)]
            if sum(map(len, own)) > CHUNK if len(own) % 256 == 0 else len(own[-1]) > CHUNK:
                yield flush(tuple(kind))
    for kind, own in held.items():
        if own:
            yield flush(kind)


def log_ratios(counts: DataFrame) -> DataFrame:
    """(code, log_ratio): how much likelier the toxic model finds the last symbol of each
    sequence after the ones before it. ``counts`` has code, toxic_n and other_n. The shared
    counts are discounted in turn, in favour of all symbols alike; else an expression that
    only toxic text has would look as likely to both models."""
    shorter = (1 << (BITS * (ORDER - 1))) - 1
    rows = counts.withColumns({"context": F.shiftright("code", BITS), "tail": F.col("code").bitwiseAND(F.lit(shorter))})
    rows = rows.withColumn("tail_context", F.shiftright("tail", BITS))
    rows = rows.withColumn("follows", F.count("*").over(Window.partitionBy("tail")))
    tail_context = Window.partitionBy("tail_context")
    kinds, total = F.sum(1 / F.col("follows")).over(tail_context), F.count("*").over(tail_context)
    rows = rows.withColumn("shared", (F.col("follows") - DISCOUNT + DISCOUNT * kinds / (1 << BITS)) / total)
    context = Window.partitionBy("context")

    def probability(n: str) -> Column:
        total, kinds = F.sum(n).over(context), F.count_if(F.col(n) > 0).over(context)
        own = (F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * F.col("shared")) / total
        return F.when(total > 0, own).otherwise(F.col("shared"))

    return rows.select("code", F.log(probability("toxic_n") / probability("other_n")).alias("log_ratio"))


def telling_starts(counts: DataFrame) -> DataFrame:
    """(code, log_ratio): how much larger the share of toxic texts with a word start is than
    that of other texts, for the starts where it is larger. ``counts`` is as above."""
    every = counts.filter(F.col("code") == EMPTY_START).select(F.col("toxic_n").alias("toxic_texts"), F.col("other_n").alias("other_texts"))
    rows = counts.filter((F.col("code") > EMPTY_START) & (F.col("toxic_n") >= LEAST_TEXTS)).crossJoin(F.broadcast(every))
    ratio = F.log(F.col("toxic_n") / F.col("toxic_texts")) - F.log((F.col("other_n") + 0.5) / (F.col("other_texts") + 0.5))
    return rows.select("code", ratio.alias("log_ratio")).filter("log_ratio > 0").orderBy("code")


@dataclass
class ToxicityModel:
    codes: np.ndarray
    ratios: np.ndarray
    starts: np.ndarray
    start_ratios: np.ndarray
    slopes: tuple[float, float] = (1.0, 0.0)
    offset: float = 0.0

    def evidence(self, spark: SparkSession, text: str | Column) -> Column:
        """``mean_ratio``, the difference of the two log-likelihoods per character, and
        ``top_start``, the log-ratio of the most telling word start; 0 for an empty text."""
        shared = spark.sparkContext.broadcast((self.codes, self.ratios, np.append(self.starts, np.uint64(2**64 - 1)), np.append(self.start_ratios, np.float32(0))))

        @F.pandas_udf("mean_ratio double, top_start double")
        def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            codes, ratios, starts, start_ratios = shared.value
            table = np.zeros(1 << (BITS * ORDER), np.float32)
            table[codes] = ratios

            def top_start(text: str | None) -> float:
                own = word_starts(text)
                near = np.searchsorted(starts, own)
                return float(start_ratios[near[starts[near] == own]].max(initial=0))

            for series in texts:
                means = [float(table[own].mean(dtype=np.float64)) if len(own := sequences(text)) else 0.0 for text in series]
                yield pd.DataFrame({"mean_ratio": means, "top_start": [top_start(text) for text in series]})

        return find(text)

    def probability(self, evidence: str) -> Column:
        mean_ratio, top_start = F.col(f"{evidence}.mean_ratio"), F.col(f"{evidence}.top_start")
        return 1 / (1 + F.exp(-(mean_ratio * self.slopes[0] + top_start * self.slopes[1] + self.offset)))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the rows of ``docs`` (doc_id, text) with a label (doc_id, toxic 0 or 1).

    Null labels and ids are left out. Without both kinds of label, every score is the share
    of toxic labels, or 0 where there is none.
    """
    spark = docs.sparkSession
    docs = only_columns(docs, "doc_id", "text")
    spare = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    # Labels grow with the corpus, so they are shuffled, not broadcast, at every size.
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", (F.col("toxic") == 1).alias("toxic")).hint("merge")
    counted = docs.join(known, "doc_id").select("text", "toxic", spare.alias("spare")).mapInArrow(_count, "code long, toxic boolean, spare boolean, n long")

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0))

    toxic, left_in = F.col("toxic"), ~F.col("spare")
    sums = {"toxic_n": toxic, "other_n": ~toxic, "toxic_part": toxic & left_in, "other_part": ~toxic & left_in}
    counts = counted.groupBy("code").agg(*(total(of).alias(name) for name, of in sums.items()))
    counts = materialize(counts.filter((F.col("code") <= EMPTY_START) | (F.col("toxic_n") >= LEAST_TEXTS)))
    part = _model(counts.select("code", F.col("toxic_part").alias("toxic_n"), F.col("other_part").alias("other_n")).filter("toxic_n + other_n > 0"))
    model = _model(counts)

    def sample(judge: ToxicityModel, texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = texts.select("doc_id", judge.evidence(spark, "text").alias("evidence")).select("doc_id", "evidence.*")
        rows = found.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "mean_ratio").limit(CALIBRATION_ROWS).select("mean_ratio", "top_start", "toxic").toPandas()
        return rows[["mean_ratio", "top_start"]].to_numpy(float), rows["toxic"].to_numpy(float)

    x, y = sample(part, docs.filter(spare))
    if len(np.unique(y)) < 2:  # too few labels to leave some out
        x, y = sample(model, docs)
    model.slopes, model.offset = _calibrate(x, y)
    return model


def _model(counts: DataFrame) -> ToxicityModel:
    table, starts = log_ratios(counts.filter(F.col("code") < EMPTY_START)).toArrow(), telling_starts(counts).toArrow()
    return ToxicityModel(
        table["code"].to_numpy().astype(np.uint32), table["log_ratio"].to_numpy().astype(np.float32),
        starts["code"].to_numpy().astype(np.uint64), starts["log_ratio"].to_numpy().astype(np.float32),
    )


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, float], float]:
    """Slopes and offset of a logistic regression on the labels, by Newton's method."""
    if not len(y) or y.min() == y.max():
        share = np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6)
        return (0.0, 0.0), float(np.log(share / (1 - share)))
    centre = np.median(x[y == 0], axis=0)
    scale = np.abs(np.median(x[y == 1], axis=0) - centre)
    scale[scale == 0] = 1.0
    x = np.clip(x, centre - 2 * scale, centre + 2 * scale)  # far outliers say nothing about the border
    rows = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    weights, penalty = np.zeros(3), np.diag([1e-2, 1e-2, 1e-6])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, rows.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -1, 1)
    slopes = weights[:2] / scale
    return (float(slopes[0]), float(slopes[1])), float(weights[2] - slopes @ centre)


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity") -> DataFrame:
    """``docs`` with each text's probability of being toxic. Null texts are empty texts."""
    scored = docs.withColumn(score, model.evidence(docs.sparkSession, F.col("text")))
    return scored.withColumn(score, model.probability(score))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, with a fifth of the documents held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.filter(~held_out), read_table(spark, folder, "labels"))
    scored = with_toxicity(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

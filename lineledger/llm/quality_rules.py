"""Quality rules as a learned decision list.

Sequential covering (in the manner of IREP and RIPPER) grows one conjunction of thresholds at a time on
two thirds of the labelled rows, prunes it on the rest, and removes the rows it covers. What comes out is an
ordered list of readable conditions, run as one conditional Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineledger.llm import words as W
from lineledger.llm.tables import id_and_text, saved, sources

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks"]
REPEAT_WINDOW = 8
_SYMBOLS = W.byte_class("#*$%&|<>")
_UPPER = W.byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = W.byte_class("0123456789")
_MARKS = W.byte_class("!?;:=_~^+/\\")


def _counted(text_col: str):
    """Adds the counts of ``text_col`` to whole batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in _counts(batch[text_col]):
                rows = batch.slice(first, len(found[0]))
                yield pa.RecordBatch.from_arrays([*rows.columns, *[pa.array(x.astype(np.int64)) for x in found]], [*batch.schema.names, *COUNTS])
    return run


def _counts(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    for part in W.slices(texts):
        words = part.words()
        rows = W.lines(part, words)
        owner = np.repeat(np.arange(len(part)), np.diff(rows.bounds))
        _, different = W.distinct(owner, part.hash_spans(rows.start, rows.end), len(part))
        low, high = part.offsets[:-1], part.offsets[1:]
        over = lambda flags: W.sums(flags, low, high)
        found = [
            words.counts(), over(W.CODE_POINT[part.data] & ~W.SPACE[part.data]), over(_SYMBOLS[part.data]),
            np.diff(rows.bounds) - np.diff(different),
            W.sums(W.repeated(words, REPEAT_WINDOW), words.bounds[:-1], words.bounds[1:]),
            np.diff(rows.bounds), over(_UPPER[part.data]), over(_DIGITS[part.data]), over(_MARKS[part.data]),
        ]
        yield part.first, found


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the counts that rules are made of, one row per row of ``docs``; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``), n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in runs of eight that the text holds twice or more), n_lines
    (lines with a word), n_upper, n_digits, and n_marks (unusual punctuation).
    """
    return _with_counts(id_and_text(docs, id_col, text_col), "text").drop("text")


def _with_counts(docs: DataFrame, text_col: str) -> DataFrame:
    schema = T.StructType([*docs.schema.fields, *[T.StructField(c, T.LongType()) for c in COUNTS]])
    return docs.mapInArrow(_counted(text_col), schema)


RATIOS = {
    "symbols_per_char": ("n_symbols", "word_chars"), "upper_per_char": ("n_upper", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"), "marks_per_char": ("n_marks", "word_chars"),
    "repeats_per_word": ("n_repeat_words", "n_words"), "copies_per_line": ("n_dup_lines", "n_lines"),
    "chars_per_word": ("word_chars", "n_words"), "words_per_line": ("n_words", "n_lines"),
}


def _ratio(name: str) -> Column:
    """A ratio of two counts; 0 where there is nothing to divide by."""
    over, under = RATIOS[name]
    return F.coalesce(F.try_divide(F.col(over), F.col(under)), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return _ratio(self.name) >= self.threshold if self.above else _ratio(self.name) < self.threshold

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.name] >= self.threshold if self.above else values[self.name] < self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for condition in rule:
        out &= condition.holds(values)
    return out


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition of the largest information gain (FOIL) until only bad rows are left."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad[inside]).any():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, chosen = 1e-9, None
        for name, column in values.items():
            cuts = np.unique(np.quantile(column[inside], np.linspace(0, 1, 65)))
            for cut in (cuts[1:] + cuts[:-1]) / 2:
                for above in (True, False):
                    now = inside & ((column >= cut) == above)
                    q, m = (now & bad).sum(), (now & ~bad).sum()
                    if q and (gain := q * (np.log2(q / (q + m)) - np.log2(p / (p + n)))) > best:
                        best, chosen = gain, Condition(name, above, float(cut))
        if chosen is None:
            break
        rule += (chosen,)
        inside &= chosen.holds(values)
    return rule


def learn(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_conditions: int = 3,
          most_rules: int = 12, seed: int = 7) -> list[Rule]:
    """An ordered list of conjunctions that pick bad rows.

    Each rule is pruned to the length that does best on rows it wasn't grown on, and the list ends at the first
    rule of which less than ``precision`` of those rows are bad. Without rows of both kinds there are no rules.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    draw = np.random.default_rng(seed)
    while len(rules) < most_rules and (bad & left).sum() >= 4 and (~bad & left).any():
        grown = left & (draw.random(len(bad)) < 2 / 3)
        held = left & ~grown
        if not (bad & grown).any():
            break
        rule = _grow({k: v[grown] for k, v in values.items()}, bad[grown], most_conditions)

        def worth(short: Rule) -> tuple[float, int]:
            hit = held & _covered(short, values, len(bad))
            return ((hit & bad).sum() + 1) / (hit.sum() + 2), -len(short)

        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        hit = held & _covered(rule, values, len(bad))
        if not hit.any() or (hit & bad).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~_covered(rule, values, len(bad))
    return rules


def as_column(rules: list[Rule]) -> Column:
    """The 1-based number of the first rule that a row meets, else 0."""
    out = None
    for number, rule in enumerate(rules, 1):
        condition = F.lit(True)
        for part in rule:
            condition &= part.column()
        out = F.when(condition, number) if out is None else out.when(condition, number)
    return F.lit(0) if out is None else out.otherwise(0)


BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def learned_rules(statistics: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> list[Rule]:
    """Rules from at most ``training_rows`` labelled documents (``labels``: doc_id, quality), taken by the hash of their id.

    Labels that are null, and ids labelled both ways, are not learned from.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most").drop("_most"))
    rows = (statistics.where(f"not ({BASE_FAILED})").dropDuplicates(["doc_id"]).join(known, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
            .select((F.col("quality") == 0).alias("bad"), *[_ratio(name).alias(name) for name in RATIOS]).toPandas())
    return learn({name: rows[name].to_numpy(float) for name in RATIOS}, rows["bad"].to_numpy(bool))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = 20_000) -> DataFrame:
    """The statistics of every document with base_failed, rule (the number of the rule met, else 0) and kept.

    base_failed: fewer than 20 words, or over 30% of them in repeated runs of eight. Rules are learned from labelled
    documents that pass this, and applied to all. kept: not base_failed and no rule met. Rows with a null or
    repeated doc_id are judged like any other; an empty table gives an empty result.
    """
    found = saved(text_statistics(docs, id_col, text_col), "statistics")
    rules = learned_rules(found, labels, training_rows)
    return (found.withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("rule", as_column(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def passing(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge`` keeps."""
    rules = learned_rules(saved(text_statistics(docs, id_col, text_col), "statistics"), labels, training_rows)
    plain = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])  # no name meets one of the counts
    kept = _with_counts(plain, f"_{docs.columns.index(text_col)}").where(~F.expr(BASE_FAILED) & (as_column(rules) == 0))
    return kept.drop(*COUNTS).toDF(*docs.columns)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the base rule and the learned decision list keep."""
    read = spark.read.parquet
    return judge(read(sources(sf_dir, "documents")), read(sources(sf_dir, "labels"))).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "rule")

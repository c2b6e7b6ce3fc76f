"""Prepares a corpus for training, stage by stage.

Toxic documents go, recurring lines are cut, one document of each group of
near-duplicates stays, sources are mixed to their target weights, and the result
is encoded to token ids. Each stage is stored before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, mixing, near_duplicates, queries, recurring_lines, toxicity
from panelcast.llm.storage import read, stored


def _with(docs: DataFrame, added: list[str], operator: Callable[[DataFrame], DataFrame], chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``chosen`` of what ``operator`` returns, with the columns of ``docs``.

    The operator adds the columns ``added``. Columns of ``docs`` with these names are set aside meanwhile.
    """
    aside = {c: f"_input_{c}" for c in added if c in docs.columns}
    out = chosen(operator(docs.withColumnsRenamed(aside))).drop(*added)
    return out.withColumnsRenamed({v: k for k, v in aside.items()}).select(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.3 against a classifier fitted to the labels.

    Null and empty texts score like a text without words and stay. Repeated rows
    are treated alike. Without documents there is nothing to fit and no row.
    """
    weights = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return _with(docs, ["toxicity"], lambda d: toxicity.score_toxicity(d, weights), lambda d: d.where("toxicity < 0.3"))


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the lines that recur in others; ``n_chars`` follows the new text.

    Null and empty texts have no lines and stay as they are. Repeated rows lose the same lines.
    """
    length = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("bigint")
    return _with(docs, ["n_lines", "n_dropped"], recurring_lines.drop_recurring_lines, lambda d: d.withColumn("n_chars", length))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Null and blank texts are like nothing and stay, as do rows without an id.
    A row that was delivered twice has one id, so both stay or go.
    """
    gone = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; a null source is one of its own."""
    repeated = F.explode(F.sequence(F.lit(1), "copies"))
    return _with(docs, ["copies", "source_size", "target"], mixing.mix, lambda d: d.where("copies > 0").withColumn("copies", repeated))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix; null and empty texts have none."""
    return byte_bpe.encode(docs, byte_bpe.rank_file(queries.tokenizer_path("byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", remove_toxic),
    ("recurring lines", cut_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Prepare the documents table for training: drop toxic texts and near copies, hide secrets, mix, and pack.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last
return the columns of `docs`. Each result is written as Parquet and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fdspark.llm import mixing, near_duplicates, packing, secrets, toxicity
from fdspark.llm.jobs import MIXTURE
from fdspark.llm.tables import held_out, stored
from fdspark.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below 0.5."""
    labels = load_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.train_tagger(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity of 0.8 or more)."""
    found = near_duplicates.near_duplicates(docs, words=5, percent=80)
    dropped = stored(found.where("not kept").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that languages meet their target shares of tokens; only junk is left out."""
    labelled = mixing.labelled_domains(docs, load_table(spark, sf_dir, "labels"))
    return mixing.mixed_documents(docs, mixing.mix(docs, labelled, MIXTURE, kept=[d for d in MIXTURE if d != "junk"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2048."""
    return packing.pack(docs, packing.default_tokenizer(), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing each result before the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs

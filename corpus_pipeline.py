"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and writes its own
result as Parquet, so a run can be followed stage by stage and a lost executor
costs no finished stage.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import decontamination, packing, repeats, similar, toxicity
from isobar.llm.frames import read_table
from isobar.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; nulls and empty texts stay."""
    model = toxicity.trained_on(spark, sf_dir)
    return docs.where(toxicity.toxicity("text", model)["score"] < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word runs.

    Rows without an id and texts without words stay; rows that share an id stay or go together.
    """
    groups = similar.similar_documents(docs, shingle=5, percent=80)
    return docs.join(groups.where("doc_id > component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that earlier ones have too.

    A document of which nothing remains goes; one without repeats keeps its text as it is.
    """
    kept = repeats.without_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    changed = F.col("n_removed") > 0
    new = {"doc_id": F.col("doc_id"), "text": F.when(changed, F.col("kept_text")).otherwise(F.col("text"))}
    old = {name: F.col("other")[name] for name in docs.columns if name not in new}
    if "n_chars" in old:
        old["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(old["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return kept.select(*((new | old)[name].alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences, ids included."""
    return packing.pack_documents(docs, packing.tokenizer_file(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; the stages' results stay in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/isobar/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{place}")
        docs = spark.read.parquet(f"{folder}/stage-{place}")
    return docs

"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents so far and the folder of
the tables; the documents it returns are written and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm import language, line_templates, mixing, packing, simhash
from trackflow.llm.tokens import default_tokenizer
from trackflow.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and name the language of those that come without one.

    The given languages are learnt from; where there are none, none can be named.
    """
    model = language.train(docs, F.lit(True))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (language.identify(docs, model).filter(F.col("lang_pred") != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has too, and documents that consist of such lines."""
    return (line_templates.drop_recurring_lines(docs)
            .filter((F.col("lines_dropped") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.first_of_each_group(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target weight asks for."""
    return mixing.mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_recurring_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

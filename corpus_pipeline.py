"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last return the `documents` schema and drop extra columns. Empty input produces empty output, null
languages and sources pass through, and rows with a null ID are never treated as duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstream.llm.exact_dedup import find_exact_duplicates
from tillstream.llm.pii import replace_personal_data
from tillstream.llm.quality import apply_quality_rules
from tillstream.llm.queries import read_table, get_surrogate_key, build_training_pieces
from tillstream.llm.simhash import simhash_components
from tillstream.llm.staging import stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, short, repetitive and boilerplate-heavy documents."""
    return _recompute_n_chars(apply_quality_rules(docs).filter("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the highest ID per text and drop duplicate rows. Null text is treated as empty."""
    return _exclude_documents(
        docs, find_exact_duplicates(docs).filter("NOT kept")
    ).distinct()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with the lowest ID per SimHash component. Texts with no words share a component."""
    components = simhash_components(docs, shingle_words=3, radius=3)
    return _exclude_documents(docs, components.filter("doc_id != component_id"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(replace_personal_data(docs, get_surrogate_key(spark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into token sequences, returning one row per piece with its token IDs."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS).join(
        excluded_docs.select("doc_id"), "doc_id", "left_anti"
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)

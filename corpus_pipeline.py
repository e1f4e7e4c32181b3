"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``:

1. ``language``: documents in which no language can be recognised go;
2. ``near_duplicates``: one document of each group of near copies stays;
3. ``repeated_passages``: passages that occur earlier in the corpus are cut out;
4. ``mix``: sources are repeated or thinned out to their target weights;
5. ``pack``: documents are placed in sequences of 2,048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.language import UNDETERMINED, language_of, learn_profiles
from rillet.llm.mixing import mixed_documents
from rillet.llm.near_duplicates import without_near_duplicates
from rillet.llm.packing import pack, token_pieces
from rillet.llm.repeated_passages import without_repeats
from rillet.llm.tables import prepare, read_table, stored
from rillet.llm.vocabulary import Vocabulary, default_tokenizer


def recognise_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; profiles are learned from all of ``docs``.

    If no document names its language, there is nothing to compare with, and all texts with a letter stay.
    """
    prepare(spark)
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(F.col("text"), profiles)
    judged = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return judged.where(F.col("found.lang") != UNDETERMINED).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    prepare(spark)
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out strings of 100 bytes or more that occur earlier; ``n_chars`` follows the text."""
    prepare(spark)
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights."""
    prepare(spark)
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens; the result has one row per piece, with its token ids."""
    prepare(spark)
    return pack(token_pieces(docs, Vocabulary.load(default_tokenizer()), keep_ids=True))


STAGES = [
    ("language", recognise_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

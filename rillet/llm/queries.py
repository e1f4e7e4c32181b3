"""The operators of this subpackage applied to the stored tables, ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.collocations import collocations
from rillet.llm.embedding_neighbours import linked_embeddings
from rillet.llm.language import language_of, learn_profiles
from rillet.llm.mixing import mix_sources, words_taken
from rillet.llm.packing import pack, token_pieces
from rillet.llm.quality_rules import judge_quality
from rillet.llm.repeated_passages import remove_repeats
from rillet.llm.rule_ensemble import classify_quality
from rillet.llm.section_tokens import section_token_counts
from rillet.llm.tables import fold, read_table, stored
from rillet.llm.token_alignment import TokenizerPair, aligned_tokens, with_link_strength
from rillet.llm.toxicity import learn_toxicity
from rillet.llm.vocabulary import Vocabulary, default_piece_model, default_tokenizer
from rillet.llm.web_archives import read_archives, write_archives
from rillet.session import scratch_path


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop each document by weighted rule votes, after two hard limits on length and repetition."""
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("good_probability") >= 0.5)).alias("kept"),
                         "good_probability")


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of each whole document."""
    return section_token_counts(read_table(spark, data_dir, "documents"), Vocabulary.load(default_tokenizer()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by rules learned from four fifths of the labelled ones."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    mixed = words_taken(mix_sources(read_table(spark, data_dir, "documents"), "doc_id"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, learned from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from profiles of three quarters of the documents."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    found = language_of(F.col("text"), learn_profiles(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's token pieces in as few sequences of 2,048 tokens as possible."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), Vocabulary.load(default_tokenizer()), keep_ids=True)
    return pack(pieces).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs earlier in the corpus, and the digest of what is left."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.col("n_bytes") - F.length("kept")
    return cut.select("doc.doc_id", "n_bytes", removed.cast("bigint").alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of near-duplicates of every embedding and the group it belongs to."""
    return linked_embeddings(read_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives that hold equal payloads once, and list the records read back."""
    folder = scratch_path(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        F.col("page_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of two or three words in each language."""
    return collocations(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its links are in the corpus."""
    pair = TokenizerPair.load(default_tokenizer(), default_piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(aligned_tokens(read_table(spark, data_dir, "documents"), pair).select("doc_id", "n_a", "n_b", "links", digest), "token-links")
    n_links = F.size("links").cast("bigint")  # each group ends in one link
    return with_link_strength(aligned, pair).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum", "groups_sha256")

"""Jobs over a folder that holds the corpus tables; each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import exact_dedup, language_id, language_model, lexical_search, mixing, near_dedup, packing, quality, quality_classifier, substring_dedup, token_counts, transcripts
from panelcast.llm.texts import fold, read_table, tokenizer_dir


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    network = language_id.fit_network(docs.where(~held_out))
    found = language_id.identify_languages(docs, network, [F.col("doc_id"), held_out.alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits in 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), f"{tokenizer_dir()}/byte_bpe_50k.json")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a language model that learned from six sevenths of them."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 7) == 2)


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation with its recovered role, in canonical form."""
    turns = read_table(spark, data_dir, "conversations")
    return transcripts.format_turns(turns, transcripts.fit_turn_model(turns))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), f"{tokenizer_dir()}/word_bpe_49k.json")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays for its text."""
    return exact_dedup.copy_groups(read_table(spark, data_dir, "documents"))


def mix_equally(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus resampled so that every source holds the same expected number of documents."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_dedup.near_duplicate_components(read_table(spark, data_dir, "documents"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from four fifths of the labelled documents."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = quality_classifier.score_quality(docs, labels, fold(F.col("doc_id"), 5) == 0)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, what is left without passages of 100 bytes that occur earlier."""
    cut = substring_dedup.cut_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )

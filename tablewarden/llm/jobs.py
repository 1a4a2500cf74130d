"""Prebuilt jobs for a directory of tables: documents, pages, embeddings, benchmark, labels and conversations."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from tablewarden.llm import bpe, conversations, licenses, packing, warc
from tablewarden.llm.alignment import (
    TokenizerAligner,
    count_documents_per_link,
    with_link_scores,
)
from tablewarden.llm.corpus import sample_quality_examples, read_corpus
from tablewarden.llm.decontamination import with_benchmark_overlap
from tablewarden.llm.embedding_dedup import LshSearch, group_similar_embeddings
from tablewarden.llm.encoders import (
    ByteLevelEncoder,
    SentencePieceEncoder,
    tokenizer_file,
)
from tablewarden.llm.html_text import LineBlockExtractor
from tablewarden.llm.jaccard import group_by_jaccard_similarity
from tablewarden.llm.language import LanguageIdentifier
from tablewarden.llm.lm_scoring import score_corpus
from tablewarden.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from tablewarden.llm.sampling import in_fold
from tablewarden.plans.checkpoints import new_work_folder
from tablewarden.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC, with duplicates as revisit records, then read back, verify and summarize each record."""
    path = output or new_work_folder(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), path)
    return warc.resolve_revisits(warc.read_archives(spark, path)).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original_page_id").alias("refers_to"),
        col("error").isNull().alias("verified"),
    )


def license_scan(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Detect license notices in each document and list the license families confirmed by a template match.

    The classifier is loaded from the local ``model_file`` if it exists. Otherwise it is trained and, if a path was
    given, saved there.
    """
    if model_file and Path(model_file).exists():
        model = licenses.LicenseClassifier.load(model_file)
    else:
        model = licenses.LicenseClassifier.fit(read_table(spark, data_dir, "documents"))
        if model_file:
            model.save(model_file)
    docs = read_corpus(spark, data_dir, "documents")
    findings = model.findings(col("text"))
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id",
        licenses.top_family(col("findings")).alias("license"),
        licenses.confirmed_families(col("findings")).alias("families"),
        "findings",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict every document's language from its text."""
    held_out = in_fold(col("doc_id"), 2, 4)
    model = LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = read_corpus(spark, data_dir, "documents").select(
        "doc_id", model.identify(col("text")).alias("found")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "found.*"
    ).withColumnRenamed("language", "lang_pred")


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """For each document, count the words that overlap the benchmark and the benchmark items matched."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", col("text").alias("overlap")
    )
    overlaps = with_benchmark_overlap(
        docs, read_table(spark, data_dir, "benchmark"), window, text_column="overlap"
    )
    return overlaps.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_string_list(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    text = LineBlockExtractor().main_text(col("html"))
    pages = read_corpus(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", char_length("text").cast("long"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels of 75% of the documents and score every document's text."""
    held_out = in_fold(col("doc_id"), 2, 4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = QualityClassifier.fit(
        sample_quality_examples(read_table(spark, data_dir, "documents"), labels)
    )
    docs = read_corpus(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, cosine: float = 0.98
) -> DataFrame:
    """Group each label's near-duplicate embeddings by cosine similarity, and keep the first of each group."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), LshSearch(cosine)
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    round_trip = bpe.round_trip(col("text"), bpe.Tokenizer.load(tokenizer_dir))
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    return docs.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        _hash_string_list(col("coded.ids").cast("array<string>")).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def ngram_jaccard_join(
    spark: SparkSession, data_dir: str, similarity: float = 0.75
) -> DataFrame:
    """Link documents by Jaccard similarity of five-word shingles, and return each one's component and link count."""
    return group_by_jaccard_similarity(
        read_corpus(spark, data_dir, "documents"), similarity
    )


def lm_scoring(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a language model on 80% of the documents and score every document with it and a unigram baseline."""
    held_out = in_fold(col("doc_id"), 1, 5)
    return score_corpus(
        read_corpus(spark, data_dir, "documents"),
        bpe.Tokenizer.load(tokenizer_dir),
        held_out,
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation with minimum-cost edits, and return its turns with an audit of the changes."""
    return conversations.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document, and count the links that match the corpus's most frequent mappings."""
    aligned = _align_documents(
        spark, data_dir, tokenizer_dir, "n_a", "n_b", "n_groups", "groups", "links"
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = with_link_scores(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def token_translation_table(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute the document frequency of each pair of token ids linked across two tokenizers."""
    return count_documents_per_link(
        _align_documents(spark, data_dir, tokenizer_dir, "links")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document chunks to training sequences with little padding, and return their positions and checksums."""
    chunks = _load_document_chunks(
        spark, data_dir, tokenizer_dir, packing.SEQUENCE_TOKENS
    )
    with_checksums = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(with_checksums)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    tokens: int = packing.SEQUENCE_TOKENS,
    pad_id: int = 0,
) -> DataFrame:
    """Pack all documents into padded training sequences, with the lengths needed to build an attention mask."""
    assigned = packing.assign_chunks_to_sequences(
        _load_document_chunks(spark, data_dir, tokenizer_dir, tokens), tokens
    )
    return packing.assemble_sequences(assigned, pad_id, tokens)


def _align_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None, *fields: str
) -> DataFrame:
    file_a, file_b = (
        tokenizer_file(name, tokenizer_dir) for name in (BYTE_LEVEL_FILE, PIECE_FILE)
    )
    aligned = (
        TokenizerAligner(ByteLevelEncoder(file_a), SentencePieceEncoder(file_b))
        .align(col("text"), *fields)
        .alias("aligned")
    )
    return (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", aligned)
        .select("doc_id", "aligned.*")
    )


def _load_document_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None, tokens: int
) -> DataFrame:
    encoder = ByteLevelEncoder(
        tokenizer_file(BYTE_LEVEL_FILE, tokenizer_dir), plain_specials=False
    )
    return packing.chunk_documents(
        read_corpus(spark, data_dir, "documents"), encoder, EOS_TOKEN_ID, tokens
    )


def _hash_string_list(strings: Column) -> Column:
    return sha2(concat_ws(",", strings), 256)

"""Convert raw documents to training tokens: filter by quality and language, deduplicate, decontaminate and tokenize.

Each stage takes a session, the previous stage's output, and the directory containing the corpus tables. All stages but
the last preserve the input columns, regardless of their names. Empty input produces empty output.
Run it as ``python corpus_pipeline.py run --data-dir FOLDER --output FOLDER``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tablewarden.cli import build_job_parser, main
from tablewarden.llm.bpe import Tokenizer, encode
from tablewarden.llm.corpus import sample_quality_examples, read_corpus
from tablewarden.llm.decontamination import drop_contaminated
from tablewarden.llm.jaccard import drop_near_duplicates
from tablewarden.llm.language import LanguageIdentifier, is_reliable
from tablewarden.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from tablewarden.sources.files import output_folder, publish_parquet
from tablewarden.sources.schemas import as_struct
from tablewarden.sources.tables import read_table, read_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``data_dir``.

    Null and blank texts are always dropped. If there are no labels, all other rows are kept. Each text is scored
    independently without truncation, so duplicate rows get the same result. The threshold is inclusive.
    """
    model = QualityClassifier.fit(
        sample_quality_examples(*read_tables(spark, data_dir, "documents", "labels"))
    )
    return docs.filter(model.score(col("text")) >= QUALITY_THRESHOLD)


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language in the ``documents`` table.

    If that table has no ``lang`` labels, all rows are kept. Each text is classified independently without truncation,
    so duplicate rows get the same result and the input needs no ``lang`` column. Texts tied between two languages are
    dropped.
    """
    model = LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents").to(
            as_struct("text string, lang string")
        )
    )
    return (
        docs.filter(is_reliable(model.identify(col("text"))))
        if model.languages
        else docs
    )


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of exact or near duplicates, plus all documents without a match.

    Texts are compared without truncation, and null or blank texts never match. Duplicate rows are kept once, different
    texts sharing an id are evaluated independently, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Each text is searched independently without truncation, so duplicate rows get the same result. Null and empty texts
    are kept.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, replacing any existing columns with those names.

    All rows are kept, including duplicates. Texts are encoded without truncation; null or empty texts have no tokens.
    """
    encoded_df = docs.withColumn("token_ids", encode(col("text"), Tokenizer.load()))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_identified_language),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("tokens", tokenize),
]


def run(
    spark: SparkSession, data_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``. Each publishes a Parquet table under ``output`` for the next stage to read.

    With ``resume``, start from the first stage whose output table does not exist.
    """
    folder = output_folder(spark, output, "corpus")
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = folder / name
        resume = resume and folder.exists(name)
        docs = (
            spark.read.parquet(path)
            if resume
            else publish_parquet(stage(spark, docs, data_dir), path)
        )
    return docs


if __name__ == "__main__":
    raise SystemExit(
        main(parser=build_job_parser("corpus_pipeline.py", __doc__, {"run": run}))
    )

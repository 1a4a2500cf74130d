"""Build an inventory of the datasets in an export folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, translate

from tablewarden.functions.clock import to_utc_timestamp_ntz
from tablewarden.functions.numbers import sum_or_zero
from tablewarden.functions.text import parse_date
from tablewarden.operators.combine import union_all
from tablewarden.sources.csv import csv_reader
from tablewarden.sources.datasets import all_current_paths
from tablewarden.sources.files import Folder, list_data_files, is_data_file


def inventory(folder: Folder) -> DataFrame:
    """List CSV datasets recursively, with each one's row count, file count, bytes and last modified time (UTC).

    A dataset is a file or folder named ``*.csv``. ``export_date`` is set for datasets under a ``YYYY/MM/DD`` path. For
    datasets published through a manifest, only the current version is included.
    """
    paths = all_current_paths(folder)
    record_counts_df = (
        csv_reader(folder.spark)
        .schema("first_field string")
        .option("recursiveFileLookup", True)
        .csv(paths)
        .groupBy(col("_metadata.file_path").alias("file"))
        .agg(count("*").alias("records"))
        .select(folder.relative_path(col("file")).alias("path"), "records")
        .filter(is_data_file(col("path")))
    )
    # Header-only files produce no records, so take sizes from the file listing.
    files_df = union_all([list_data_files(folder, paths), record_counts_df]).withColumn(
        "path", _extract_dataset_path(col("path"))
    )
    date_path = regexp_extract(
        "path", r"(?:\A|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+\z", 1
    )
    return (
        files_df.filter(col("path") != "")
        .groupBy(
            "path",
            parse_date(translate(date_path, "/", "-")).alias("export_date"),
            regexp_extract("path", r"([^/]+)\.csv\z", 1).alias("table_name"),
        )
        .agg(
            sum_or_zero("records").alias("row_count"),
            count("bytes").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            to_utc_timestamp_ntz(F.max("modified")).alias("last_modified"),
        )
    )


def _extract_dataset_path(file_path: Column) -> Column:
    """Return the path through the first component ending in ``.csv``, or an empty string if there is none."""
    return regexp_extract(file_path, r"\A(.*?\.csv)(?:/|\z)", 1)

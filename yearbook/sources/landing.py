"""Read and write the landing zone, which stores response bodies in directories partitioned by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import MissingInputError
from yearbook.operators.skew import lookup_join
from yearbook.sources.responses import SERIES_KEYS
from yearbook.storage import files
from yearbook.storage.editions import new_edition, require_edition
from yearbook.storage.trees import list_tree
from yearbook.storage.workspace import materialize_as_parquet

_PARTITION_COLUMNS = ("provider", "code")


def get_latest_bodies(payloads: DataFrame) -> DataFrame:
    """Return the latest non-empty HTTP 200 body per series and page. Bodies are excluded from the ranking step."""
    successful = payloads.where("status = 200 AND body != ''")
    latest_keys = successful.groupBy(*SERIES_KEYS, "page").agg(
        F.expr("max(struct(fetched_at, response_id)) AS newest")
    )
    latest_responses = lookup_join(
        successful, latest_keys.select("newest.response_id"), ["response_id"]
    )
    return latest_responses.dropDuplicates(["response_id"]).select(
        *SERIES_KEYS, "page", "body"
    )


def land_bodies(bodies: DataFrame, root: str) -> None:
    """Write response bodies partitioned by `provider` and `code`, with many bodies per file.

    One file per body would create too many small files. Rebalancing writes a rare code to a single file and
    spreads a skewed code across many tasks.
    """
    with new_edition(bodies.sparkSession, root) as edition:
        edition.write(
            "bodies",
            bodies.hint("rebalance", *_PARTITION_COLUMNS),
            partition_by=_PARTITION_COLUMNS,
        )


def scan_landed_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of `land_bodies`. The schema is explicit, so a code like `007` remains a string."""
    bodies = require_edition(spark, root, "Land the responses first.").read("bodies")
    # Empty partition values are written to the default partition and read back as null.
    return bodies.fillna("", list(_PARTITION_COLUMNS))


def scan_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a downloader's drop folder, one body per file, into the `payloads` schema.

    Files are stored under `provider=<p>/entity=<e>/code=<c>/`, with values percent-encoded as needed. Each directory
    holds the pages of one successful download, and the last number in a file name, if any, is the page number.
    The result is materialized so that each file is read only once.
    """
    if not files.exists(spark, folder):
        raise MissingInputError(
            f"There are no responses: the drop folder {folder} is absent."
        )
    # Extract the keys from each path on the executors to avoid partition discovery across all directories.
    encoded_keys = {
        key: f"get(regexp_extract_all(file_path, '(?s)^.*/{key}=([^/]*)/'), 0)"
        for key in SERIES_KEYS
    }
    return materialize_as_parquet(
        _read_whole_files(spark, folder)
        .withColumns(
            {
                key: _percent_decode(F.expr(value_sql))
                for key, value_sql in encoded_keys.items()
            }
        )
        .withColumn("file_name", F.substring_index("file_path", "/", -1))
        .selectExpr(
            "xxhash64(provider, entity, code, file_name) AS response_id",
            "xxhash64(provider, entity, code) AS request_id",
            *SERIES_KEYS,
            "coalesce(try_cast(regexp_extract(file_name, '([0-9]+)[^0-9]*$') AS int), 1) AS page",
            "1 AS attempt",
            "modified_at AS fetched_at",
            "200 AS status",
            "content AS body",
        )
    )


def _read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_path`, `modified_at` and `content` of every non-empty file."""
    tree = list_tree(spark, folder)
    if tree and tree.is_readable():
        return tree.where(F.col("n_bytes") > 0).contents()
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        _percent_decode(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)

"""The garment feed interchange format: UTF-8 files, each containing one JSON array of records."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.schemas import GARMENT_FEED

UNREADABLE_FILE = "unreadable_file"
# Each file is parsed by a single task, so it must fit in that task's memory.
TARGET_FILE_BYTES = 16 * 2**20
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}

# The JSON field name of each feed column.
FIELD_NAMES = {
    "listing_id": "ProductUrlId",
    "product_id": "ProductId",
    "product_name": "name",
    "gender": "gender",
    "category": "category",
    "size_label": "size",
    "brand": "brand",
    "color": "color",
    "shoulder_width": "shoulderWidth",
    "chest_width": "chestWidth",
    "chest_round": "chestRound",
    "waist_width": "waistWidth",
    "waist_round": "waistRound",
    "pelvis_round": "pelvisRound",
    "hip_width": "hipWidth",
    "hip_round": "hipRound",
    "thigh_width": "thighWidth",
    "thigh_round": "thighRound",
    "fetched_at": "fetchedAt",
}

_CORRUPT_RECORD_COLUMN = "_unparsed"


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON feed files and map the records to the feed table's schema.

    Missing fields and unparseable IDs or timestamps become null; unknown fields are ignored. A
    malformed file yields one row with its path in ``unreadable_file`` and nulls elsewhere.
    """
    # Read every field as a string so that one type mismatch cannot invalidate the whole file.
    string_schema = ", ".join(
        f"{name} string" for name in [*FIELD_NAMES.values(), _CORRUPT_RECORD_COLUMN]
    )
    # Without an explicit encoding, Spark seeks back in the file for the raw text of every number.
    raw_df = spark.read.json(
        path,
        string_schema,
        multiLine=True,
        encoding="UTF-8",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    return raw_df.select(
        *(
            F.col(FIELD_NAMES[column.name]).try_cast(column.dataType).alias(column.name)
            for column in GARMENT_FEED
        ),
        F.when(F.isnotnull(_CORRUPT_RECORD_COLUMN), F.col("_metadata.file_path")).alias(
            UNREADABLE_FILE
        ),
    )


def write_feed_files(feed: DataFrame, path: str) -> None:
    """Write feed rows in the format read by :func:`read_feed_files`, omitting null fields."""
    fields = [F.col(column).alias(FIELD_NAMES[column]) for column in feed.columns]
    json_record = F.to_json(F.struct(*fields), JSON_OPTIONS)
    write_json_arrays(feed, json_record, path)


def write_json_arrays(
    df: DataFrame, json_record: Column, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write each row's ``json_record`` string to files containing one JSON array each.

    Each task starts a new file once it has buffered ``file_bytes``, so no shuffle is needed.
    """

    def build_file_batch(chunks: list[bytes]) -> pa.RecordBatch:
        payload = b"[" + b",\n".join(chunks) + b"]"
        return pa.record_batch({"value": pa.array([payload], pa.string())})

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in filter(len, batches):
            records = pa.ListArray.from_arrays(
                [0, len(batch)], batch["record"].cast(pa.binary())
            )
            chunks.append(pc.binary_join(records, b",\n")[0].as_py())
            if sum(map(len, chunks)) >= file_bytes:
                yield build_file_batch(chunks)
                chunks = []
        if chunks:
            yield build_file_batch(chunks)

    arrays_df = df.select(json_record.alias("record")).mapInArrow(
        to_json_arrays, "value string"
    )
    arrays_df.write.option("maxRecordsPerFile", 1).text(path)

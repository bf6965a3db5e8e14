"""Export trips as JSON Lines for consumers outside Spark."""

import uuid
from posixpath import split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions.times import JSON_TIME_FORMAT
from tripwright.sources.files import HadoopFileSystem

_EXPORT_MARKER = "_trips_export"

# Schema of an exported trip, with timestamps serialized as strings.
EXPORTED_TRIP = schemas.build_schema(
    **{
        field.name: schemas.TEXT if field.dataType == schemas.TIME else field.dataType
        for field in schemas.TRIP
    }
)


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object, with explicit nulls and microsecond-precision timestamps."""
    return df.select(
        F.to_json(
            F.struct("*"),
            {"ignoreNullFields": "false", "timestampNTZFormat": JSON_TIME_FORMAT},
        )
    )


def export_trips_json(trips_df: DataFrame, export_dir: str) -> str:
    """Write one JSON object per trip, with nested arrays and explicit nulls, to ``export_dir`` and return that path.

    Files are staged in the hidden sibling directory ``.<name>.exports`` and swapped in once complete, so readers see
    exactly one export and a failed run leaves the previous one intact. The replaced export is kept in the hidden
    directory as a backup. Raises ``ValueError`` if ``export_dir`` is non-empty and is not an export.
    """
    fs = HadoopFileSystem(trips_df.sparkSession, export_dir)
    if (
        existing_files := fs.names(export_dir)
    ) and _EXPORT_MARKER not in existing_files:
        raise ValueError(f"{export_dir} holds files that are not an export of trips")
    fs.make_folder(export_dir)
    parent, name = split(fs.absolute(export_dir))
    staging_dir, backup_dir = (
        f"{parent}/.{name}.exports/{prefix}-{uuid.uuid4().hex}"
        for prefix in ("draft", "replaced")
    )
    to_json_lines(trips_df.select(*schemas.TRIP.names)).write.text(staging_dir)
    fs.write_text(f"{staging_dir}/{_EXPORT_MARKER}")
    fs.move(export_dir, backup_dir)
    try:
        fs.move(staging_dir, export_dir)
    except BaseException:
        fs.move(backup_dir, export_dir)
        raise
    return export_dir


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported trips as a consumer would, adding ``field_count``, the number of JSON keys on each line."""
    lines_df = spark.read.text(export_dir)
    parsed_df = lines_df.select(
        F.from_json("value", EXPORTED_TRIP).alias("trip"),
        F.expr("size(json_object_keys(value)) AS field_count"),
    )
    return parsed_df.select("trip.*", "field_count")

"""Read raw log exports in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    greatest,
    json_array_length,
    lit,
    when,
)

from clickprep import schemas

_CORRUPT_RECORD_COLUMN = "unfit_text"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse each line with the raw log schema.

    A valid line populates ``event``. An invalid line instead populates ``file``, the raw ``line``
    and a ``reason``:

    - ``malformed``: not exactly one complete JSON object, or a value does not match its type.
    - ``incomplete``: a required column is null or missing.
    """
    event = from_json(
        "value",
        schemas.extend(schemas.RAW_LOG, **{_CORRUPT_RECORD_COLUMN: schemas.TEXT}),
        {
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            "allowSingleQuotes": "false",
        },
    )
    parsed_df = spark.read.text(path).select(
        "value", "_metadata.file_path", event.alias("event")
    )

    # The parser stops after the first JSON value on a line, so two concatenated records would be
    # accepted as one. Parsing the line as the contents of an array detects this.
    json_value_count = json_array_length(concat(lit("["), "value", lit("]")))
    is_malformed = col("event")[
        _CORRUPT_RECORD_COLUMN
    ].isNotNull() | ~json_value_count.eqNullSafe(1)
    is_incomplete = greatest(
        *[col("event")[name].isNull() for name in schemas.RAW_LOG_REQUIRED]
    )
    reason = when(is_malformed, "malformed").when(is_incomplete, "incomplete")

    is_invalid = col("reason").isNotNull()
    return parsed_df.withColumn("reason", reason).select(
        when(~is_invalid, col("event").dropFields(_CORRUPT_RECORD_COLUMN)).alias(
            "event"
        ),
        when(is_invalid, col("file_path")).alias("file"),
        when(is_invalid, col("value")).alias("line"),
        "reason",
    )

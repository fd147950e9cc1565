"""Parser for the second export format, which packs all of a pair's actions into one delimited string."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revisit.functions.text import integer_pattern
from revisit.schema import NULLABLE_COLUMNS, PAIR_KEYS, TABLE_SCHEMAS, require_columns

# Entries are delimited by '#', and these fields within an entry by ':'.
ENTRY_FIELDS = ("item_id", "cat_id", "brand_id", "time_stamp", "action_type")


def _field_pattern(field: str) -> str:
    data_type = TABLE_SCHEMAS["user_log"][field]
    if data_type == "string":
        return "[^:]*"
    return (
        f"({integer_pattern(data_type)})?"
        if field in NULLABLE_COLUMNS["user_log"]
        else integer_pattern(data_type)
    )


def unpack_activity(export_df: DataFrame) -> DataFrame:
    """Explode ``activity_log`` into one typed row per entry.

    Malformed entries have null fields and ``is_valid`` set to false.
    """
    require_columns(
        export_df, ["row_id", *PAIR_KEYS, "activity_log"], "the packed export"
    )
    entry_pattern = ":".join(map(_field_pattern, ENTRY_FIELDS))
    entries_df = export_df.filter("activity_log != ''").selectExpr(
        "row_id", *PAIR_KEYS, "posexplode(split(activity_log, '#')) AS (place, entry)"
    )
    parsed_df = entries_df.selectExpr(
        "*",
        rf"IF(entry RLIKE r'^{entry_pattern}\z', split(entry, ':'), NULL) AS fields",
    )
    return parsed_df.selectExpr(
        "row_id",
        "place + 1 AS entry_no",
        *PAIR_KEYS,
        "fields IS NOT NULL AS is_valid",
        *(
            f"CAST(nullif(fields[{index}], '') AS {TABLE_SCHEMAS['user_log'][field]}) AS {field}"
            for index, field in enumerate(ENTRY_FIELDS)
        ),
    )

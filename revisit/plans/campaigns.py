"""Jobs that find prospective customers for merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisit.operators.lookalikes import (
    get_top_prospects,
    find_nearest_merchants,
    find_prospects,
)
from revisit.plans.features import read_clean_log
from revisit.sources.files import join
from revisit.sources.tables import read_table, write_table
from revisit.sources.workspace import resolve_output_folder


def lookalike_prospects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookalikes: int = 10,
    list_length: int = 20,
) -> DataFrame:
    """Return each merchant's top prospects: users who bought from similar merchants but never visited it.

    Merchants are compared by the cosine similarity of their stored embeddings. Writes the ``lookalikes``
    table with each merchant's nearest neighbours, their rank and their similarity.
    """
    neighbours = find_nearest_merchants(
        read_table(spark, data_dir, "merchant_vectors"), lookalikes
    )
    neighbours = write_table(
        neighbours,
        join(
            resolve_output_folder(spark, output_dir, "lookalike_prospects"),
            "lookalikes",
        ),
    )
    top_prospects = get_top_prospects(
        find_prospects(read_clean_log(spark, data_dir), neighbours), list_length
    )
    return top_prospects.select(
        "merchant_id",
        "list_rank",
        "user_id",
        "lookalike_count",
        "purchases",
        "best_similarity",
        "prospect_count",
    )

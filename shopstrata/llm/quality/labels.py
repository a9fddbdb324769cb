"""Join human-annotated quality labels to documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.relational import join_lookup


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Join `quality` on `doc_id`, keeping only rows labelled 0 (junk) or 1 (good).

    Other label values are ignored. Conflicting labels for an id resolve to junk.
    """
    valid_df = labels.filter(F.col("quality").isin(0, 1))
    deduped_df = valid_df.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    # Force a sort-merge join, as both sides grow with the corpus. Spark estimates an array's size
    # as a single element, and would otherwise collect every document's features to broadcast them.
    return join_lookup(df.drop("quality"), deduped_df.hint("merge"), ["doc_id"])

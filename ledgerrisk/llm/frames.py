"""DataFrame helpers shared by the text operators. None of them runs Python on the executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerrisk.defaults import SEED
from ledgerrisk.operators.skew import skew_join
from ledgerrisk.session import Setting

# Maximum row count for broadcasting a narrow lookup table. Larger tables use a salted shuffle join.
BROADCAST_ROWS = Setting("spark.ledgerrisk.llm.broadcastRows", 500_000)


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_digest(text: Column) -> Column:
    """Return a text's 16-byte MD5 digest. Unlike an id, it is non-null for any text and effectively unique to it."""
    return F.unhex(F.md5(text))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any existing column with the same name.

    The struct is wrapped in a single-row generator. This stops the optimizer from inlining it into downstream
    filters and projections, so it is evaluated once per row regardless of how its fields are used.
    """
    temp_name = "_result"
    while temp_name in (column.lower() for column in rows.columns):
        temp_name += "_"
    with_struct = rows.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_digest(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct to avoid column name collisions in joins, and add its text ``digest``."""
    return docs.select(
        F.struct("*").alias("row"), text_digest(sanitize_text()).alias("digest")
    )


def unpack_row(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_cols``, replacing any fields with the same names."""
    replaced = {name.lower() for name in new_cols}
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in new_cols.items()),
    )


def filter_by_derived_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter documents on the columns that ``transform`` derives from ``text``, returning only the original columns."""
    return (
        transform(docs.select(F.struct("*").alias("document"), "text"))
        .filter(condition)
        .select("document.*")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_row_count: int,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a narrow lookup table, by broadcast if it is small or else by salting."""
    if lookup_row_count <= BROADCAST_ROWS.get(rows.sparkSession):
        return rows.join(F.broadcast(lookup), key, how)
    return skew_join(rows, lookup, key, how)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents by a hash of ``doc_id``, with their ``text`` and 0/1 ``label_cols``.

    Labels that have no matching document or are all null are skipped. Multiple labels for an id are resolved by
    majority vote, with ties going to 1. An id with multiple texts uses the first in sort order.
    """
    votes = [
        F.round(F.avg((F.col(name).cast("int") != 0).cast("int")))
        .cast("int")
        .alias(name)
        for name in label_cols
    ]
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(*votes)
        .dropna(how="all", subset=list(label_cols))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id")
        .limit(limit)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", *label_cols).agg(
        F.min(sanitize_text()).alias("text")
    )

"""Extract the main text of web pages: parse each into blocks and keep those a decision tree classifies as content.

Python workers only parse HTML. The tree is fitted with MLlib and applied as a Spark expression, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerrisk.defaults import SEED
from ledgerrisk.errors import UnusableDataError
from ledgerrisk.llm.batches import iter_text_slices
from ledgerrisk.llm.frames import sanitize_text, with_struct_fields
from ledgerrisk.llm.html_blocks import CATEGORICAL_FEATURES, FEATURES, parse_page_blocks
from ledgerrisk.llm.html_examples import generate_example_pages
from ledgerrisk.sources.scratch import scratch_scope, stage_with_count

LABELLED_PAGES = 1000
MAX_DEPTH = 14

# A name or caption indicates boilerplate if it occurs on at least this many labelled pages
# and less than this fraction of its blocks is content.
_SUSPECT_PAGES, _SUSPECT_SHARE = 5, 0.5

_FIELDS = dict.fromkeys(FEATURES, pa.float64()) | dict.fromkeys(
    CATEGORICAL_FEATURES, pa.list_(pa.string())
)
_BLOCKS_TYPE = pa.list_(pa.struct({"text": pa.string()} | _FIELDS))
_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def extract_blocks(html: Column) -> Column:
    """Parse a non-null HTML column into an array of block structs containing ``text`` and the features."""

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def parse_blocks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in iter_text_slices(batches):
            yield pa.array(
                [parse_page_blocks(page) for page in pages.to_pylist()], _BLOCKS_TYPE
            )

    return parse_blocks_udf(html)


def build_labelled_examples(spark: SparkSession) -> DataFrame:
    """Create the built-in training set of synthetic pages, with ``html`` and ``main_text`` columns."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*generate_example_pages()))), ["html", "main_text"])
    )


class BlockTree(NamedTuple):
    """A fitted decision tree and, for each input feature, a SQL expression over the ``block`` struct."""

    model: DecisionTreeClassificationModel
    inputs: list[str]

    @property
    def condition(self) -> str:
        """The tree as a SQL predicate on ``block``. Save it to run extraction later without refitting."""
        return self._subtree(iter(self.model.toDebugString.splitlines()[1:]))

    def _subtree(self, lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if not (split := _SPLIT.fullmatch(line)):
            return {"Predict: 0.0": "false", "Predict: 1.0": "true"}[line]
        left_sql = self._subtree(lines)
        _ = next(lines)
        right_sql = self._subtree(lines)
        return (
            f"if({self.inputs[int(split[1])]} <= {split[2]}D, {left_sql}, {right_sql})"
        )


def fit_block_tree(
    labelled_df: DataFrame,
    max_pages: int = LABELLED_PAGES,
    max_depth: int = MAX_DEPTH,
    features: Sequence[str] = FEATURES,
) -> BlockTree:
    """Fit a decision tree to at most ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash.

    A block is labelled as content if it equals a line of the main text. In addition to ``features``, the tree uses
    indicators for names and captions that mostly mark boilerplate, derived from the same pages it is fitted to.
    Pages without text are ignored; raises ``UnusableDataError`` if no sampled page has any text.
    """
    pages_df = labelled_df.select(
        sanitize_text("html").alias("html"),
        F.split(sanitize_text("main_text"), "\n").alias("lines"),
    )
    sampled_df = (
        pages_df.withColumn("page", F.xxhash64("html", "lines"))
        .orderBy("page")
        .limit(max_pages)
    )
    blocks_df = sampled_df.withColumn(
        "block", F.explode(extract_blocks(F.col("html")))
    ).selectExpr("page", "block", "double(array_contains(lines, block.text)) AS label")
    with scratch_scope(labelled_df.sparkSession):
        blocks_df, num_blocks = stage_with_count(blocks_df)
        if not num_blocks:
            raise UnusableDataError("the labelled pages hold no text")
        feature_exprs = [
            *(f"block.{name}" for name in features),
            *(
                _boilerplate_indicator_sql(blocks_df, feature)
                for feature in CATEGORICAL_FEATURES
            ),
        ]
        classifier = DecisionTreeClassifier(
            impurity="entropy",
            maxDepth=max_depth,
            maxBins=64,
            minInstancesPerNode=5,
            seed=SEED,
        )
        vectors = array_to_vector(F.array(*map(F.expr, feature_exprs)))
        return BlockTree(
            classifier.fit(blocks_df.select("label", vectors.alias("features"))),
            feature_exprs,
        )


def _boilerplate_indicator_sql(blocks_df: DataFrame, feature: str) -> str:
    """Build a SQL expression that is 1 when a block's categorical ``feature`` has a value indicating boilerplate.

    Values are embedded as hex literals because they may contain arbitrary characters.
    """
    grouped = blocks_df.selectExpr(
        "page", "label", f"explode(block.{feature}) AS value"
    ).groupBy("value")
    flags_df = grouped.agg(
        F.expr(
            f"count(DISTINCT page) >= {_SUSPECT_PAGES} AND avg(label) < {_SUSPECT_SHARE} AS suspect"
        )
    )
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')"
        for value, _ in sorted(flags_df.where("suspect").collect())
    )
    return f"double(arrays_overlap(block.{feature}, array({literals})))"


def extract_main_text(
    pages_df: DataFrame, tree: BlockTree | str | None = None
) -> DataFrame:
    """Add ``text``, the content blocks of ``html`` joined by newlines, and ``n_chars``, its length in code points.

    Character references are decoded, and whitespace within a block is collapsed to one space. A ``br`` element
    ends a block. Null, empty or content-free pages produce empty text, and malformed HTML is parsed on a
    best-effort basis. If neither a ``tree`` nor its ``condition`` is given, one is fitted to the built-in examples.
    """
    tree = tree or fit_block_tree(build_labelled_examples(pages_df.sparkSession))
    condition = tree if isinstance(tree, str) else tree.condition
    # Store the blocks in ``text`` temporarily to avoid overwriting any of the caller's other columns.
    parsed_df = with_struct_fields(
        pages_df, F.struct(extract_blocks(sanitize_text("html")).alias("text"))
    )
    content = F.array_join(F.expr(f"filter(text, block -> {condition}).text"), "\n")
    return parsed_df.withColumn("text", content).withColumn(
        "n_chars", F.length("text").cast("long")
    )

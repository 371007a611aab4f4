"""Exact top-k maximum inner product search, using cover trees over queries and data.

Both sides are partitioned into blocks of bounded size by a hash of the row, so dense regions and
duplicate vectors cannot cause skew. Each block is indexed once. Spark then cogroups every query
tree with every data tree and merges the results of the dual-tree searches.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from courtmart.llm.corpus import EMBEDDINGS
from courtmart.llm.cover_tree import CoverTree, DualTreeSearch
from courtmart.sources.inputs import read_input
from courtmart.storage import write_scratch_table

QUANTISATION_STEPS = 1024


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int = 10, block_rows: int = 4096
) -> DataFrame:
    """Return up to ``k`` rows of ``data`` with the highest inner product for each query.

    Both inputs need an integer ``vec_id`` and an array ``embedding``. Returns ``query_id``, a
    1-based ``rank``, ``vec_id`` and ``score``, which is an exact long if both inputs hold integers
    and a double otherwise. A query never matches its own id, and ties go to the smaller ``vec_id``.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated, and different query vectors with the same id
    share one ranking. Extra columns are ignored, and the result is empty if either input is empty.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, data)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    query_trees, n_query_blocks = _build_block_indexes(
        queries, score_type, block_rows, "query_block"
    )
    data_trees, n_data_blocks = _build_block_indexes(
        data, score_type, block_rows, "data_block"
    )

    def search_block_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return pa.table({})
        trees = (
            CoverTree.from_bytes(table["tree"][0].as_py()) for table in (left, right)
        )
        return pa.table(
            list(DualTreeSearch(*trees, k).run()), ["query_id", "vec_id", "score"]
        )

    group_keys = ("query_block", "data_block")
    candidates = (
        query_trees.withColumn("data_block", _explode_range(n_data_blocks))
        .groupBy(*group_keys)
        .cogroup(
            data_trees.withColumn(
                "query_block", _explode_range(n_query_blocks)
            ).groupBy(*group_keys)
        )
        .applyInArrow(
            search_block_pair, f"query_id long, vec_id long, score {score_type}"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def quantise_embeddings(embeddings: DataFrame) -> DataFrame:
    """Quantise valid vectors to integers in units of ``1 / QUANTISATION_STEPS`` for exact scores."""
    quantised = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * QUANTISATION_STEPS)
    )
    return embeddings.filter(_is_finite()).select(
        "vec_id", quantised.alias("embedding")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all embeddings for each ``vec_id`` divisible by 100."""
    vectors = quantise_embeddings(read_input(spark, data_dir, EMBEDDINGS))
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def _is_finite() -> Column:
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    return F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _build_block_indexes(
    df: DataFrame, element_type: str, block_rows: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return one cover tree per block of about ``block_rows`` valid rows, and the block count."""
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    valid_df = write_scratch_table(
        typed_df.filter(F.isnotnull("vec_id") & _is_finite()).distinct()
    )
    n_blocks = max(math.ceil(valid_df.count() / block_rows), 1)

    def build_index(block: pa.Table) -> pa.Table:
        vectors = block["embedding"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        components = vectors.flatten().to_numpy()
        points = np.zeros((len(lengths), lengths.max()), components.dtype)
        points[np.arange(lengths.max()) < lengths[:, None]] = components
        tree = CoverTree.build(block["vec_id"].to_numpy(), points)
        return pa.table({block_col: block[block_col][:1], "tree": [tree.to_bytes()]})

    assigned_df = valid_df.withColumn(
        block_col, F.pmod(F.hash("vec_id", "embedding"), F.lit(n_blocks))
    )
    by_block = assigned_df.repartitionById(n_blocks, block_col).groupBy(block_col)
    return by_block.applyInArrow(build_index, f"{block_col} int, tree binary"), n_blocks

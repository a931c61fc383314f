"""A blocked Bloom filter stored as a table, so it is never broadcast or held by a single task.

Each row is one block of eight 64-bit words, and a member sets one bit in each word of its block
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). When the
filter exceeds its capacity, a larger layer is added. Layers are identified by their ``blocks`` count.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.operators.rows import union_all
from tillstream.session import checkpoint_dataframe

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
# A full layer has a false positive rate of about 1 in 25,000.
_MEMBERS_PER_BLOCK = 18

FILTER_SCHEMA = ", ".join(
    f"{name} bigint" for name in ["blocks", "block", "members", *_WORD_COLUMNS]
)


def flag_new_members(
    df: DataFrame, member_col: str, period_col: str, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Check distinct (``member_col``, ``period_col``) rows against the filter in period order.

    Returns the rows with an ``is_new`` flag, and the updated filter containing all of them. A member
    already in the filter or seen in an earlier period is never flagged as new. False positives
    occasionally cause a new member to be missed.
    """
    layer_sizes, member_count = bloom_filter.agg(
        collect_set("blocks"), zeroifnull(F.sum("members"))
    ).first()
    member_count += df.agg(approx_count_distinct(member_col)).first()[0]
    active_layer = max(
        [2 ** math.ceil(math.log2(member_count / _MEMBERS_PER_BLOCK + 1)), *layer_sizes]
    )

    masks = {
        word: _bit_mask(member_col, index) for index, word in enumerate(_WORD_COLUMNS)
    }
    is_active_layer = col("blocks") == active_layer
    probes = _assign_blocks(
        df, member_col, sorted({*layer_sizes, active_layer})
    ).withColumns({word: when(is_active_layer, mask) for word, mask in masks.items()})
    # Existing filter rows have a null period, so they sort first within their block.
    preceding_window = (
        Window.partitionBy("blocks", "block")
        .orderBy(period_col, member_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        bit_or(word).over(preceding_window).bitwiseAND(mask) != 0
        for word, mask in masks.items()
    )
    flagged = checkpoint_dataframe(
        union_all([probes, bloom_filter])
        .withColumn("_known", reduce(operator.and_, hits))
        .filter(col(period_col).isNotNull())
        .groupBy(member_col, period_col)
        .agg((count_if("_known") == 0).alias("is_new"))
    )

    new_members = _assign_blocks(flagged.filter("is_new"), member_col, [active_layer])
    updated_filter = (
        union_all([new_members.withColumns({**masks, "members": lit(1)}), bloom_filter])
        .groupBy("blocks", "block")
        .agg(
            F.sum("members").alias("members"),
            *(bit_or(word).alias(word) for word in _WORD_COLUMNS),
        )
    )
    return flagged, updated_filter


def _assign_blocks(df: DataFrame, member_col: str, layer_sizes: list[int]) -> DataFrame:
    exploded = df.withColumn("blocks", explode(lit(layer_sizes).cast("array<bigint>")))
    return exploded.withColumn("block", pmod(xxhash64(member_col), col("blocks")))


def _bit_mask(member_col: str, word_index: int) -> Column:
    bit_position = pmod(xxhash64(lit(word_index), member_col), lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

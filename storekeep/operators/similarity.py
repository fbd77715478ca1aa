"""Exact search for tables with similar column names, without an all-pairs comparison.

This is a prefix-filtered set similarity join. With column names sorted by ascending frequency, two sets that must
share ``o`` names have their first ``k`` shared names among the first ``size - o + k`` of each. Names are also hashed
into ``c`` buckets, so among ``k = 2c + 1`` shared names, at least three fall in the same bucket. Only sets that share
such a triple become candidate pairs. Triples remain selective even when no single name is rare, and ``c`` grows with
the set size to keep the triple count proportional to it. Names that occur in only one set of a schema cannot be
shared and are excluded from triples.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_repeat,
    bit_xor,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from storekeep.functions.numbers import integer_divide
from storekeep.operators.catalog import user_columns
from storekeep.operators.ordering import collect_sorted
from storekeep.operators.skew import balanced_join, pairing_join
from storekeep.workspace import materialize

# Number of 64-bit words in the bitmap sketch used to prune candidate pairs without comparing column names.
_SKETCH_WORDS = 4


def find_similar_tables(
    tables: DataFrame, columns: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all table pairs within a schema whose column names have a Jaccard similarity of at least ``threshold``.

    Identical sets of column names are deduplicated before the search.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    name_sets = (
        user_columns(columns)
        .groupBy("table_id")
        .agg(sort_array(collect_set(lower("column_name"))).alias("names"))
    )
    set_id = unhex(md5(to_json(struct("scope", "names"))))
    table_sets = materialize(
        tables.select(
            "table_id",
            "table_name",
            struct("site_id", "platform", "schema_name").alias("scope"),
        )
        .join(name_sets, "table_id")
        .withColumn("set_id", set_id)
    )
    # Use a compact numeric surrogate key, since the search repeats it for every name and triple.
    sets = materialize(
        table_sets.groupBy("scope", "names")
        .agg(count("*").alias("tables"))
        .withColumns({"set_id": set_id, "set_no": monotonically_increasing_id()})
    )
    exact_matches = sets.filter(col("tables") > 1).select(
        col("set_id").alias("small_id"),
        col("set_id").alias("large_id"),
        F.size("names").cast("bigint").alias("shared_columns"),
        lit(1.0).alias("similarity"),
    )
    set_pairs = _verified(_candidates(sets, threshold), sets, threshold).unionByName(
        exact_matches
    )
    return _expand_to_table_pairs(set_pairs, table_sets)


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(size * ratio)`` using integer arithmetic."""
    return integer_divide(
        size.cast("bigint") * ratio.numerator + (ratio.denominator - 1),
        ratio.denominator,
    ).cast("int")


def _candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate pairs of distinct sets, smaller first, that share a signature and pass the size and sketch filters.

    A set's ``tokens`` are the hashes of its names that also occur in other sets. Each token flips one bit of the
    set's sketch, so the Hamming distance between two sketches is a lower bound on the number of differing tokens.
    """
    token, size = col("token"), col("size")
    tokens = sets.select(
        "set_no",
        F.size("names").alias("size"),
        explode(transform("names", lambda name: xxhash64("scope", name))).alias(
            "token"
        ),
    )
    shared_tokens = tokens.groupBy("token").count().filter(col("count") > 1)
    word_index = pmod(shiftright(token, 32), _SKETCH_WORDS)
    mask = expr("shiftleft(1L, int(token & 63))")
    sketch = array(
        *(
            bit_xor(when(word_index == i, mask).otherwise(0))
            for i in range(_SKETCH_WORDS)
        )
    )
    # Repartition first: the join scatters a set's tokens, so partial aggregation would shuffle about one sketch each.
    ranked_sets = materialize(
        balanced_join(tokens, shared_tokens, ["token"])
        .repartition("set_no")
        .groupBy("set_no", "size")
        .agg(
            collect_sorted("count", "token")["token"].alias("tokens"),
            sketch.alias("sketch"),
        )
        .withColumn("recurring", F.size("tokens"))
    )
    # Pairs are joined in the size band of the smaller set, which must share a higher fraction of its names.
    small_signatures = _signatures(
        ranked_sets, size, _ceil_fraction(size, 2 * threshold / (1 + threshold))
    )
    large_signatures = _signatures(
        ranked_sets, _ceil_fraction(size, threshold), _ceil_fraction(size, threshold)
    )
    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small_no") < col("large_no"))
    )
    hamming_distance = sum(
        expr(f"bit_count(small_sketch[{i}] ^ large_sketch[{i}])")
        for i in range(_SKETCH_WORDS)
    )
    min_overlap = _ceil_fraction(small_size + large_size, threshold / (1 + threshold))
    return (
        pairing_join(
            small_signatures.toDF(
                "small_no", "small_size", "small_recurring", "small_sketch", "signature"
            ),
            large_signatures.toDF(
                "large_no", "large_size", "large_recurring", "large_sketch", "signature"
            ),
            ["signature"],
        )
        .filter(is_ordered & (small_size >= _ceil_fraction(large_size, threshold)))
        .filter(
            hamming_distance
            <= col("small_recurring") + col("large_recurring") - 2 * min_overlap
        )
        .select("small_no", "large_no")
        .distinct()
    )


def _signatures(
    ranked_sets: DataFrame, min_size: Column, min_overlap: Column
) -> DataFrame:
    """Generate each set's token-triple signatures for every log2 size band from ``min_size`` to its own size."""
    bands = sequence(floor(log2(min_size)), floor(log2("size")))
    num_buckets = col("classes")
    bucket_size = F.size("names")
    # Pad with sentinel tokens common to all sets, so sets with a small required overlap still produce a triple.
    padded_tokens = concat(
        "tokens", array_repeat(lit(0).cast("bigint"), 2 * num_buckets)
    )
    return (
        ranked_sets.filter(col("recurring") >= min_overlap)
        .withColumn("band", explode(bands))
        .withColumn("classes", ceil(F.pow(2, col("band") - 4)).cast("int"))
        .withColumn(
            "prefix",
            F.slice(
                padded_tokens, 1, col("recurring") - min_overlap + 2 * num_buckets + 1
            ),
        )
        .withColumn("class", explode(sequence(lit(0), num_buckets - 1)))
        .withColumn(
            "names",
            F.filter("prefix", lambda token: pmod(token, num_buckets) == col("class")),
        )
        .select("*", posexplode("names").alias("i", "first"))
        .select(
            "*",
            posexplode(F.slice("names", col("i") + 2, bucket_size)).alias(
                "j", "second"
            ),
        )
        .withColumn(
            "third", explode(F.slice("names", col("i") + col("j") + 3, bucket_size))
        )
        .withColumn("signature", xxhash64("band", "first", "second", "third"))
        .select("set_no", "size", "recurring", "sketch", "signature")
    )


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter candidates by exact Jaccard similarity, which also removes false positives from hash collisions."""
    # Both joins reuse one shuffle of the names, provided they have the same join key and null filter.
    name_sets = sets.filter(col("set_id").isNotNull()).select(
        "set_no", "set_id", "scope", "names"
    )
    intersection_size = F.size(array_intersect("small_names", "large_names")).cast(
        "bigint"
    )
    shared_count = col("shared_columns")
    union_size = F.size("small_names") + F.size("large_names") - shared_count
    return (
        candidates.join(
            name_sets.toDF("small_no", "small_id", "small_scope", "small_names"),
            "small_no",
        )
        .join(
            name_sets.toDF("large_no", "large_id", "large_scope", "large_names"),
            "large_no",
        )
        .withColumn(
            "shared_columns",
            when(col("small_scope") == col("large_scope"), intersection_size),
        )
        .filter(
            shared_count * threshold.denominator >= union_size * threshold.numerator
        )
        .select(
            "small_id",
            "large_id",
            "shared_columns",
            (shared_count / union_size).alias("similarity"),
        )
    )


def _expand_to_table_pairs(set_pairs: DataFrame, table_sets: DataFrame) -> DataFrame:
    """Expand set pairs into unique table pairs, with the lower table ID first."""
    tables = table_sets.select(
        "set_id", "scope.site_id", struct("table_id", "table_name")
    )
    left_tables = materialize(
        tables.toDF("small_id", "site_id", "one").join(set_pairs, "small_id")
    )
    right_tables = tables.drop("site_id").toDF("large_id", "other")
    table_a = least("one", "other")
    table_b = greatest("one", "other")
    return (
        pairing_join(left_tables, right_tables, ["large_id"])
        .filter(
            (col("small_id") != col("large_id"))
            | (col("one.table_id") < col("other.table_id"))
        )
        .select(
            table_a["table_id"].alias("table_id_a"),
            table_b["table_id"].alias("table_id_b"),
            "site_id",
            table_a["table_name"].alias("name_a"),
            table_b["table_name"].alias("name_b"),
            "shared_columns",
            "similarity",
        )
    )

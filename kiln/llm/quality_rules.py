"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

A document that passes the fixed limits is judged by the company it keeps. Its
statistics form a vector, and each language and source has a centre and a
covariance estimated from the three quarters of its documents that lie closest
together (minimum covariance determinant, found by concentration steps), so
that junk does not shape the norm it is held against. Documents far from the
centre by Mahalanobis distance are rejected.

Everything is DataFrame operations: one pass over the texts, then a few
aggregations over a narrow table of statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import broadcast_if_small, materialize

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
WINDOW_WORDS = 3

MIN_WORDS = 50
MAX_REPEATED_PCT = 50

# The vector's parts, each with the smallest spread (standard deviation) that
# counts as normal. The floor keeps groups that do not vary, such as sources
# without any repeated line, from rejecting the first document that does.
FEATURES = {"word_length": 0.1, "symbols": 0.2, "repeated_lines": 0.3, "repeated_words": 0.3}
CORE_SHARE = 0.75
STEPS = 3
# Covariance of the closest three quarters of a normal sample in four
# dimensions, as a share of the whole sample's.
CORE_SHRINKAGE = 0.673
# Squared distance that one in ten thousand of a normal sample exceeds.
MAX_DISTANCE = 23.5


def _windows(words: Column, n: Column, low: Column) -> Column:
    """Every three-word window as one number, sorted: a hash above, the window's position in the ``low`` bits."""
    return F.when(n >= WINDOW_WORDS, F.sort_array(F.transform(
        F.sequence(F.lit(0), (n - WINDOW_WORDS).cast("int")),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS)))
        .bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))))


def _found_twice(windows: Column, low: Column) -> Column:
    """Positions, in order, of the windows whose hash equals a neighbour's."""
    def same(a: Column, j: Column) -> Column:
        other = F.get(windows, j)
        # The hashes are equal if only position bits differ.
        return F.coalesce(a.bitwiseXOR(other).between(0, low), F.lit(False))

    return F.sort_array(F.transform(
        F.filter(windows, lambda w, j: same(w, j + 1) | same(w, j - 1)), lambda w: w.bitwiseAND(low)))


def _covered(starts: Column) -> Column:
    """Words covered by windows at sorted starts."""
    return F.aggregate(starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW_WORDS).cast("long").alias("at")),
                       lambda s, p: F.struct((s["n"] + F.least(F.lit(WINDOW_WORDS).cast("long"), p - s["at"])).alias("n"),
                                             p.alias("at")), lambda s: s["n"])


def quality_statistics(documents: DataFrame) -> DataFrame:
    """Counts that the rules judge, for every whole text, beside ``doc_id``, ``lang`` and ``source``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words``. Null texts count as empty, null languages and
    sources as ''.
    """
    rows = documents.select(
        "doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    split = rows.select("*", F.array_remove(F.split("text", WHITE), "").alias("words"),
                        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    # As many low bits as the positions of the text's words need.
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(F.col("n_words") + 1)).cast("int")) - 1
    hashed = (split.withColumn("n_words", F.size("words").cast("long")).withColumn("low", low)
              .withColumn("windows", _windows(F.col("words"), F.col("n_words"), F.col("low"))))
    return hashed.select(
        "doc_id", "lang", "source", "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(_found_twice(F.col("windows"), F.col("low"))), F.lit(0)).alias("n_repeat_words"))


def feature_vector() -> dict[str, Column]:
    """The statistics as roughly normal, scale-free numbers."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "word_length": F.log((F.col("word_chars") + 5) / (words + 1)),
        "symbols": F.log1p(20 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "repeated_lines": F.log1p(4 * F.col("n_dup_lines") / lines),
        "repeated_words": F.log1p(4 * F.col("n_repeat_words") / words),
    }


def _distance(features: list[str]) -> Column:
    """Squared Mahalanobis distance from the centre ``m_*`` with the Cholesky factor ``l_*`` of the covariance."""
    scaled: list[Column] = []
    for i, name in enumerate(features):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * scaled[j]
        scaled.append(rest / F.col(f"l_{i}_{i}"))
    return reduce(Column.__add__, (z * z for z in scaled))


def _with_factor(groups: DataFrame, p: int) -> DataFrame:
    """Cholesky factor of the covariances ``c_*``, one column at a time."""
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return groups


def robust_distance(vectors: DataFrame, by: list[str], spreads: dict[str, float]) -> DataFrame:
    """Adds ``distance``: squared, robust Mahalanobis distance of each row within its group.

    ``spreads`` names the feature columns and the least standard deviation of
    each. Starts from medians and median deviations; every step re-estimates
    centre and covariance from the rows closest to the last centre. ``by``
    columns must not be null. Groups of any size are summed up per task before
    they are shuffled; a group of one row has distance 0.
    """
    def beside(rows: DataFrame, groups: DataFrame) -> DataFrame:
        # The rows of a large group stay where they are; what is known of the groups comes to them.
        return rows.join(broadcast_if_small(groups), by)

    features, p = list(spreads), len(spreads)
    median = vectors.groupBy(*by).agg(*(F.percentile_approx(x, 0.5).alias(f"m_{i}") for i, x in enumerate(features)))
    spread = beside(vectors, median).groupBy(*by).agg(
        *(F.first(f"m_{i}").alias(f"m_{i}") for i in range(p)),
        *(F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{i}")), 0.5).alias(f"d_{i}") for i, x in enumerate(features)))
    groups = spread.select(*by, *(f"m_{i}" for i in range(p)), *(
        (F.greatest(1.4826 * F.col(f"d_{i}"), F.lit(spreads[features[i]])) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}")
        for i in range(p) for j in range(i + 1)))
    for _ in range(STEPS):
        measured = beside(vectors, groups).select(*by, *features, _distance(features).alias("distance"))
        core = measured.groupBy(*by).agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        sums = beside(measured, core).where("distance <= limit").groupBy(*by).agg(
            *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(features)),
            *(F.covar_pop(features[i], features[j]).alias(f"s_{i}_{j}") for i in range(p) for j in range(i + 1)))
        groups = _with_factor(sums.select("*", *(
            (F.col(f"s_{i}_{j}") / CORE_SHRINKAGE + (spreads[features[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
            for i in range(p) for j in range(i + 1))), p)
    centres = groups.select(*by, *(c for c in groups.columns if c[:2] in ("m_", "l_")))
    return beside(vectors, centres).withColumn("distance", _distance(features)).select(*vectors.columns, "distance")


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: ``base_failed``, ``distance``, ``kept``.

    A document fails the fixed limits with fewer than 50 words, or with more
    than half of its words in repeated three-word windows; null and empty texts
    therefore fail. ``documents`` has ``doc_id``, ``text``, ``lang`` and
    ``source``; other columns are ignored, repeated rows judged alike. An empty
    table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    statistics = materialize(quality_statistics(documents).withColumn("base_failed", failed))
    vectors = statistics.select("*", *(c.alias(name) for name, c in feature_vector().items()))
    # Only documents within the limits shape the norm; the others have no distance.
    judged = robust_distance(vectors.where("not base_failed"), ["lang", "source"], FEATURES)
    columns = [*statistics.columns, "distance"]
    return (judged.select(*columns).unionByName(
        statistics.where("base_failed").withColumn("distance", F.lit(None).cast("double")).select(*columns))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document in the ``documents`` table."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")

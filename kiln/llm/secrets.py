"""Secret scans: known formats, and strings that look random.

Known formats (password assignments, access keys, long hexadecimal strings)
are found by pattern. Every other long run of letters, digits and the marks of
base 64 goes through a battery of tests for randomness under the encoding it
seems to have: how evenly it uses the alphabet (chi-squared), how often it
changes between the alphabet's halves (runs) and whether neighbours depend on
each other (serial correlation).

How random ordinary text can look depends on its length. The yardstick is
therefore the letters of all documents, cut into pieces once for every band of
lengths that such strings have. A string's p-value is the share of pieces of
about its length that look at least as random. The
Benjamini-Hochberg procedure over all strings then keeps the expected share of
false finds below a limit. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import broadcast_if_small, materialize

# Kinds in the order in which equal starts are listed: pattern, the group whose
# length counts, and its least length. Without a group 0 limit of their own,
# the lengths of access keys and hexadecimal strings are part of the pattern.
KNOWN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": ("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
LONG_RUN = "[A-Za-z0-9+/_=-]{20,}"
PATTERNS = {**KNOWN, RANDOM: (LONG_RUN, 0, 0)}
NO_LETTERS = "[^A-Za-z]+"
FALSE_SHARE = 0.01
# Strings within an eighth in length are compared with each other; scores are
# counted in steps, up to a last one.
BANDS_PER_DOUBLING = 6
LAST_BAND, SCORE_STEPS, LAST_STEP = 40, 8, 400

# Characters of the first and second half of each alphabet, in code order.
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = {
    "^[0-9a-f]+$": _DIGITS + _LOWER[:6],
    "^[0-9A-F]+$": _DIGITS + _UPPER[:6],
    "^[A-Z2-7]+=*$": "234567" + _UPPER,
    "^[a-z0-9]+$": _DIGITS + _LOWER,
    "": "+-/" + _DIGITS + "=" + _UPPER + "_" + _LOWER,
}


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Every match with the length of the text since the one before."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    rows = F.transform(F.arrays_zip(found.alias("value"), sizes.alias("size")), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), F.get(gaps, i).alias("gap"), x["value"].alias("value"),
        x["size"].alias("size")))
    return F.when(text.rlike(pattern), rows)


def _matched(documents: DataFrame) -> DataFrame:
    """Texts with matches: ``doc_id``, ``found`` (array)."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    kinds = {kind: F.coalesce(_matches(F.col("text"), kind, pattern, group), F.array())
             for kind, (pattern, group, _) in PATTERNS.items()}
    return texts.select("doc_id", F.concat(*kinds.values()).alias("found")).where(F.size("found") > 0)


def _placed(matched: DataFrame) -> DataFrame:
    """A row for each match that is long enough: ``doc_id``, ``kind``, ``start``, ``end``, ``value``."""
    rows = matched.select("doc_id", F.inline("found"))
    before = Window.partitionBy("doc_id", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.length("value")).over(before).cast("long")
    enough = F.coalesce(*(F.when(F.col("kind") == kind, F.col("size") >= least)
                          for kind, (_, _, least) in PATTERNS.items()))
    return rows.withColumn("end", end).where(enough).select(
        "doc_id", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value")


def _band(length: Column) -> Column:
    return F.least(F.floor(BANDS_PER_DOUBLING * F.log2(length)), F.lit(LAST_BAND))


def _ordinary(documents: DataFrame, strings: DataFrame) -> DataFrame:
    """The letters of all documents, each used once, in pieces as long as the shortest of ``strings`` in a band: ``value``.

    The letters are cut into stretches that hold one piece for every band. Each
    stretch begins with another band, so short texts shape all of them alike.
    """
    length = F.length("value")
    # One row for each band, so LAST_BAND at most.
    sizes = sorted(row.n for row in strings.groupBy(_band(length)).agg(F.min(length).alias("n")).collect())
    stretches = documents.select(F.explode(F.regexp_extract_all(
        F.regexp_replace("text", NO_LETTERS, ""), F.lit(f".{{1,{max(sum(sizes), 1)}}}"), F.lit(0))).alias("letters"))
    orders = [sizes[k:] + sizes[:k] for k in range(len(sizes))]
    places = F.array(*(F.array(*(F.struct(F.lit(sum(order[:k]) + 1).alias("at"), F.lit(n).alias("n"))
                                 for k, n in enumerate(order))) for order in orders))
    chosen = F.get(places, F.pmod(F.xxhash64("letters"), F.lit(max(len(sizes), 1))).cast("int"))
    pieces = F.filter(F.transform(chosen, lambda p: F.struct(
        F.substring(F.col("letters"), p["at"], p["n"]).alias("value"), p["n"].alias("n"))),
        lambda p: F.length(p["value"]) == p["n"])
    return stretches.select(F.inline(pieces)).select("value") if sizes else stretches.select(
        F.col("letters").alias("value")).where("false")


def _once(values: dict[str, Column], use) -> Column:
    """``use`` of a struct of the given values, each of which is computed only once."""
    return F.get(F.transform(F.array(F.struct(*(v.alias(name) for name, v in values.items()))), use), 0)


def randomness(value: Column) -> Column:
    """How far a string is from random, as a sum of squared deviations; 0 is as random as can be."""
    def tests(alphabet: str) -> Column:
        n, k = F.length(value), len(alphabet)
        half = "0" * (k // 2) + "1" * (k - k // 2)
        # Each character's place in the alphabet, around 0; find() gives -1 for padding outside it.
        codes = F.array(*(F.lit(alphabet.find(chr(c)) + 1 - (k + 1) / 2) for c in range(128)))

        def deviations(x: Column) -> Column:
            squares = F.aggregate(F.array_distinct(x["chars"]), F.lit(0.0), lambda s, c: s + F.pow(
                n - F.length(F.replace(value, c, F.lit(""))), 2))
            uneven = (squares * k / n - n - (k - 1)) / (2 * (k - 1)) ** 0.5
            changes = sum(((n - F.length(F.replace(x["halves"], F.lit(y), F.lit("")))) / 2 for y in ("01", "10")),
                          F.lit(1))
            ones = F.length(F.replace(x["halves"], F.lit("0"), F.lit("")))
            expected = 2.0 * ones * (n - ones) / n + 1
            runs = (changes - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
            products = _once({"codes": F.transform(x["chars"], lambda c: F.get(codes, F.ascii(c)))}, lambda y: F.aggregate(
                F.zip_with(F.slice(y["codes"], 2, n), F.slice(y["codes"], 1, n - 1), lambda a, b: a * b),
                F.lit(0.0), lambda s, z: s + z))
            serial = products / ((k * k - 1) / 12) / F.sqrt(n)
            return F.pow(F.greatest(uneven, F.lit(0)), 2) + F.pow(runs, 2) + F.pow(serial, 2)

        return _once({"chars": F.split(value, ""), "halves": F.translate(value, alphabet, half)}, deviations)

    chosen = F.when(F.lit(False), 0.0)
    for encoding, alphabet in ENCODINGS.items():
        chosen = chosen.when(value.rlike(encoding), tests(alphabet))
    return chosen


def random_strings(strings: DataFrame, ordinary: DataFrame) -> DataFrame:
    """The rows of ``strings`` whose ``value`` looks random, judged against the ``value``s of ordinary text.

    Copies of a string count once. Without enough ordinary text of a length to
    compare with, nothing of that length is reported.
    """
    place = (_band(F.length("value")).alias("band"),
             F.least(F.floor(randomness(F.col("value")) * SCORE_STEPS), F.lit(LAST_STEP)).alias("step"))
    judged = materialize(strings.select("*", *place))
    # At most LAST_BAND x LAST_STEP rows from here on, whatever the corpus.
    table = (ordinary.select(*place, F.lit(1).alias("pieces"), F.lit(0).alias("strings"))
             .unionByName(judged.select("value", "band", "step").distinct().select(
                 "band", "step", F.lit(0).alias("pieces"), F.lit(1).alias("strings")))
             .groupBy("band", "step").agg(F.sum("pieces").alias("pieces"), F.sum("strings").alias("strings")))
    so_far, all_of = Window.partitionBy("band").orderBy("step"), Window.partitionBy("band")
    p = (1 + F.sum("pieces").over(so_far)) / (1 + F.sum("pieces").over(all_of))
    rank = F.sum("strings").over(Window.orderBy("p").rangeBetween(Window.unboundedPreceding, 0))
    total = F.sum("strings").over(Window.partitionBy())
    passed = F.when(F.col("p") * F.col("total") <= FALSE_SHARE * F.col("rank"), F.col("p"))
    kept = (table.withColumn("p", p).withColumn("rank", rank).withColumn("total", total)
            .withColumn("limit", F.max(passed).over(Window.partitionBy())).where("p <= limit"))
    return judged.join(broadcast_if_small(kept.select("band", "step")), ["band", "step"]).select(*strings.columns)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every whole text: ``doc_id``, ``spans`` (``kind``, ``start``, ``end``).

    Spans count code points, end exclusive, in order of start, then kind.
    Random strings that overlap a known format are left to it. Null and empty
    texts have no spans. ``doc_id`` is unique; columns other than it and
    ``text`` are ignored. An empty table gives an empty result.
    """
    matched = materialize(_matched(documents))
    found = _placed(matched)
    strings = found.where(F.col("kind") == RANDOM)
    spans = found.where(F.col("kind") != RANDOM).unionByName(random_strings(strings, _ordinary(documents, strings)))
    order = F.array_position(F.array(*map(F.lit, [*KNOWN, RANDOM])), F.col("kind"))
    grouped = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(
        F.struct("start", order.alias("order"), "end", "kind"))).alias("all"))
    known = F.filter("all", lambda s: s["kind"] != RANDOM)
    kept = F.filter("all", lambda s: (s["kind"] != RANDOM) | ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    spans = grouped.select("doc_id", F.transform(kept, lambda s: F.struct(
        *(s[name].alias(name) for name in ("kind", "start", "end")))).alias("spans"))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id")).join(spans, "doc_id", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first one counts."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(spans, start, lambda done, s: F.when(s["start"] >= done["at"], F.struct(
        F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
                 F.lit("["), s["kind"], F.lit("]")).alias("text"), s["end"].alias("at"))).otherwise(done),
        lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))


def secrets_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document of the ``documents`` table."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != RANDOM)
    counts = [F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in KNOWN]
    return find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

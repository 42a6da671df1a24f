"""Chat conversations as training text that can be read back without loss.

A turn is written as ::

    <turn role>
    text
    </turn>

Every turn is rendered plainly first and read back by the same deterministic
parser that readers use. The parser takes no turn whose text holds marks of its
own. If what comes back differs from the source, the marks in the text are
escaped by a backslash behind their first character and it is rendered again;
one escape always suffices, and no text can pass for a turn. Texts that do not
clash with the grammar stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARK = "</?turn"
# A mark behind any number of backslashes, so that escaped marks can be escaped again.
ESCAPABLE, ESCAPED = r"<(\\*/?turn)", r"<\\(\\*/?turn)"
OPEN, CLOSE = "<turn ", "\n</turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPABLE, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "<$1")


def header(role: Column) -> Column:
    # URL encoding keeps plain names readable and white space and ">" out.
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit(">\n"))


def render(role: Column, text: Column) -> Column:
    return F.concat(header(role), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """Turns of a formatted text as an array of structs ``role``, ``text``; a text with loose marks is null."""
    parts = F.split(formatted, CLOSE, -1)

    def read(text: Column) -> Column:
        return F.when(~text.rlike(MARK), unescape(text))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring(F.substring_index(part, ">\n", 1), len(OPEN) + 1, 2**31 - 1)).alias("role"),
        read(F.substring(part, F.instr(part, ">\n") + 2, 2**31 - 1)).alias("text")))


def masked_texts(formatted: Column, mask: Column) -> Column:
    """The source texts under a mask of spans."""
    return F.transform(mask, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted``, ``loss_mask``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns stand in order of ``turn``, equal ones by role
    and text; repeated rows are repeated turns. Null roles and texts count as
    empty, rows without a ``conv_id`` form one conversation. ``loss_mask``
    lists the spans (code points, end exclusive) of what the assistant says.
    An empty table gives an empty result.
    """
    role, text = F.col("role"), F.col("text")
    plain, source = render(role, text), F.array(F.struct(role.alias("role"), text.alias("text")))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = turns.withColumn("written", F.when(parse(plain) == source, text).otherwise(escape(text)))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    sizes = F.length(render(role, F.col("written"))).cast("long")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") + F.length(header(role))
    placed = written.withColumn("size", sizes).select(
        "conv_id", F.row_number().over(order).alias("place"), "role", "written", start.alias("start"))
    said = F.sort_array(F.collect_list(F.struct("place", "role", "written", "start")))
    return placed.groupBy("conv_id").agg(said.alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: render(t["role"], t["written"])), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == LEARNED_ROLE), lambda t: F.struct(
            t["start"].alias("start"), (t["start"] + F.length(t["written"])).alias("end"))).alias("loss_mask"))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all turns and of the learned texts, both read back from the formatted output."""
    back = format_conversations(conversations).select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
        F.array_join(masked_texts(F.col("formatted"), F.col("loss_mask")), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

"""Conversations rebuilt from the passages that replies quote.

Messages quote earlier ones with ">" at the start of a line, once for each level.  Mail
programs wrap quoted text anew, so adjacent lines of one level are joined to a passage
again.  Its sentences are hashed without case, spacing and punctuation and looked up among
the sentences that earlier messages wrote themselves.  Single lines are looked up too, for
quotes that take a few lines out of a list.  The message that holds most of what a reply
quotes is its parent; parents lead to the first message of a conversation.

Everything runs as Spark SQL expressions, joins and windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged

#: Quotation marks at the start of a line, with the blanks between them.
_MARKS = r"^(?:[ \t]*>)*"
#: Where a sentence ends: after its mark and a blank, or after a full-width mark.
_SENTENCE_END = r"(?<=[.!?][\"')\]]?)\s+|(?<=[。！？])"
_RESULTS = ("conversation_id", "depth", "parent_id")
#: Time spans that a frequent sentence's history is split into, so that no task holds all of it.
SPANS = 1024


def _lines(text: Column) -> Column:
    """The lines of a text as (level, body): number of quotation marks, and what follows them."""
    line = lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[ \\t]", "")).alias("level"),
        F.regexp_replace(x, _MARKS, "").alias("body"),
    )
    return F.transform(F.split(text, "\r?\n"), line)


def _passages(lines: Column) -> Column:
    """``lines`` with adjacent ones of the same level joined; blank lines part passages."""
    nothing = F.struct(F.lit(-1).alias("level"), F.lit("").alias("body"))
    filled = lambda x: F.trim(x.body) != ""
    goes_on = lambda x, last: (x.level == last.level) & filled(x) & filled(last)
    # bodies hold no line breaks, so these can part the passages
    piece = lambda x, last: F.when(goes_on(x, last), F.concat(F.lit(" "), x.body)).otherwise(F.concat(F.lit("\n"), x.level.cast("string"), F.lit(" "), x.body))
    flow = F.array_join(F.zip_with(lines, F.concat(F.array(nothing), lines), piece), "")
    level = lambda x: F.substring_index(x, " ", 1)
    whole = lambda x: F.struct(level(x).cast("int").alias("level"), F.substr(x, F.length(level(x)) + 2).alias("body"))
    return F.transform(F.filter(F.split(flow, "\n"), lambda x: x != ""), whole)


def _units(text: Column) -> Column:
    """What a text can be recognised by, as distinct (level, body): its sentences and its lines, in plain letters."""
    lines = _lines(text)
    parts = lambda x: F.transform(F.split(x.body, _SENTENCE_END), lambda body: F.struct(x.level.alias("level"), body.alias("body")))
    plain = lambda x: F.struct(x.level.alias("level"), F.regexp_replace(F.lower(x.body), r"[\s\p{Punct}]+", "").alias("body"))
    return F.array_distinct(F.transform(F.concat(F.flatten(F.transform(_passages(lines), parts)), lines), plain))


def without_quotes(text: Column) -> Column:
    """A text's own lines, without blank ones at its ends."""
    return F.regexp_replace(F.array_join(F.transform(F.filter(_lines(text), lambda x: x.level == 0), lambda x: x.body), "\n"), r"\A\s+|\s+\z", "")


def parents(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) of every message that quotes an earlier one.

    A quoted sentence or line counts for the latest earlier message that wrote it.  The least
    quotation level with any match decides, then the number of characters matched, then
    the later message.
    """
    units = messages.select("message_id", "sent", F.explode(_units(F.col("text"))).alias("unit"))
    hashed = staged(
        units.select("message_id", "sent", "unit.level", F.xxhash64("unit.body").alias("digest"), F.length("unit.body").alias("chars")).filter("chars > 0"),
        "quoted-passages",
    )
    quoted = hashed.filter("level > 0").select("digest").distinct()
    ends = hashed.agg(F.min("sent").alias("first"), F.max("sent").alias("last")).first()
    width = max(1, ((ends["last"] or 0) - (ends["first"] or 0)) // SPANS + 1)
    span = F.floor((F.col("sent") - (ends["first"] or 0)) / width).alias("span")
    known = hashed.join(quoted, "digest", "left_semi").select("*", span, F.when(F.col("level") == 0, F.struct("sent", "message_id")).alias("owner"))

    # the latest owner before each line: within its span of time, else from the spans before
    by_span = Window.partitionBy("digest").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.groupBy("digest", "span").agg(F.max("owner").alias("latest")).select("digest", "span", F.last("latest", ignorenulls=True).over(by_span).alias("carried"))
    within = Window.partitionBy("digest", "span").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    source = known.withColumn("recent", F.last("owner", ignorenulls=True).over(within)).filter("level > 0").join(carried, ["digest", "span"])
    votes = (
        source.select("message_id", "level", "chars", F.coalesce("recent", "carried").alias("source")).filter("source is not null")
        .groupBy("message_id", "level", "source").agg(F.sum("chars").alias("chars"))
    )
    best = F.max(F.struct(-F.col("level"), "chars", "source")).alias("best")
    return votes.groupBy("message_id").agg(best).select("message_id", F.col("best.source.message_id").alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """``messages`` as conversations in reply order, without quotes.

    ``messages`` has message_id, sent (a whole number that grows with time) and text.
    Returns its columns with ``text`` free of quotes, and conversation_id (the first
    message), parent_id (null for the first) and depth (replies from the first).  Order
    by conversation_id, depth and sent to read a conversation.  Messages whose quotes
    match no earlier one start their own.  Null texts stay null; rows without an id or
    time link to nothing, and repeated rows count once.  The result's own columns replace
    columns of ``messages`` with the same names.
    """
    rest = [c for c in messages.columns if c.lower() not in _RESULTS]
    rows = messages.dropDuplicates(["message_id", "sent", "text"]).select("message_id", "sent", "text", F.struct(*(F.col(f"`{c}`") for c in rest)).alias("message"))
    replies = parents(rows.filter("message_id is not null and sent is not null and text is not null"))
    steps = staged(replies.select(F.col("message_id").alias("node"), F.col("parent_id").alias("up"), F.lit(1).alias("depth"), "parent_id"), "replies")
    while True:
        # every pass doubles how far a message looks up its chain of replies
        above = steps.select(F.col("node").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"))
        moved = steps.join(above, "up", "left").select(
            "node", F.coalesce("top", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), "parent_id", F.col("top").isNotNull().alias("moved")
        )
        steps = staged(moved, "replies")
        if steps.filter("moved").isEmpty():
            break
    found = rows.withColumnRenamed("message_id", "id").join(steps, F.col("id") == F.col("node"), "left")
    own = [F.col(f"message.`{c}`") if c != "text" else without_quotes(F.col("text")).alias("text") for c in rest]
    return found.select(F.coalesce("up", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "parent_id", *own)

"""Conversations from messages that quote each other.

A message's lines are parsed into passages by their depth of quotation. The
sentences of quoted passages are hashed in a normal form and joined to the
message that wrote them first, so that a quotation is found although parts of
it were cut or edited. Everything that a message quotes is also hashed as one
and joined to the message that reads so, which tells short common answers
apart by what they answered. Both give each message its parent. Following
parents, twice as far in every step, gives each message its thread and its
depth in it. The result holds what each author wrote, without quotes, in reply
order. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.llm.shared import stored

#: The quotation marks before a line: ``>`` once for each level, with or without blanks.
_MARKS = r"^[ \t]*+(?:>[ \t]?)++"
#: A line that only announces a quotation.
ANNOUNCES = r"(?i)^\W*(on|am|le|el)\b.{0,200}(wrote|schrieb|écrit|escribió)\s*:\s*$"
#: The blanks between two sentences.
_BETWEEN = r"(?<=[.!?])\s+"


def with_passages(rows: DataFrame) -> DataFrame:
    """Add ``passages`` to rows with a ``text``: an array of (level, body).

    A passage is a run of lines of the same depth; a blank line ends it too.
    Level 0 is the author's own text. A null text has none. Every step is a
    column of its own, because Spark computes an expression again wherever it
    is repeated inside array functions.
    """
    lines = F.split(F.translate(F.coalesce("text", F.lit("")), "\r\x01\x02", ""), "\n")
    marks = F.transform(
        lines,
        lambda line: F.struct(
            line.alias("line"),
            F.when(line.contains(">"), F.coalesce(F.regexp_substr(line, F.lit(_MARKS)), F.lit(""))).otherwise("").alias("marks"),
        ),
    )
    parsed = F.transform(
        "marks",
        lambda x: F.struct(
            (F.length(x["marks"]) - F.length(F.replace(x["marks"], F.lit(">"), F.lit("")))).alias("level"),
            F.rtrim(x["line"].substr(F.length(x["marks"]) + 1, F.length(x["line"]))).alias("body"),
        ),
    )

    def tagged(x: Column, place: Column) -> Column:
        last = F.get("parsed", place - 1)
        goes_on = (x["level"] == last["level"]) & (last["body"] != "")
        return F.when(goes_on, x["body"]).otherwise(F.concat(F.lit("\x01"), x["level"].cast("string"), F.lit("\x02"), x["body"]))

    pieces = F.transform(
        F.split(F.array_join(F.transform("parsed", tagged), "\n"), "\x01"),
        lambda piece: F.struct(
            F.substring_index(piece, "\x02", 1).try_cast("int").alias("level"),
            F.btrim(F.substring_index(piece, "\x02", -1), F.lit(" \t\n\x0b\f")).alias("body"),
        ),
    )
    found = rows.withColumn("marks", marks).withColumn("parsed", parsed).withColumn("pieces", pieces)
    return found.withColumn("passages", F.filter("pieces", lambda p: p["level"].isNotNull() & (p["body"] != ""))).drop(
        "marks", "parsed", "pieces"
    )


def _normal(body: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", " "))


def _sentences(passages: str) -> Column:
    """(level, normal) of each sentence of the passages in a column; those without letters and digits are left out."""
    split = F.transform(passages, lambda p: F.transform(F.split(p["body"], _BETWEEN), lambda s: F.struct(p["level"], _normal(s).alias("normal"))))
    return F.filter(F.flatten(split), lambda s: s["normal"] != "")


def _whole(sentences: Column, less: int) -> Column:
    """Hash of all sentences in order, each taken as quoted ``less`` levels less."""
    said = F.transform(sentences, lambda s: F.concat((s["level"] - less).cast("string"), F.lit(" "), s["normal"]))
    return F.when(F.size(sentences) > 0, F.unhex(F.md5(F.array_join(said, "\n"))))


def _hashes(sentences: str) -> Column:
    """(level, chars, hash) of each sentence, and without ``chars`` of the whole message and of all that it quotes."""
    hashed = F.transform(
        sentences,
        lambda s: F.struct(s["level"].alias("level"), F.length(s["normal"]).alias("chars"), F.unhex(F.md5(s["normal"])).alias("hash")),
    )
    quoted, none = F.filter(sentences, lambda s: s["level"] > 0), F.lit(None).cast("int")
    wholes = F.array(
        F.struct(F.lit(0).alias("level"), none.alias("chars"), _whole(F.col(sentences), 0).alias("hash")),
        F.struct(F.lit(1).alias("level"), none.alias("chars"), _whole(quoted, 1).alias("hash")),
    )
    return F.array_distinct(F.concat(hashed, F.filter(wholes, lambda w: w["hash"].isNotNull())))


def link_replies(
    messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent", text_col: str = "text", scope_col: str | None = None
) -> DataFrame:
    """Threads of replies: one row per message, sorted by thread, depth and time.

    Returns ``thread_id`` (the message that began the thread), ``depth``
    (replies between the two), ``id_col``, ``parent_id`` (null for a first
    message), ``sent_col``, ``n_linked`` (different quoted sentences whose
    author was found) and ``text``, the author's own words without quotes and
    the lines that announce them.

    A sentence belongs to the earliest message, by ``sent_col`` and id, that
    wrote it as its own text; with ``scope_col``, only messages with the same
    value there are compared. The parent is an earlier message, chosen by what
    only one message wrote: first one that is quoted as a whole, its own quotes
    included, then one with such sentences. Among several, the shallowest
    quoted counts, then the most characters of such sentences, then of all.
    Messages without an id or a time, repeated ids after the first, and null
    texts are left out, out and kept empty, in that order. Other columns are
    not read.
    """
    scope = F.col(scope_col) if scope_col else F.lit(0)
    rows = messages.select(scope.alias("scope"), F.col(id_col).alias("id"), F.col(sent_col).alias("sent"), F.col(text_col).cast("string").alias("text"))
    said = F.filter("passages", lambda p: ~p["body"].rlike(ANNOUNCES))
    own = F.transform(F.filter("said", lambda p: p["level"] == 0), lambda p: p["body"])
    parsed = with_passages(rows.dropna(subset=["id", "sent"])).withColumn("said", said).withColumn("sentences", _sentences("said"))
    parsed = parsed.select("id", "sent", "scope", F.array_join(own, "\n\n").alias("text"), _hashes("sentences").alias("hashes"))
    parsed = stored(parsed.groupBy("id").agg(F.min(F.struct("sent", "scope", "text", "hashes")).alias("row")).select("id", "row.*"))
    hashed = parsed.select("scope", "id", "sent", F.inline("hashes")).withColumn("whole", F.col("chars").isNull())
    # Stored, so that Spark can split the join at a sentence that very many messages quote.
    authors = stored(
        hashed.where("level = 0")
        .groupBy("scope", "whole", "hash")
        .agg(F.min(F.struct("sent", "id")).alias("author"), (F.count("*") == 1).alias("only"))
    )
    linked = (
        hashed.where("level > 0")
        .join(authors, ["scope", "whole", "hash"])
        .where(F.col("author") < F.struct("sent", "id"))
        .groupBy("id", "author")
        .agg(
            F.bool_or(F.col("whole") & F.col("only")).alias("whole"),
            F.min("level").alias("level"),
            F.coalesce(F.sum(F.when(F.col("only"), F.col("chars"))), F.lit(0)).alias("only_chars"),
            F.coalesce(F.sum("chars"), F.lit(0)).alias("chars"),
            F.count("chars").alias("n"),
        )
    )
    rank = F.struct("whole", F.col("only_chars") > 0, -F.col("level"), "only_chars", "chars", "author")
    parents = stored(linked.groupBy("id").agg(F.max_by("author.id", rank).alias("parent"), F.sum("n").alias("n_linked")))

    # Only messages that have not reached their thread's first message take the next step.
    up = pending = parents.select("id", "parent", F.lit(1).alias("steps"))
    ended = up.limit(0)
    while not pending.isEmpty():
        further = up.select(F.col("id").alias("parent"), F.col("parent").alias("above"), F.col("steps").alias("more"))
        moved = stored(
            pending.join(further, "parent", "left").select(
                "id",
                F.coalesce("above", "parent").alias("parent"),
                (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                F.col("above").isNull().alias("done"),
            )
        )
        ended = ended.unionByName(moved.where("done").drop("done"))
        pending = moved.where("NOT done").drop("done")
        up = ended.unionByName(pending)
    return (
        parsed.select("id", "sent", "text")
        .join(parents, "id", "left")
        .join(up.select("id", F.col("parent").alias("thread"), "steps"), "id", "left")
        .select(
            F.coalesce("thread", "id").alias("thread_id"),
            F.coalesce("steps", F.lit(0)).alias("depth"),
            F.col("id").alias(id_col),
            F.col("parent").alias("parent_id"),
            F.col("sent").alias(sent_col),
            F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
            "text",
        )
        .orderBy("thread_id", "depth", sent_col, id_col)
    )

"""Chat formatting: typed content parts become one marked-up text with a loss mask, in DataFrame functions only.

A turn is written as ``<s>[INST]role[/INST]content</s>``.  A content part is text or an attachment; an
attachment leaves a placeholder such as ``<image>``, and the k-th placeholder stands for the k-th entry of
``attachments``.  Wherever a text or role holds a control string itself, a backslash goes behind its first
character, so the formatted text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART = "struct<kind:string,text:string,ref:string,units:long>"
_CONTROL = "(/?(?:s>|INST\\]|image>|audio>|document>))"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more into those that have some already."""
    return F.regexp_replace(text, "([<\\[])(\\\\*)" + _CONTROL, "$1\\\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "([<\\[])\\\\(\\\\*)" + _CONTROL, "$1$2$3")


def _content(parts: Column) -> Column:
    """The formatted text of all content parts, visited in order; an unknown kind counts as text.

    Texts next to each other are joined before they are escaped, as a control string may begin in one and end in
    another.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def visit(so_far: Column, part: Column) -> Column:
        attached = F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))
        text = F.coalesce(part["text"], F.lit(""))
        return F.struct(
            F.when(attached, F.concat(so_far["done"], escape(so_far["open"]), F.lit("<"), part["kind"], F.lit(">"))).otherwise(so_far["done"]).alias("done"),
            F.when(attached, F.lit("")).otherwise(F.concat(so_far["open"], text)).alias("open"))

    return F.aggregate(parts, start, visit, lambda end: F.concat(end["done"], escape(end["open"])))


def _attachment(part: Column) -> Column:
    rate = F.coalesce(*(F.when(part["kind"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()))
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    (F.coalesce(part["units"], F.lit(1)) * rate).alias("tokens"))


def text_parts(text: Column) -> Column:
    """Content that is a single text; a null is an empty text."""
    empty = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            empty.cast("string").alias("ref"), empty.cast("long").alias("units")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, parts: an array of ``PART``).

    ``text`` holds all turns in order; turns without a number come first, those
    with equal numbers are ordered by role and content, and repeated rows stay repeated.  ``loss_spans`` are the code-point ranges of what assistants say,
    ``attachments`` the references with their expanded tokens.  A null role counts as an empty one, and null
    parts as no content.  The rows of one conversation meet in one task, as its text is one value.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    head = F.concat(F.lit("<s>[INST]"), escape(F.coalesce("role", F.lit(""))), F.lit("[/INST]"))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"),
        _content(parts).alias("content"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), _attachment).alias("attachments"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    size = F.char_length("head") + F.char_length("content") + 4
    rows = rows.withColumn("start", F.coalesce(F.sum(size.cast("long")).over(before), F.lit(0)))
    first = F.col("start") + F.char_length("head")
    span = F.when(F.col("role") == "assistant", F.struct(first.alias("start"), (first + F.char_length("content")).alias("end")))
    turn = F.struct("start", F.concat("head", "content", F.lit("</s>")).alias("text"), span.alias("span"), "attachments")
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return grouped.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.text", "").alias("text"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(text: Column) -> Column:
    """The roles and contents of a formatted text, as an array of structs; placeholders stay in the contents."""
    written = F.filter(F.split(text, "</s>"), lambda t: t != "")

    def read(turn: Column) -> Column:
        halves = F.split(turn, "\\[/INST\\]")
        return F.struct(unescape(F.substring(halves[0], 10, 2**31 - 1)).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(written, read)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) and read turns and loss text back from the output.

    ``turns_sha256`` covers role, line break, text, line break for every turn; ``loss_sha256`` covers the
    unescaped texts under the loss mask, one directly after the other.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    said = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("text"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    read = formatted.select("conv_id", "text", read_turns(F.col("text")).alias("turns"), F.array_join(said, "").alias("loss"))
    line = F.lit("\n")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))

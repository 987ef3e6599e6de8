"""Formats conversations as one training text each, with a loss mask.

A turn's content is a list of typed parts. Text stands as it is; an image, audio
or document part becomes a placeholder that names its kind and number, and its
reference and the tokens it will expand to are recorded.

    <|turn|>user<|text|>What is this?<|image:1|><|end|><|turn|>assistant<|text|>A cat.<|end|>

Texts may hold such marks, or those of other chat templates, themselves. There
a backslash is put behind the first character, which `unescape` takes away again;
so no text can pass for a mark, and every text can be read back unchanged.

Empty cases: null texts and roles count as empty; a null conversation id is one
conversation; repeated rows are repeated turns. Turns are ordered by turn, role and parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,units:bigint>"
#: Tokens that one unit of an attachment expands to: image tiles, seconds of audio, pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
#: What follows the first character of a mark of this or another template.
_REST = r"/?s>|/?INST\]|/?SYS>>|\|"
_LEARNT_ROLE = "assistant"
_END = "<|end|>"
_PIECE = 4096


def escape(text: Column) -> Column:
    """Puts a backslash into every string that could pass for a template's mark."""
    return F.regexp_replace(text, rf"([<\[])(\\*+)(?={_REST})", r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undoes `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+)(?={_REST})", "$1$2")


def text_part(text: Column) -> Column:
    """A single text as a list of parts."""
    return F.array(F.struct(F.lit("text"), text, F.lit(None), F.lit(None))).cast(f"array<{PART}>")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `turns` (conv_id, turn, role, parts).

    Returns conv_id, formatted, loss_spans (start and end in code points of the assistant's
    contents) and attachments (number, kind, ref and tokens of each placeholder).
    """
    given = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts")
    )
    # Every turn is formatted on its own; running sums tell the placeholders' numbers and the place in the whole text.
    within = Window.partitionBy("conv_id").orderBy("turn", "role", "parts").rowsBetween(Window.unboundedPreceding, 0)
    attached = F.filter("parts", lambda p: p["kind"] != "text")
    counted = given.withColumn("attached", attached).withColumn("before", F.sum(F.size("attached")).over(within) - F.size("attached"))
    tokens = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    attachments = F.transform(
        "attached",
        lambda p, i: F.struct(
            (F.col("before") + i + 1).cast("int").alias("number"), p["kind"].alias("kind"), p["ref"].alias("ref"),
            (F.coalesce(p["units"], F.lit(1)) * F.coalesce(F.try_element_at(tokens, p["kind"]), F.lit(1))).alias("tokens"),
        ),
    )

    def visit(done: Column, part: Column) -> Column:
        # Texts that follow each other wait in `open` and are escaped as one, since a mark may begin in one and end in the next.
        number = done["number"] + 1
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit(":"), number.cast("string"), F.lit("|>"))
        attached = F.struct(F.concat(done["text"], escape(done["open"]), placeholder).alias("text"), F.lit("").alias("open"), number.alias("number"))
        more = F.concat(done["open"], F.when(part["kind"] == "text", F.coalesce(part["text"], F.lit(""))).otherwise(F.lit("")))
        return F.when(part["kind"] != "text", attached).otherwise(F.struct(done["text"].alias("text"), more.alias("open"), done["number"].alias("number")))

    start = F.struct(F.lit("").alias("text"), F.lit("").alias("open"), F.col("before").alias("number"))
    body = F.aggregate("parts", start, visit, lambda done: F.concat(done["text"], escape(done["open"])))
    head = F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>"))
    formatted = counted.select("conv_id", "turn", "role", "parts", head.alias("head"), body.alias("body"), attachments.alias("attachments"))
    length = F.length("head") + F.length("body") + F.length(F.lit(_END))
    placed = formatted.withColumns({"place": F.count(F.lit(1)).over(within), "stop": F.sum(length).over(within) - F.length(F.lit(_END))})
    span = F.struct((F.col("stop") - F.length("body")).cast("int").alias("start"), F.col("stop").cast("int").alias("end"))
    each = F.struct("place", F.concat("head", "body", F.lit(_END)).alias("text"), F.when(F.col("role") == _LEARNT_ROLE, span).alias("span"), "attachments")
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(each)).alias("turns"))
    return grouped.select(
        "conv_id", F.array_join("turns.text", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text, unescaped."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda t, i: i > 0)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(t, "<|text|>", 1)).alias("role"),
            unescape(F.regexp_extract(t, r"(?s)<\|text\|>(.*)<\|end\|>$", 1)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    def read(pieces: Column, span: Column) -> Column:
        first, last = F.floor(span["start"] / _PIECE), F.floor((span["end"] - 1) / _PIECE)
        near = F.array_join(F.slice(pieces, (first + 1).cast("int"), F.greatest(last - first + 1, F.lit(0)).cast("int")), "")
        return unescape(F.substring(near, span["start"] % _PIECE + 1, span["end"] - span["start"]))

    # A text is cut into pieces once, since finding a place in it takes as long as the text before is.
    cut = F.array(F.regexp_extract_all(formatted, F.lit(rf"(?s)(.{{1,{_PIECE}}})"), F.lit(1)))
    return F.transform(cut, lambda pieces: F.array_join(F.transform(spans, lambda s: read(pieces, s)), ""))[0]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and reads turns and loss mask back from the output."""
    done = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    back = done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )

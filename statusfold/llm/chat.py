"""Chat formatting of turns whose content is a list of typed parts.

Each turn becomes ``<|im_start|>role``, a line break, its content, ``<|im_end|>`` and a line break. A
part is visited by its type: text is escaped, media become placeholders and are
recorded as attachments with the number of tokens they expand to. Escaping puts a backslash before
every backslash and inside every ``<|``, so texts cannot forge control strings and can
be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Tokens that one unit of a medium takes: an image tile, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PART = "struct<type:string,text:string,uri:string,units:int>"


def escape(text: Column) -> Column:
    """Text without control strings; a leading ``|`` is escaped too, as the text before may end in ``<``."""
    inner = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))
    return F.when(inner.startswith("|"), F.concat(F.lit("\\"), inner)).otherwise(inner)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\s\S])", "$1")


def text_part(text: Column) -> Column:
    """A content list with one text part."""
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
        F.lit(None).cast("int").alias("units"),
    ))


def _visit(part: Column) -> Column:
    """The text that stands for a part: escaped text, or a placeholder such as ``<|image|>``."""
    known = part["type"].isin(*TOKENS_PER_UNIT)
    return F.when(known, F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit("")))
    )


def _expanded(part: Column) -> Column:
    per_unit = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        per_unit = F.when(part["type"] == kind, tokens).otherwise(per_unit)
    return (per_unit * F.coalesce(part["units"], F.lit(1))).cast("long")


def _attachments(parts: Column) -> Column:
    media = F.filter(parts, lambda part: part["type"].isin(*TOKENS_PER_UNIT))
    return F.transform(media, lambda part: F.struct(
        part["type"].alias("type"), part["uri"].alias("uri"), _expanded(part).alias("tokens")
    ))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, parts) as one text per conversation.

    Returns conv_id, formatted, loss (start and length in code points of each trained
    content), attachments in reading order and media_tokens. Turns stand in the order of turn,
    role, then text; NULL turns first. NULL roles, texts and part lists count as empty. Parts of an
    unknown type are read as text. Repeated rows are repeated turns.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), head.alias("head"),
        F.array_join(F.transform(parts, _visit), "").alias("body"), _attachments(parts).alias("media"),
    ).withColumn("block", F.concat("head", "body", F.lit(END + "\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.char_length("block")).over(before), F.lit(0)) + F.char_length("head")
    rows = rows.select(
        "conv_id", F.struct(
            F.row_number().over(order).alias("place"), "block", "media", (F.col("role") == trained_role).alias("trained"),
            offset.alias("start"), F.char_length("body").cast("long").alias("length"),
        ).alias("row"),
    )
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    trained = F.filter("rows", lambda row: row["trained"])
    attachments = F.flatten(F.transform("rows", lambda row: row["media"]))
    return chats.select(
        "conv_id", F.array_join(F.transform("rows", lambda row: row["block"]), "").alias("formatted"),
        F.transform(trained, lambda row: F.struct(row["start"].alias("start"), row["length"].alias("length"))).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, one: total + one["tokens"]).alias("media_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns read back from a formatted text: array of (role, text), unescaped."""
    blocks = F.split(formatted, r"<\|im_start\|>")
    head = r"^([^\\\n]*+(?:\\[\s\S][^\\\n]*+)*+)\n"

    def turn(block: Column) -> Column:
        role = F.regexp_extract(block, head, 1)
        size = F.char_length(block) - F.char_length(role) - 1 - len(END) - 1
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring(block, F.char_length(role) + 2, size)).alias("text"),
        )

    return F.transform(F.slice(blocks, 2, F.size(blocks)), turn)


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between the pieces."""
    piece = lambda span: unescape(F.substring(formatted, span["start"].cast("int") + 1, span["length"].cast("int")))
    return F.array_join(F.transform(loss, piece), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format messages (conv_id, turn, role, text) and digest what reads back from the output."""
    turns = messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    chats = format_chats(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss")).alias("trained"), "media_tokens",
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "media_tokens",
    )

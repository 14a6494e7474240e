"""Chat formatting of records in any known layout.

A record's nested field paths are hashed; the fingerprint selects a declarative mapping
to canonical turns. The paths are taken from a copy without the texts, so that their length
does not matter. Turns are marked with control strings; the same strings inside a text
get a backslash, which reading back takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"
_TURNS = "array<struct<role:string,text:string>>"

# Field paths of a layout: the list of messages with its role and text fields, or the
# fields that make up each turn of a single exchange.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": ("messages", "role", "content"),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": ("conversations", "from", "value"),
    "OBJECT<completion, prompt>": (("user", "prompt"), ("assistant", "completion")),
    "OBJECT<prompt, response>": (("user", "prompt"), ("assistant", "response")),
    "OBJECT<instruction, output>": (("user", "instruction"), ("assistant", "output")),
    "OBJECT<input, instruction, output>": (("user", "instruction", "input"), ("assistant", "output")),
}
# Inside of a JSON string; it may be very long, so the match never goes back.
_INSIDE = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_BROKEN = "_broken"
_ANY_LENGTH = {"maxStringLen": str((1 << 31) - 1), "maxNumLen": str((1 << 31) - 1), "columnNameOfCorruptRecord": _BROKEN}
# Other names of the speakers.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _outline(record: str | Column) -> Column:
    """The JSON with empty texts, and like objects that follow one another only once: a small
    record of the same field paths, however long the conversation."""
    emptied = F.regexp_replace(record, rf'(?s)("{_INSIDE}"\s*+:)|("){_INSIDE}(")', "$1$2$3")
    return F.regexp_replace(emptied, r"(\{[^{}]*+\}\s*+,\s*+)\1++", "$1")


def _turns(record: str | Column, mapping: tuple) -> Column:
    """The turns of a record of this layout; null if a part of it is no JSON."""
    def text(field: Column) -> Column:
        return F.coalesce(field, F.lit(""))

    if isinstance(mapping[0], str):
        name, role, content = mapping
        fields = f"`{name}` array<struct<`{role}`:string,`{content}`:string>>"

        def turns(r: Column) -> Column:
            return F.transform(r[name], lambda m: F.struct(text(m[role]).alias("role"), text(m[content]).alias("text")))
    else:
        fields = ", ".join(f"`{name}` string" for _, *names in mapping for name in names)

        def turns(r: Column) -> Column:
            return F.array(*[F.struct(F.lit(role).alias("role"),
                                      F.concat_ws("\n", *[F.nullif(text(r[n]), F.lit("")) for n in names]).alias("text"))
                             for role, *names in mapping])

    read = F.array(F.from_json(record, f"{fields}, {_BROKEN} string", _ANY_LENGTH))
    return F.transform(read, lambda r: F.when(r[_BROKEN].isNull(), turns(r)))[0]


def layout_fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant, whatever the types of its values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": [A-Z]+(\(\d+,\d+\))?(?=[,>])", ""))


def canonical_turns(record: str | Column) -> Column:
    """Turns (role, text) of a JSON record; null if it is no JSON or of no known layout.
    Null roles and texts are empty."""
    layout = layout_fingerprint(F.try_parse_json(_outline(record)))
    chosen = F.lit(None).cast(_TURNS)
    for paths, mapping in LAYOUTS.items():
        chosen = F.when(layout == F.xxhash64(F.lit(paths)), _turns(record, mapping).cast(_TURNS)).otherwise(chosen)
    return F.transform(chosen, lambda t: F.struct(
        F.coalesce(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[t["role"]], t["role"])
        .alias("role"), t["text"].alias("text")))


def escape(text: Column) -> Column:
    """No control string is left: each ``<|`` gets a backslash, and so does each that has some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def segments(turns: Column) -> Column:
    """The formatted conversation in pieces: text and whether the loss counts it."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == LOSS_ROLE), piece(F.lit(STOP), F.lit(False)))))


def formatted(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(chat: Column) -> Column:
    """The turns of a formatted conversation."""
    marked = F.split(chat, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(marked, 1, F.size(marked) - 1), lambda m: F.struct(
        F.url_decode(F.substring_index(F.substring(m, len(START) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(m, r"^[^\n]*\n", "")).alias("text")))


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``segments`` and ``formatted`` instead of the JSON in ``record``."""
    pieces = segments(canonical_turns(F.col(record)))
    return (records.withColumn("segments", pieces).drop(record)
            .withColumn("formatted", formatted(F.col("segments"))))


def message_records(messages: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one JSON record per
    conversation, by turn (null first), equal turns by role and text."""
    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("content"))))
    listed = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return messages.groupBy("conv_id").agg(F.to_json(F.struct(listed.alias("messages"))).alias("record"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, their digest, and what the
    loss counts."""
    chats = format_records(message_records(messages))
    turns, learned = F.col("turns"), F.col("learned")
    return (chats.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("learned", F.array_join(F.transform(F.filter("segments", lambda p: p["loss"]),
                                                            lambda p: unescape(p["text"])), ""))
            .select("conv_id", F.size(turns).cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                                        ""), 256).alias("turns_sha256"),
                    F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))

"""Chat formatting of conversations stored in different layouts.

A record's layout is recognised by a fingerprint: one bit for each nested field
path that it holds. The fingerprint selects a mapping, written as data, from
the record's fields to canonical turns of a role and a text. Turns are then
rendered with one template and a mask that marks what a model learns from.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

#: Field paths that tell layouts apart; all other fields of a record are ignored.
KNOWN_PATHS = (
    "$.messages[0].role",
    "$.messages[0].content",
    "$.conversations[0].from",
    "$.conversations[0].value",
    "$.instruction",
    "$.input",
    "$.output",
    "$.prompt",
    "$.completion",
    "$.response",
    "$.role",
    "$.text",
    "$.content",
)


@dataclass(frozen=True)
class Layout:
    """One way to store a conversation: the known paths it has, and where its turns are.

    Either ``items`` is the path of a list of turns, with the fields for role
    and text, or ``turns`` lists pairs of a role and the paths whose texts
    make up that turn. A role that starts with ``$`` is itself a path.
    """

    name: str
    paths: tuple[str, ...]
    items: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()


#: In order of precedence, for records that have the paths of several.
LAYOUTS = (
    Layout("messages", ("$.messages[0].role", "$.messages[0].content"), "$.messages", "role", "content"),
    Layout("exchanges", ("$.conversations[0].from", "$.conversations[0].value"), "$.conversations", "from", "value"),
    Layout(
        "instruction with input",
        ("$.instruction", "$.input", "$.output"),
        turns=(("user", ("$.instruction", "$.input")), ("assistant", ("$.output",))),
    ),
    Layout(
        "instruction",
        ("$.instruction", "$.output"),
        turns=(("user", ("$.instruction",)), ("assistant", ("$.output",))),
    ),
    Layout(
        "prompt and completion",
        ("$.prompt", "$.completion"),
        turns=(("user", ("$.prompt",)), ("assistant", ("$.completion",))),
    ),
    Layout(
        "prompt and response",
        ("$.prompt", "$.response"),
        turns=(("user", ("$.prompt",)), ("assistant", ("$.response",))),
    ),
    Layout("single turn", ("$.role", "$.text"), turns=(("$.role", ("$.text",)),)),
    Layout("single message", ("$.role", "$.content"), turns=(("$.role", ("$.content",)),)),
)

#: Names that some layouts give to the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_TURNS = "array<struct<role: string, text: string>>"


def _fingerprint(flags: list[Column]) -> Column:
    """A number with one bit for each flag that holds."""
    return sum((F.when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags)), F.lit(0))


def _field(record: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(record, path, "string"), F.lit(""))


def _turn(role: Column, text: Column) -> Column:
    named = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.struct(F.coalesce(named[role], role).alias("role"), text.alias("text"))


def _turns_of(record: Column, layout: Layout) -> Column:
    if layout.items:
        items = F.try_variant_get(record, layout.items, "array<variant>")
        return F.transform(items, lambda item: _turn(_field(item, f"$.{layout.role}"), _field(item, f"$.{layout.text}")))
    turns = []
    for role, paths in layout.turns:
        parts = [F.nullif(_field(record, path), F.lit("")) for path in paths]
        turns.append(_turn(_field(record, role) if role[0] == "$" else F.lit(role), F.concat_ws("\n", *parts)))
    return F.array(*turns)


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` (role and text) to records in a variant column.

    A missing or null text is empty. Of several layouts whose paths a record
    has, the one with the fewest nulls applies, then the first of ``LAYOUTS``.
    A record whose fields fit no layout, a null record and an empty list of
    turns get a null layout and no turns.
    """
    value = F.col(record)
    # A path counts when the record has it, even with a null as its value.
    fields = [F.try_variant_get(value, path, "variant") for path in KNOWN_PATHS]
    # Nulls inside a list say nothing about its other turns.
    nulls = [F.lit(False) if "[" in path else F.is_variant_null(field) for path, field in zip(KNOWN_PATHS, fields)]
    fits = []
    for at, layout in enumerate(LAYOUTS):
        paths = sum(1 << KNOWN_PATHS.index(path) for path in layout.paths)
        rank = F.struct(F.bit_count(F.col("_nulls").bitwiseAND(paths)).alias("nulls"), F.lit(at).alias("at"))
        fits.append(F.when(F.col("_fingerprint").bitwiseAND(paths) == paths, rank))
    name, turns = F.lit(None).cast("string"), F.array().cast(_TURNS)
    for at, layout in enumerate(LAYOUTS):
        matches = F.col("_layout") == at
        name = F.when(matches, layout.name).otherwise(name)
        turns = F.when(matches, _turns_of(value, layout).cast(_TURNS)).otherwise(turns)
    return (
        records.withColumns({"_fingerprint": _fingerprint([f.isNotNull() for f in fields]), "_nulls": _fingerprint(nulls)})
        .withColumn("_layout", F.array_min(F.array(*fits))["at"])
        .withColumns({"layout": name, "turns": turns})
        .drop("_fingerprint", "_nulls", "_layout")
    )


def escape_controls(text: Column) -> Column:
    r"""Make sure that no ``<|`` is left: a backslash goes between, also if some are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_controls(text: Column) -> Column:
    """Undo ``escape_controls``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def chat_segments(turns: Column, learn_from: str = "assistant") -> Column:
    """The formatted conversation as segments of text, each marked as learned from or not.

    The formatted text is all segments end to end. Control strings inside
    texts are escaped, and roles are written URL-encoded, so that
    ``turns_of_segments`` gets the same turns back.
    """

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("learned")),
            F.struct(escape_controls(turn["text"]).alias("text"), (turn["role"] == learn_from).alias("learned")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("learned")),
        )

    return F.flatten(F.transform(turns, segments))


def formatted_text(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns_of_text(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    parts = F.split(formatted, r"<\|im_start\|>")
    turns = F.filter(parts, lambda part, at: at > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(TURN_END))
        return F.struct(F.url_decode(role).alias("role"), unescape_controls(text).alias("text"))

    return F.transform(turns, turn)


def learned_text(segments: Column) -> Column:
    """All text under the mask as its authors wrote it, end to end."""
    return F.array_join(
        F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape_controls(s["text"])), ""
    )


def format_conversations(rows: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """One formatted conversation per value of ``conversation``, from records in any known layout.

    ``rows`` has the two named columns and all others that make up a record.
    Records of a conversation follow each other by ``order``; records equal in
    it are ordered by their turns, so repeated rows all stay. A null role is
    empty. A conversation becomes one row, as a model reads it as one text.
    Returns ``conversation`` and ``segments``.
    """
    record = F.to_variant_object(F.struct(*[c for c in rows.columns if c not in (conversation, order)]))
    turns = canonical_turns(rows.select(conversation, order, record.alias("record")))
    return (
        turns.groupBy(conversation)
        .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("order"), "turns"))).alias("parts"))
        .select(conversation, F.flatten(F.transform("parts", lambda part: part["turns"])).alias("turns"))
        .select(conversation, chat_segments(F.col("turns")).alias("segments"))
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and checksums of every formatted conversation, read back from the formatted text."""
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", "text"))
    texts = formatted.select(
        "conv_id",
        formatted_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments")).alias("learned"),
    ).withColumn("turns", turns_of_text(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return texts.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

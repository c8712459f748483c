"""Chat formatting: conversations of any known layout to one training template.

A table's layout is recognised by hashing its nested field paths. The matching
declarative mapping turns its rows into canonical turns (role, text), which are
written as ``### role: text</turn>`` lines together with the character spans
that count for the loss. Everything is made of SQL expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

HEAD, SEPARATOR, END = "### ", ": ", "</turn>\n"
LEARNED_ROLE = "assistant"
_TURN = "struct<role:string,text:string>"


@dataclass(frozen=True)
class Layout:
    """How the rows of one layout become turns.

    ``paths`` are the nested fields a table must have (``[]`` marks array
    elements). ``turns`` is a SQL expression for an array of (role, text)
    structs. With ``order``, each row is one turn, ``turns`` gives a single
    struct, and a conversation's rows are sorted by ``order``.
    """

    name: str
    paths: tuple[str, ...]
    turns: str
    order: str | None = None

    @property
    def fingerprint(self) -> frozenset[str]:
        return frozenset(map(path_hash, self.paths))


def _pair(user: str, assistant: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant}))"


LAYOUTS = (
    Layout("turn rows", ("turn", "role", "text"), "named_struct('role', role, 'text', text)", order="turn"),
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        "transform(messages, m -> named_struct('role', m.role, 'text', m.content))",
    ),
    Layout(
        "from and value",
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> named_struct('role', CASE m.`from` WHEN 'human' THEN 'user' "
        "WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, 'text', m.value))",
    ),
    Layout(
        "instruction with input",
        ("instruction", "input", "output"),
        _pair("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output"),
    ),
    Layout("instruction", ("instruction", "output"), _pair("instruction", "output")),
    Layout("prompt and response", ("prompt", "response"), _pair("prompt", "response")),
    Layout("prompt and completion", ("prompt", "completion"), _pair("prompt", "completion")),
    Layout("question and answer", ("question", "answer"), _pair("question", "answer")),
)


def path_hash(path: str) -> str:
    return hashlib.sha256(path.lower().encode()).hexdigest()


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields below a type."""
    if isinstance(kind, StructType):
        dot = "." if prefix else ""
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}{dot}{f.name}")]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def find_layout(schema: StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout whose path hashes all occur in the schema; the most specific one, then the first."""
    present = set(map(path_hash, field_paths(schema)))
    fitting = [x for x in layouts if x.fingerprint <= present]
    if not fitting:
        raise ValueError(f"no known layout has its fields in {field_paths(schema)}")
    return max(fitting, key=lambda x: len(x.paths))


def canonical_turns(records: DataFrame, key: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Columns conv_id and turns (array of role and text) for a table of any known layout.

    Null roles and texts become empty. Turns of equal order are sorted by role
    and text; repeated rows are repeated turns; a null key is a conversation of
    its own. Further columns are ignored, whatever their names. A table without
    a known layout is an error.
    """
    layout = find_layout(records.schema, layouts)
    if layout.order is None:
        found = records.select(F.col(key).alias("conv_id"), F.coalesce(F.expr(layout.turns), F.array()).alias("turns"))
    else:
        rows = records.select(F.col(key).alias("conv_id"), F.col(layout.order).alias("at"), F.expr(layout.turns).alias("turn"))
        listed = F.sort_array(F.collect_list(F.struct("at", "turn")))
        found = rows.groupBy("conv_id").agg(listed.alias("turns")).withColumn("turns", F.col("turns.turn"))
    filled = F.transform(
        "turns",
        lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
        ),
    )
    return found.select("conv_id", filled.cast(f"array<{_TURN}>").alias("turns"))


def escape(text: Column) -> Column:
    """Double backslashes and break every control string with one; reversible."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.regexp_replace(text, r"#(?=##)", r"#\\")
    return F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Columns conv_id, formatted and loss for canonical turns.

    ``loss`` holds start (from 1) and length, in characters of ``formatted``, of
    every text the model is to learn: those of the role assistant.
    """
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(HEAD), F.replace(escape(t["role"]), F.lit(": "), F.lit(":\\ ")), F.lit(SEPARATOR)).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == LEARNED_ROLE).alias("learned"),
        ),
    )
    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    spans = F.aggregate(
        "pieces",
        F.expr("named_struct('at', 1, 'spans', cast(array() as array<struct<start:int,length:int>>))"),
        lambda state, p: F.struct(
            (state["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(
                p["learned"],
                F.concat(
                    state["spans"],
                    F.array(F.struct((state["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))),
                ),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
        lambda state: state["spans"],
    )
    return conversations.select("conv_id", pieces.alias("pieces")).select(
        "conv_id", whole.alias("formatted"), spans.alias("loss")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    lines = F.filter(F.split(formatted, END), lambda line: line != "")
    return F.transform(
        lines,
        lambda line: F.struct(
            unescape(F.substring_index(F.substr(line, F.lit(len(HEAD) + 1)), SEPARATOR, 1)).alias("role"),
            unescape(F.substr(line, F.instr(line, SEPARATOR) + len(SEPARATOR))).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"], s["length"]))), "")


def format_report(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what reads back from the formatted text."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

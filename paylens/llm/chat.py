"""Conversations as training text: turn order, escaped texts and loss flags from a template."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Template:
    """What a formatted conversation looks like, and which roles may follow each other.

    A turn is ``opening``, the role's name, ``naming``, the text and ``closing``. Texts and role
    names never hold those marks: each is written as ``escape`` and a digit.
    """

    opening: str = "### "
    naming: str = ": "
    closing: str = "</turn>\n"
    escape: str = "\\"
    #: Names of known roles. Other roles keep their own name behind ``other``.
    names: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    other: str = "="
    trained: tuple[str, ...] = ("assistant",)
    #: For each role, or the start, the roles that may come next.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant", "user")

    def marks(self) -> list[tuple[str, str]]:
        """Each mark that texts may not hold, and what stands for it; the escape itself comes first."""
        words = (self.escape, self.closing.strip(), self.opening.strip(), self.naming)
        return [(word, f"{self.escape}{i}") for i, word in enumerate(words)]


def escaped(text: Column, template: Template) -> Column:
    for mark, code in template.marks():
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescaped(text: Column, template: Template) -> Column:
    for mark, code in reversed(template.marks()):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def _next_state(state: Column, role: Column, template: Template) -> Column:
    """The state after ``role``: the role itself, or null for good once a turn was out of order."""
    allowed = [F.lit(False)]
    allowed += [(state == before) & role.isin(*after) for before, after in template.follows.items()]
    ok = allowed[0]
    for rule in allowed[1:]:
        ok = ok | rule
    return F.when(ok, role)


def format_chats(turns: DataFrame, template: Template | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(id, n_turns, valid, segments)``: each conversation as text segments with loss flags.

    ``segments`` is a list of ``(text, loss)``; the texts joined are the formatted conversation,
    and loss is set on the texts of trained roles alone. ``valid`` tells whether a state machine
    over the roles accepts the order of turns; others are formatted as well, so the caller decides.

    Turns are ordered by number, null first; ties by role and text, so repeated turns stay and
    reruns agree. Null roles and texts are empty. Rows without an id are one conversation. A
    conversation becomes one row: it has to fit in memory, as one training text does.
    """
    template = template or Template()
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                   F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    names = F.create_map(*(F.lit(x) for pair in template.names.items() for x in pair))

    def segments(t: Column) -> Column:
        name = F.coalesce(names[t["role"]], F.concat(F.lit(template.other), escaped(t["role"], template)))
        head = F.concat(F.lit(template.opening), name, F.lit(template.naming))
        parts = ((head, F.lit(False)), (escaped(t["text"], template), t["role"].isin(*template.trained)),
                 (F.lit(template.closing), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    state = F.aggregate("turns", F.lit(START), lambda s, t: _next_state(s, t["role"], template))
    return grouped.select(
        id_col, F.size("turns").cast("long").alias("n_turns"),
        F.coalesce(state.isin(*template.last), F.lit(False)).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"))


def read_chat(formatted: Column, template: Template | None = None) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    template = template or Template()
    roles = F.create_map(*(F.lit(x) for role, name in template.names.items() for x in (name, role)))

    def turn(part: Column) -> Column:
        name = F.substring_index(part, template.naming, 1)
        bare = F.substr(name, F.lit(len(template.opening) + 1))
        role = F.coalesce(roles[bare], unescaped(F.substr(bare, F.lit(len(template.other) + 1)), template))
        text = unescaped(F.substr(part, F.length(name) + len(template.naming) + 1), template)
        return F.struct(role.alias("role"), text.alias("text"))

    parts = F.split(formatted, f"\\Q{template.closing}\\E")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def digests(chats: DataFrame, template: Template | None = None) -> DataFrame:
    """What formatted conversations hold, read back from their segments: hashes and lengths of turns and trained text."""
    template = template or Template()
    joined = chats.withColumn("formatted", F.array_join(F.col("segments.text"), ""))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")
    lines = F.transform(read_chat(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = joined.withColumn("trained", trained).withColumn("lines", lines)
    return read.select(
        *(c for c in chats.columns if c not in ("n_turns", "segments", "valid")), F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "valid")

"""Find faults in conversations and repair their role order with the cheapest edits.

Turns are blank, duplicate or truncated, and the roles of a sound conversation read
``system? (user assistant)+``, or it is empty.  A turn may be kept, given the other role or
deleted, and an empty turn may be inserted; blank and duplicate turns must go.

Every conversation becomes a signature, one symbol per turn.  Signatures share their endings
in a word graph: a node stands for an ending, and holds for each state of the role
grammar the cost of the cheapest edits from there on and the first of them.  Sorted by their ends,
signatures with a common ending follow each other, so a task computes every node once and
keeps only those of the current signature.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.llm.storage import saved
from lobbylens.sources.workspace import Workspace

WHITE_SPACE = " \t\n\v\f\r"
# A symbol tells a turn's role by its initial (x: any other) and its fault: as it is, upper case if truncated,
# the digits 0 to 3 if blank and 4 to 7 if duplicate, in this order of roles.
ROLES = "suax"
SYMBOLS = {"sound": "suax", "truncated": "SUAX", "blank": "0123", "duplicate": "4567"}
LEGAL_PAIRS = ("su", "ua", "au")
ROLE_OF = np.full(128, 3, np.uint8)
for _symbols in SYMBOLS.values():
    for _role, _symbol in enumerate(_symbols):
        ROLE_OF[ord(_symbol)] = _role
LEGAL = np.array([[a + b in LEGAL_PAIRS for b in ROLES] for a in ROLES])
MUST_GO = SYMBOLS["blank"] + SYMBOLS["duplicate"]

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; the last is added for a truncated turn that stays

# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
NEXT_ROLE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # START takes a system turn as well
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {"u": "user", "a": "assistant"}
NEVER = float("inf")


class Step(NamedTuple):
    """Cheapest cost from a node and grammar state to the end, the first edit's initial, and the state after it."""

    cost: float
    edit: str
    state: int


def _with_inserts(steps: list[Step]) -> tuple[Step, ...]:
    """Let each state open with an inserted turn where that is cheaper, or as cheap and its initial comes first."""
    while True:
        better = []
        for state, step in enumerate(steps):
            after = AFTER[NEXT_ROLE[state]]
            better.append(min(step, Step(steps[after].cost + INSERT, "I", after), key=lambda x: x[:2]))
        if better == steps:
            return tuple(steps)
        steps = better


def node(symbol: str, rest: tuple[Step, ...]) -> tuple[Step, ...]:
    """The word-graph node of an ending that begins with ``symbol`` and goes on with the ending ``rest``.

    Edits that begin alike lead to the same state, so the least initial among
    the cheapest edits gives the least audit.
    """
    role, stays = symbol.lower(), TRUNCATED if symbol in SYMBOLS["truncated"] else 0
    steps = []
    for state in range(4):
        options = [Step(rest[state].cost + DELETE, "D", state)]
        if symbol not in MUST_GO:
            wanted = AFTER[NEXT_ROLE[state]]
            if role == NEXT_ROLE[state]:
                options.append(Step(rest[wanted].cost + stays, "K", wanted))
            else:
                options.append(Step(rest[wanted].cost + stays + REROLE, "R", wanted))
            if state == START and role == "s":
                options.append(Step(rest[SYSTEM].cost + stays, "K", SYSTEM))
        steps.append(min(options, key=lambda x: x[:2]))
    return _with_inserts(steps)


END = _with_inserts([Step(0 if state in ENDS else NEVER, "", state) for state in range(4)])


class Endings:
    """The word-graph nodes of one signature's endings, the shortest first; the next signature reuses those it shares."""

    def __init__(self) -> None:
        self._signature, self._nodes = "", [END]

    def repair(self, signature: str) -> tuple[int, str]:
        """The least cost for ``signature``, and the initials of the edits: of the cheapest, those least in ASCII order."""
        shared = 0
        for old, new in zip(reversed(self._signature), reversed(signature)):
            if old != new:
                break
            shared += 1
        del self._nodes[shared + 1:]
        for symbol in reversed(signature[:len(signature) - shared]):
            self._nodes.append(node(symbol, self._nodes[-1]))
        self._signature = signature
        audit, left, state = [], len(signature), START
        while self._nodes[left][state].edit:
            _, edit, state = self._nodes[left][state]
            audit.append(edit)
            left -= edit != "I"
        return int(self._nodes[-1][START].cost), "".join(audit)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns of a conversation in one task and in order, with ``symbol`` and ``gap`` (turn numbers missing before it)."""
    visible = F.coalesce(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(""))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_first() for c in ("turn", "role", "text")])
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    pick = lambda fault: F.substring(F.lit(SYMBOLS[fault]), F.col("_role"), F.lit(1))
    symbol = (F.when(F.col("_visible") == "", pick("blank")).when(F.col("_copy") > 1, pick("duplicate"))
              .when(~F.substring("_visible", -1, 1).isin(".", "!", "?"), pick("truncated")).otherwise(pick("sound")))
    gap = F.try_subtract(F.try_subtract(F.col("turn"), F.lag("turn").over(order)), F.lit(1))
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .withColumn("_copy", F.row_number().over(copies)).withColumn("_role", role).withColumn("_visible", visible)
            .withColumn("symbol", symbol).withColumn("gap", F.greatest(F.coalesce(gap, F.lit(0)), F.lit(0)).cast("long"))
            .sortWithinPartitions("conv_id", *[F.col(c).asc_nulls_first() for c in ("turn", "role", "text")])
            .select("conv_id", "symbol", "gap"))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the symbols of each conversation; a conversation's turns follow each other, maybe over several batches."""
    conversation, parts, gaps = None, [], 0

    def finished() -> tuple:
        return conversation, b"".join(parts).decode(), gaps

    def frame(rows: list[tuple]) -> pa.RecordBatch:
        ids, signatures, missing = zip(*rows)
        roles = [ROLE_OF[np.frombuffer(x.encode(), np.uint8)] for x in signatures]
        counts = [[sum(map(x.count, SYMBOLS[fault])) for x in signatures] for fault in ("blank", "duplicate", "truncated")]
        illegal = [int((~LEGAL[x[:-1], x[1:]]).sum()) for x in roles]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(signatures), *[pa.array(x, pa.int64()) for x in (missing, *counts, illegal)]],
            ["conv_id", "signature", "gaps", "blank", "duplicate", "truncated", "illegal"])

    for batch in batches:
        ids, rows = batch.column(0).to_pylist(), []
        symbols, missing = "".join(batch.column(1).to_pylist()).encode(), batch.column(2).to_numpy()
        starts = [0] + [i for i in range(1, len(ids)) if ids[i] != ids[i - 1]]
        for start, end in zip(starts, starts[1:] + [len(ids)]):
            if parts and ids[start] != conversation:
                rows.append(finished())
                parts, gaps = [], 0
            conversation = ids[start]
            parts.append(symbols[start:end])
            gaps += int(missing[start:end].sum())
        if rows:
            yield frame(rows)
    if parts:
        yield frame([finished()])


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings, last, found = Endings(), None, (0, "")
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column(1).to_pylist():
            if signature != last:
                last, found = signature, endings.repair(signature)
            costs.append(found[0])
            audits.append(found[1])
        kept = [batch.column(i) for i in range(batch.num_columns) if i != 1]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(costs, pa.int64()), pa.array(audits)],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def audit_conversations(turns: DataFrame, space: Workspace) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken in ascending order, nulls first, equal ones by role and text.
    Each has at most one fault: it is blank (no character but white space), else
    duplicate (role and text were there before), else truncated (doesn't end in a full stop,
    exclamation or question mark).  Returned are the counts ``gaps`` (turn numbers missing between the
    first and the last), ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (neighbours whose
    roles don't fit), the ``cost`` of the repair and its ``audit``: K, R, D or I for each turn
    kept, given another role, deleted or inserted.  A null conv_id is one conversation; a null
    role fits nowhere; a null text is blank.

    A task holds one symbol for each turn of a conversation, never its texts.
    """
    signatures = _marked(turns).mapInArrow(
        _signatures, "conv_id long, signature string, gaps long, blank long, duplicate long, truncated long, illegal long")
    # The ends of signatures decide the task, the conversation splits those that very many share.
    by_end = (saved(signatures, space, "signatures").withColumn("_end", F.reverse(F.right("signature", F.lit(64))))
              .repartitionByRange("_end", "conv_id").sortWithinPartitions(F.reverse("signature")).drop("_end"))
    return saved(by_end.mapInArrow(
        _audited, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"),
        space, "audits")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit, which comes before its turns."""
    edits, state, place, conversation, rows = iter(""), START, 0, None, []

    def add(edit: str, role: str | None = None, text: str = "") -> None:
        nonlocal state, place
        wanted = NEXT_ROLE[state]
        state = SYSTEM if edit == "K" and role[0] == "s" else AFTER[wanted]
        rows.append((conversation, place, edit, role if edit == "K" else ROLE_NAMES[wanted], text))
        place += 1

    for batch in batches:
        for conv_id, audit, role, text in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            if audit is not None:
                for edit in edits:  # turns inserted after the last one of the conversation before
                    add(edit)
                edits, state, place, conversation = iter(audit), START, 0, conv_id
                continue
            while (edit := next(edits)) == "I":
                add(edit)
            if edit != "D":
                add(edit, role, text)
        yield _turn_batch(rows)
        rows.clear()
    for edit in edits:
        add(edit)
    yield _turn_batch(rows)


def _turn_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "place", "edit", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (conv_id, place, edit, role, text) of every conversation after the edits of its audit.

    ``place`` counts from 0, ``edit`` is K, R or I.  A conversation lies in one task, in order.
    """
    null = F.lit(None).cast("string")
    both = (audits.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), null.alias("role"), null.alias("text"))
            .unionByName(turns.select("conv_id", null.alias("audit"), "turn", "role", "text")))
    ordered = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *[F.col(c).asc_nulls_first() for c in ("turn", "role", "text")])
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        _edited, "conv_id long, place long, edit string, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            if place == 0:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])],
                                         ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame, space: Workspace) -> DataFrame:
    """One row per conv_id of ``conversations``: the columns of :func:`audit_conversations` and ``repaired_sha256``.

    The digest is that of the repaired ``role:text`` lines.  A conversation without
    turns has zeros, an empty audit and the digest of the empty text.
    """
    audits = audit_conversations(turns, space)
    digests = (repaired_turns(turns, audits).select("conv_id", "place", "role", "text")
               .mapInArrow(_digests, "conv_id long, repaired_sha256 string"))
    report = conversations.select("conv_id").distinct()
    for part in (audits, digests):
        part = part.withColumnRenamed("conv_id", "_id")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return report.fillna(0, [c for c in report.columns if c != "conv_id"]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})

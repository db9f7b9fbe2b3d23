"""Cheapest repair of conversations whose turns are blank, repeated, cut short or out of order.

A conversation reads system (at most once, first), then user and assistant in turn, ending with the assistant. Each of its
turns is one symbol for its role and fault. What a symbol may do is a min-plus matrix: from one state of the
conversation to another at what cost, with an audit of the edits. Matrices multiply, so a frequent
pair of symbols becomes a rule with a matrix of its own (Re-Pair), which all conversations share.

Audits are ropes: a product refers to the audits of its factors instead of copying them. Of audits that cost the same, the least in
ASCII order wins. That order survives joining audits at either end, since no audit is the beginning of another that costs
the same: it would have to differ by insertions alone, which cost something.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1  # more for a turn cut short that stays

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
EDITED_TO = [USER, USER, ASSISTANT, USER]  # state after a turn whose role is chosen to fit
MUST_GO = "x"  # symbol of a blank or repeated turn; others are s, u, a or o for other roles, upper case if cut short

FIRST_RULE = 0x10000  # rules are written as characters from here on
MOST_RULES = 1 << 16

Rope = str | tuple  # text, or a pair of ropes
Entry = tuple[int, Rope] | None
Matrix = list[list[Entry]]


def _letters(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += (part[1], part[0])


def _better(a: Entry, b: Entry) -> Entry:
    """The cheaper entry; of equal ones, that with the lesser audit."""
    if a is None or b is None or a[0] != b[0]:
        return min((entry for entry in (a, b) if entry is not None), key=lambda entry: entry[0], default=None)
    if a[1] is b[1]:
        return a
    for left, right in zip_longest(_letters(a[1]), _letters(b[1]), fillvalue=""):
        if left != right:
            return a if left < right else b
    return a


def _join(a: Entry, b: Entry) -> Entry:
    if a is None or b is None:
        return None
    return a[0] + b[0], (a[1], b[1]) if a[1] and b[1] else a[1] or b[1]


def _product(a: Matrix, b: Matrix) -> Matrix:
    out: Matrix = [[None] * 4 for _ in STATES]
    for i in range(len(a)):
        for k in STATES:
            if a[i][k] is not None:
                for j in STATES:
                    out[i][j] = _better(out[i][j], _join(a[i][k], b[k][j]))
    return out[: len(a)]


def _insertions() -> Matrix:
    """Any number of inserted turns."""
    out: Matrix = [[None] * 4 for _ in STATES]
    for start in STATES:
        state, entry = start, (0, "")
        while out[start][state] is None:
            out[start][state] = entry
            state, entry = EDITED_TO[state], (entry[0] + COSTS[INSERT], entry[1] + INSERT)
    return out


INSERTIONS = _insertions()


def _turn(symbol: str) -> Matrix:
    """One turn, after any insertions before it."""
    out: Matrix = [[None] * 4 for _ in STATES]
    more = TRUNCATED if symbol.isupper() else 0
    for state in STATES:
        out[state][state] = (COSTS[DELETE], DELETE)
        if symbol != MUST_GO:
            changed = EDITED_TO[state]
            out[state][changed] = _better(out[state][changed], (COSTS[REROLE] + more, REROLE))
            kept = FOLLOWS.get((state, symbol.lower()))
            if kept is not None:
                out[state][kept] = _better(out[state][kept], (COSTS[KEEP] + more, KEEP))
    return _product(INSERTIONS, out)


class Grammar:
    """Rules and their matrices, found pair by pair and kept for all later conversations."""

    def __init__(self) -> None:
        self.rules: dict[str, str] = {}
        self.matrices = {symbol: _turn(symbol) for symbol in "suaoSUAO" + MUST_GO}

    def _rule(self, pair: str) -> str:
        if pair not in self.rules:
            name = self.rules[pair] = chr(FIRST_RULE + len(self.rules))
            self.matrices[name] = _product(self.matrices[pair[0]], self.matrices[pair[1]])
        return self.rules[pair]

    def compress(self, sequences: Iterable[str]) -> list[str]:
        """Replace pairs of symbols, the most frequent first, until none stands twice in the sequences together."""
        text = "\n".join(sequences)
        while True:
            pairs = Counter(a + b for a, b in zip(text, text[1:]) if a != "\n" != b)
            taken: set[str] = set()
            for pair, count in pairs.most_common():
                if count < 2 or len(self.rules) >= MOST_RULES:
                    break
                if taken.isdisjoint(pair):  # pairs that share no symbol don't compete for it
                    taken.update(pair)
                    text = text.replace(pair, self._rule(pair))
            if not taken:
                return text.split("\n")

    def audits(self, sequences: Iterable[str]) -> dict[str, str]:
        """The edits of the cheapest repair of each sequence of symbols."""
        if len(self.rules) >= MOST_RULES:
            self.__init__()
        distinct = sorted(set(sequences))
        found = {}
        for sequence, short in zip(distinct, self.compress(distinct)):
            row: Matrix = [[(0, ""), None, None, None]]
            for symbol in short:
                row = _product(row, self.matrices[symbol])
            row = _product(row, INSERTIONS)
            found[sequence] = "".join(_letters(_better(row[0][START], row[0][ASSISTANT])[1]))
        return found


NAMES = {USER: "user", ASSISTANT: "assistant"}


def repair_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with the edit that the cheapest repair of its conversation makes, inserted turns included.

    Returns ``conv_id, place`` (from 0), ``edit`` (K keep, R change the role, D delete, I insert), ``cost, fault`` (blank,
    duplicate, truncated or null), ``turn, old_role, role, text``; ``role`` is null for deleted turns. Rows of a
    conversation lie together, in order. Keeping costs 0, another role 2, deleting 3 and inserting 2; a turn
    cut short (its last character ends no sentence) costs 1 more if it stays. Blank turns and repeats of an earlier role and text must go.

    Turns are read by ``turn``, null first, then by role and text, null first. A null text is blank; a null role fits nowhere. Rows without
    a conversation are one conversation of their own. An empty table gives an empty result; other columns are ignored. One task reads a conversation as a
    stream; it holds one character for each turn, never all texts.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("old_role"), F.col(text_col).alias("text"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    repeat = F.row_number().over(Window.partitionBy("conv_id", "old_role", "text").orderBy("turn")) > 1
    fault = F.when(F.coalesce(last, F.lit("")) == "", "blank").when(F.col("repeat"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    role = F.substring("old_role", 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    rows = rows.repartition("conv_id").withColumn("repeat", repeat).withColumn("fault", fault).withColumn("symbol", symbol)
    rows = rows.withColumn("number", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "old_role", "text")))
    # A conversation's symbols travel ahead of its turns, so that the edits are known when the first turn arrives.
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("number", "symbol"))), lambda turn: turn.symbol)
    symbols = rows.groupBy("conv_id").agg(F.lit(0).alias("number"), F.array_join(in_order, "").alias("symbols"))
    rows = rows.drop("repeat", "symbol").unionByName(symbols, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "number").select("conv_id", "turn", "old_role", "text", "fault", "symbols")
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, audit, at, place, state = Grammar(), "", 0, 0, START
        for batch in batches:
            audits = grammar.audits(symbols for symbols in batch.column("symbols").to_pylist() if symbols is not None)
            out: list[tuple] = []

            def insert(conv_id: object) -> None:
                nonlocal at, place, state
                while audit[at : at + 1] == INSERT:
                    state = EDITED_TO[state]
                    out.append((conv_id, place, INSERT, COSTS[INSERT], None, None, None, NAMES[state], ""))
                    at, place = at + 1, place + 1

            for conv_id, turn, old_role, text, fault, symbols in zip(*(column.to_pylist() for column in batch.columns)):
                if symbols is not None:
                    audit, at, place, state = audits[symbols], 0, 0, START
                    insert(conv_id)
                    continue
                edit, role = audit[at], None
                cost = COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
                if edit == KEEP:
                    state, role = FOLLOWS[state, old_role[0]], old_role
                elif edit == REROLE:
                    state = EDITED_TO[state]
                    role = NAMES[state]
                out.append((conv_id, place, edit, cost, fault, turn, old_role, role, text))
                at, place = at + 1, place + 1
                insert(conv_id)
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            names = ["conv_id", "place", "edit", "cost", "fault", "turn", "old_role", "role", "text"]
            yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*out), types)], names)

    return rows.mapInArrow(run, f"conv_id {id_type}, place long, edit string, cost long, fault string, turn long, old_role string, role string, text string")


class _Summary:
    """What the turns of one conversation add up to."""

    def __init__(self, conv_id: object):
        self.conv_id, self.faults, self.illegal, self.cost, self.audit = conv_id, Counter(), 0, 0, []
        self.low = self.high = self.before = None
        self.turns, self.digest, self.texts = 0, hashlib.sha256(), 0

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.cost += cost
        self.audit.append(edit)
        if edit != INSERT:
            initial = (old_role or " ")[0]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            self.faults[fault] += 1
            if turn is not None:
                self.turns += turn != self.high
                self.low, self.high = turn if self.low is None else self.low, turn
        if role is not None:
            self.digest.update(("\n" * (self.texts > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            self.texts += 1

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return (self.conv_id, gaps, *(self.faults[fault] for fault in ("blank", "duplicate", "truncated")), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`: its faults, what the repair cost, and a digest of what remains.

    Returns ``conv_id, gaps`` (numbers missing between the lowest and highest turn), ``blank, duplicate, truncated, illegal``
    (neighbouring roles that may not follow each other), ``cost, audit`` (the edits in order) and ``repaired_sha256`` of the
    remaining turns, each as ``role:text`` on a line. Reads the rows as they lie, without an exchange.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        current, id_kind = None, None

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            types = [id_kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.record_batch([pa.array([row[i] for row in done], kind) for i, kind in enumerate(types)], names)

        for batch in batches:
            id_kind, done = batch.schema.field(0).type, []
            for conv_id, place, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    done += [current.row()] if current else []
                    current = _Summary(conv_id)
                current.add(*turn)
            yield batch_of(done)
        if current:
            yield batch_of([current.row()])

    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return repaired.mapInArrow(run, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string")

"""Repair of conversations: drop broken turns, and let user and assistant take turns again at the least cost.

What an edit may cost depends only on each turn's role and fault, so a
conversation is a string over a few symbols. Re-Pair rules name the pairs that
occur often in many conversations. Each rule has one min-plus matrix: what the
cheapest edits of its turns cost, and which they are, for every state of the
dialogue before and after them. A conversation is a product of such matrices,
which also joins the pieces of one that is spread over several tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.texts import typed
from rosterflow.operators.ranking import with_position
from rosterflow.session import materialize

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Before any turn, after a system turn, after a user's, after an assistant's; and the next state by role.
STATES = 4
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
BLANKS = " \t\n\x0b\f\r"
#: Rules remembered within a task; beyond it the memory starts afresh.
REMEMBERED = 200_000

#: Edits in order: a string, or (length, first part, second part) so that long ones share their parts.
Rope = str | tuple
#: For each state before and after, the cost and the edits, or None where no edits lead there.
Matrix = tuple


def joined(a: Rope, b: Rope) -> Rope:
    if not a or not b:
        return a or b
    n = sum(len(x) if isinstance(x, str) else x[0] for x in (a, b))
    return a + b if n <= 16 and isinstance(a, str) and isinstance(b, str) else (n, a, b)


def spelled(rope: Rope) -> str:
    parts, left = [], [rope]
    while left:
        top = left.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            left += [top[2], top[1]]
    return "".join(parts)


def before(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes first; parts that both share are skipped unread."""
    one, two = [a], [b]
    while one and two:
        x, y = one.pop(), two.pop()
        if x is y:
            continue
        if isinstance(x, tuple) and (isinstance(y, str) or x[0] >= y[0]):
            one += [x[2], x[1]]
            two.append(y)
        elif isinstance(y, tuple):
            two += [y[2], y[1]]
            one.append(x)
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            one += [x[n:]] if x[n:] else []
            two += [y[n:]] if y[n:] else []
    return not one and bool(two)


def cheaper(a: tuple | None, b: tuple | None) -> tuple | None:
    """The cheaper of two (cost, edits); of equally cheap ones the first by spelling.

    Edits fix their cost, so none of two equally cheap ones begins the other,
    and the choice stays right whatever follows.
    """
    if a is None or b is None:
        return a or b
    return a if a[0] < b[0] or a[0] == b[0] and not before(b[1], a[1]) else b


def product(a: Matrix, b: Matrix) -> Matrix:
    """Edits of ``a``'s turns, then of ``b``'s."""
    out = []
    for row in a:
        line: list[tuple | None] = [None] * STATES
        for first, then in zip(row, b):
            if first:
                for k, second in enumerate(then):
                    if second and (line[k] is None or first[0] + second[0] <= line[k][0]):
                        line[k] = cheaper(line[k], (first[0] + second[0], joined(first[1], second[1])))
        out.append(tuple(line))
    return tuple(out)


def _steps(roles: str, cost: int, edit: str) -> Matrix:
    out = [[None] * STATES for _ in range(STATES)]
    for i, following in enumerate(NEXT):
        for role in roles:
            if role in following:
                out[i][following[role]] = (cost, edit)
    return tuple(map(tuple, out))


def _either(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(map(cheaper, x, y)) for x, y in zip(a, b))


NOTHING = tuple(tuple((0, "") if i == k else None for k in range(STATES)) for i in range(STATES))
_ONE = _either(NOTHING, _steps("ua", INSERT, "I"))
#: Any inserted turns; two are enough to get from one state to any that inserting can reach.
INSERTED = product(_ONE, _ONE)


def symbol_matrix(role: str, fault: str) -> Matrix:
    """Edits of one turn, after any that are inserted before it. ``fault`` is ``d`` if it must go, ``t`` if it is cut off."""
    out = tuple(tuple((DELETE, "D") if i == k else None for k in range(STATES)) for i in range(STATES))
    if fault != "d":
        more = TRUNCATED if fault == "t" else 0
        out = _either(out, _either(_steps(role, more, "K"), _steps("ua", REROLE + more, "R")))
    return product(INSERTED, out)


#: A turn's symbol is its role's place in ``sua-`` times 3, plus its fault's place in ``-td``.
ROLES, FAULTS = "sua-", "-td"
ALPHABET = [symbol_matrix(role, fault) for role in ROLES for fault in FAULTS]


class Grammar:
    """Numbered matrices: those of the symbols, and one for each pair of numbers that was ever joined."""

    def __init__(self) -> None:
        self.matrices, self.rules = list(ALPHABET), {}

    def rule(self, a: int, b: int) -> int:
        if (a, b) not in self.rules:
            self.rules[a, b] = len(self.matrices)
            self.matrices.append(product(self.matrices[a], self.matrices[b]))
        return self.rules[a, b]

    def compress(self, symbols: np.ndarray, starts: np.ndarray) -> list[Matrix]:
        """The matrix of each string; ``starts`` says where they begin. The commonest pair of all strings is joined first."""
        symbols, string = symbols.astype(np.int64), np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(symbols))))
        while len(symbols) > 1:
            pairs = np.where(string[1:] == string[:-1], symbols[:-1] << 32 | symbols[1:], -1)
            kinds, counts = np.unique(pairs, return_counts=True)
            counts[kinds < 0] = 0
            best = counts.argmax()
            if counts[best] < 2:
                break
            a, b = int(kinds[best] >> 32), int(kinds[best] & 0xFFFFFFFF)
            at = np.flatnonzero(pairs == kinds[best])
            if a == b:  # of overlapping pairs every second counts
                run = np.cumsum(np.diff(at, prepend=-2) > 1)
                at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            symbols[at] = self.rule(a, b)
            symbols, string = np.delete(symbols, at + 1), np.delete(string, at + 1)
        out: list[int | None] = [None] * len(starts)
        for symbol, k in zip(symbols.tolist(), string.tolist()):
            out[k] = symbol if out[k] is None else self.rule(out[k], symbol)
        return [self.matrices[k] for k in out]


PIECE = ("place long, n long, blank long, duplicate long, truncated long, illegal long, first string, last string, "
         "low long, high long, turns long, costs array<long>, edits array<string>")


def _pieces(batches):
    """One row for each stretch of a conversation within a batch of turns in order."""
    grammar = Grammar()
    for batch in batches:
        if not batch.num_rows:
            continue
        if len(grammar.matrices) > REMEMBERED:
            grammar = Grammar()
        conv = batch.column("conv_id")
        ids = conv.dictionary_encode()
        code = ids.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        change = np.append(True, code[1:] != code[:-1])
        starts = np.flatnonzero(change)
        read = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
        role, blank, seen, cut = read("role").astype(str), read("blank"), read("seen"), read("cut")
        symbols = np.select([role == r for r in ROLES[:3]], [0, 3, 6], 9) + np.where(blank | seen, 2, cut)
        pair = np.char.add(role[:-1], role[1:])
        illegal = np.append(False, ~np.isin(pair, ["su", "ua", "au"]) & ~change[1:])
        none = read("no_turn")
        turn = batch.column("turn").fill_null(0).to_numpy(zero_copy_only=False)
        fresh = ~none & (change | np.append(True, none[:-1] | (turn[1:] != turn[:-1])))
        total = lambda flags: pa.array(np.add.reduceat(flags.astype(np.int64), starts))
        ends = np.append(starts[1:], len(code)) - 1
        missing = none[ends]
        opening = np.minimum(starts + np.add.reduceat(none.astype(np.int64), starts), ends)
        found = grammar.compress(symbols, starts)
        flat = [[cell for row in m for cell in row] for m in found]
        yield pa.RecordBatch.from_arrays([
            conv.take(pa.array(starts)), batch.column("place").take(pa.array(starts)), pa.array(ends - starts + 1),
            total(blank), total(~blank & seen), total(~blank & ~seen & cut), total(illegal),
            pa.array(role[starts], pa.string()), pa.array(role[ends], pa.string()),
            pa.array(turn[opening], mask=missing), pa.array(turn[ends], mask=missing), total(fresh),
            pa.array([[c and c[0] for c in m] for m in flat], pa.list_(pa.int64())),
            pa.array([[c and spelled(c[1]) for c in m] for m in flat], pa.list_(pa.string()))],
            ["conv_id", *(c.split()[0] for c in PIECE.split(", "))])


SUMMARY = "place long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
COUNTS = ("blank", "duplicate", "truncated", "illegal")


def _conversations(batches):
    """Joins the pieces of each conversation, which come in order; only the four cheapest ways so far are kept."""
    names = ["conv_id", *(c.split()[0] for c in SUMMARY.split(", "))]
    types = now = None

    def finished():
        ways, best = after(INSERTED), None
        for end in ENDS:
            best = cheaper(best, ways[end])
        gaps = now["high"] - now["low"] + 1 - now["turns"] if now["high"] is not None else 0
        return [now["conv_id"], now["place"], gaps, *(now[c] for c in COUNTS), best[0], spelled(best[1])]

    def after(matrix):
        return product((now["ways"],), matrix)[0]

    for batch in batches:
        types = batch.schema.field("conv_id").type
        done = []
        for piece in batch.to_pylist():
            cells = [c if c is None else (c, e) for c, e in zip(piece["costs"], piece["edits"])]
            matrix = tuple(tuple(cells[k:k + STATES]) for k in range(0, STATES ** 2, STATES))
            if now is None or now["conv_id"] != piece["conv_id"]:
                if now is not None:
                    done.append(finished())
                now = piece | {"ways": matrix[0]}
                continue
            now["illegal"] += now["last"] + piece["first"] not in ("su", "ua", "au")
            for c in COUNTS:
                now[c] += piece[c]
            if piece["high"] is not None:
                now["turns"] += piece["turns"] - (now["high"] == piece["low"])
                now["low"] = piece["low"] if now["low"] is None else now["low"]
                now["high"] = piece["high"]
            now["last"] = piece["last"]
            now["ways"] = after(matrix)
        if done:
            yield _rows(done, names, types)
    if now is not None:
        yield _rows([finished()], names, types)


def _rows(rows, names, key):
    kinds = [key, *[pa.int64()] * (len(names) - 2), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def _kept(batches):
    """Every turn that stays or is inserted: its place among the given turns, if any, and in the repaired conversation."""
    for batch in batches:
        for conv, place, audit in zip(batch.column("conv_id"), batch.column("place").to_pylist(), batch.column("audit").to_pylist()):
            edit = np.frombuffer(audit.encode(), np.uint8)
            source = place + np.cumsum(edit != ord("I")) - 1
            source, edit = source[edit != ord("D")], edit[edit != ord("D")]
            lead = len(edit) % 2  # an odd number of turns begins with the system's
            for first in range(0, len(edit), 10_000):
                part, at = edit[first:first + 10_000], np.arange(first, min(first + 10_000, len(edit)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([conv.as_py()] * len(part), conv.type), pa.array(source[first:first + 10_000], mask=part == ord("I")), pa.array(at),
                    pa.array(np.where((at - lead) % 2 == 0, "user", "assistant")), pa.array([chr(e) for e in part])],
                    ["conv_id", "source", "at", "due", "edit"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns count in
    order of ``turn``, NULL first, and at equal numbers of role and text. NULL
    roles and texts count as empty; all turns without a ``conv_id`` are one
    conversation; other columns are left out.

    A turn's fault is the first of: blank (nothing but white space), duplicate
    (role and text of an earlier turn), truncated (doesn't end with ``.``, ``!``
    or ``?``). Blank and duplicate turns are deleted. At the least cost, others are
    kept, deleted or given to the user or assistant, and empty turns inserted, so
    that the conversation has one system turn at most, first, and then pairs of
    user and assistant; or is empty. Of equally cheap repairs, the one whose
    ``audit`` comes first in ASCII order is taken.

    The first result has a row for each conversation: ``gaps`` (numbers missing
    between its first and last turn), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit`` (K, D, R or I for every edit). The second has ``conv_id``, ``at``
    (from 0), ``role``, ``text`` and ``edit``.
    """
    given = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 200), F.xxhash64("text")]
    rows = materialize(with_position(given, order, "place"))
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(False).alias("seen"))
    flagged = rows.join(first, "place", "left").select(
        "conv_id", "place", F.col("turn").cast("long").alias("turn"), F.col("turn").isNull().alias("no_turn"),
        F.substring("role", 1, 1).alias("role"), (end == "").alias("blank"), F.coalesce("seen", F.lit(True)).alias("seen"),
        (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("cut"))
    key = typed(turns, "conv_id")
    pieces = (flagged.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(_pieces, f"{key}, {PIECE}"))
    summary = materialize(pieces.repartition("conv_id").sortWithinPartitions(F.col("conv_id").asc_nulls_first(), "place")
                          .mapInArrow(_conversations, f"{key}, {SUMMARY}"))
    kept = summary.select("conv_id", "place", "audit").mapInArrow(_kept, f"{key}, source long, at long, due string, edit string")
    stay = kept.where("edit != 'I'").drop("conv_id").join(rows.withColumnRenamed("place", "source"), "source").select(
        "conv_id", "at", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("due")).alias("role"), "text", "edit")
    added = kept.where("edit = 'I'").select("conv_id", "at", F.col("due").alias("role"), F.lit("").alias("text"), "edit")
    return summary.drop("place"), stay.unionByName(added)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's lines ``role:text`` in order of ``at``; no task holds a whole one."""
    def run(batches):
        now, digest, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield _rows(done, ["conv_id", "sha256"], kind)
        if digest is not None:
            yield _rows([(now, digest.hexdigest())], ["conv_id", "sha256"], kind)

    return (turns.select("conv_id", "at", "role", "text").repartition("conv_id")
            .sortWithinPartitions(F.col("conv_id").asc_nulls_first(), "at").mapInArrow(run, typed(turns, "conv_id") + ", sha256 string"))

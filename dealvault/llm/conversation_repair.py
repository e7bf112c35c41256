"""Cheapest edits that give a damaged conversation its order of roles back.

A repaired conversation is empty or an optional system turn and then pairs of
user and assistant turns. Turns can be kept, given another role, deleted, or
inserted. A Viterbi search keeps the best edits for each state of that pattern
(a survivor) in a tree of back pointers; as soon as all survivors share an
ancestor, the edits up to it are final and leave memory.

Turns are sorted over all tasks, so a conversation of any length is spread over
several. A task does not know in which state its first conversation arrives
or its last one leaves: it keeps survivors for every such pair, and their
costs and order (a few numbers for each task) decide between them afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealvault.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: State after each role; the pattern may end in ``start`` and ``a``.
MOVES = {"start": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
STATES = list(MOVES)
#: Roles of the turns to insert at the end, by state.
ENDINGS = {"start": "", "a": "", "u": "a", "s": "ua"}
SPACE = " \t\n\x0b\f\r"


def _choices(initial: str, truncated: bool) -> dict[str, list[tuple]]:
    """From each state: (next state, cost, edits, roles they give), the best for each next state.

    Insertions stand before a turn that stays: after deletions, they sort first at equal cost.
    """
    out = {}
    for state in STATES:
        options = [(COST[DELETE], DELETE, "", state)]
        inserted, at = "", state
        for _ in range(3):
            before, cost = INSERT * len(inserted), COST[INSERT] * len(inserted) + truncated
            if initial in MOVES[at]:
                options.append((cost, before + KEEP, inserted + "-", MOVES[at][initial]))
            options += [(cost + COST[REROLE], before + REROLE, inserted + role, to) for role, to in MOVES[at].items() if role != "s"]
            role = "a" if at == "u" else "u"
            inserted, at = inserted + role, MOVES[at][role]
        best = {}
        for cost, edits, roles, to in sorted(options):
            best.setdefault(to, (to, cost, edits, roles))
        out[state] = list(best.values())
    return out


CHOICES = {(i, t): _choices(i, t) for i in "sua-" for t in (False, True)}


class Step:
    """A node of the tree of back pointers: the edits at one turn. Nodes without a survivor below them are cut off."""

    __slots__ = ("above", "below", "edits", "roles", "row")

    def __init__(self, above, row, edits, roles):
        self.above, self.row, self.edits, self.roles, self.below = above, row, edits, roles, 0


class Search:
    """Survivors of one conversation, for each state that it may begin in.

    ``rank`` orders the survivors by their whole edits so far, so ties are
    settled as if all edits were compared, those that have left memory included.
    """

    def __init__(self, begins: list[str]):
        self.roots = {b: Step(None, None, "", "") for b in begins}
        self.survivors = {(b, b): (0, 0, root) for b, root in self.roots.items()}
        self.paths = {b: [] for b in begins}

    def turn(self, row, initial: str, truncated: bool) -> list[tuple]:
        """Takes in a turn; returns what has become final: (row, begin, edits, roles)."""
        choices, best = CHOICES[initial if initial in set("sua") else "-", truncated], {}
        for (begin, state), (cost, rank, step) in self.survivors.items():
            for to, extra, edits, roles in choices[state]:
                key, found = (begin, to), (cost + extra, rank, edits, roles)
                if key not in best or found < best[key][0]:
                    best[key] = found, step
        order = {x: i for i, x in enumerate(sorted({found[1:3] for found, _ in best.values()}))}
        old, self.survivors = self.survivors, {}
        for key, ((cost, rank, edits, roles), above) in best.items():
            above.below += 1
            self.survivors[key] = (cost, order[rank, edits], Step(above, row, edits, roles))
        for _, _, step in old.values():
            while step.above is not None and not step.below:
                step = step.above
                step.below -= 1
        return [done for begin in self.roots for done in self._settled(begin)]

    def _settled(self, begin: str) -> list[tuple]:
        """Moves the root down to the last ancestor that all survivors share."""
        if self.roots[begin].below > 1:
            return []
        ends = [step for (b, _), (_, _, step) in self.survivors.items() if b == begin]
        path, step = [], ends[0]
        while step is not self.roots[begin]:
            path.append(step)
            step = step.above
        done = []
        while path and self.roots[begin].below == 1:
            root = path.pop()
            root.above = None
            self.roots[begin] = root
            done.append((root.row, begin, root.edits, root.roles))
        return done

    def rest(self, key: tuple[str, str]) -> list[tuple]:
        """Edits of a survivor that are not final yet: (row, begin, edits, roles)."""
        out, step = [], self.survivors[key][2]
        while step is not self.roots[key[0]]:
            out.append((step.row, key[0], step.edits, step.roles))
            step = step.above
        return out[::-1]


_FOUND = "part int, at long, turn long, role string, digest string, copies long, fault string, illegal long, slot int, begin string, end string, edits string, roles string, cost long, rank long, first string, last string"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns (``id``, ``initial`` and the first columns of a row) to edits.

    ``slot`` is null for what is final. The first (0) and last (1) conversation
    of the task may go on in others: their edits depend on the states in which
    they ``begin`` and ``end`` here (null: on none), and rows without edits give
    the cost and rank of each such pair.
    """
    part, at, out, kind = TaskContext.get().partitionId(), 0, [], None
    conversation, search, slot, first, last = None, None, 0, "", None

    def edit(found: tuple, slot: int | None, end: str | None = None) -> None:
        (number, row), begin, edits, roles = found
        out.append((conversation[0], part, number, *row, slot, begin, end, edits, roles, None, None, None, None))

    def leave(going_on: bool) -> None:
        which = 0 if slot == 0 else 1 if going_on else None
        if which is None:  # the whole conversation was here
            ends = [(cost + COST[INSERT] * len(ENDINGS[key[1]]), rank, ENDINGS[key[1]], key) for key, (cost, rank, _) in search.survivors.items()]
            _, _, ending, key = min(ends)
            for found in search.rest(key):
                edit(found, None)
            if ending:
                edit(((at + 1, (None,) * 5 + (0,)), None, INSERT * len(ending), ending), None)
            return
        for key, (cost, rank, _) in search.survivors.items():
            out.append((conversation[0], part, at + 1, *(None,) * 6, which, *key, None, None, cost, rank, first, last))
            for found in search.rest(key):
                edit(found, which, key[1])

    def written() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 18
        names = ["id", *(field.split()[0] for field in _FOUND.split(", "))]
        types = [kind, *({"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[field.split()[1]] for field in _FOUND.split(", "))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        kind = batch.schema.field(0).type
        for id_, initial, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if conversation is None or conversation[0] != id_:
                if conversation is not None:
                    leave(False)
                    slot = None
                conversation, first, last = (id_,), initial, None
                search = Search(STATES if slot == 0 else ["start"])
            at += 1
            copies, fault = row[3:]
            row = (*row, copies - 1 + (last is not None and last + initial not in ("su", "ua", "au")))
            last = initial
            if fault in ("blank", "duplicate"):
                edit(((at, row), None, DELETE, ""), None)
            else:
                for found in search.turn((at, row), initial, fault == "truncated"):
                    edit(found, slot)
        if len(out) > 10_000:
            yield written()
            out.clear()
    if conversation is not None:
        leave(True)
        yield written()


def _joined(found: DataFrame) -> tuple[list[tuple], list[tuple]]:
    """The states in which each part of a divided conversation begins and ends, and what the parts lack together.

    A task has at most two such parts and a part 16 rows, so they fit on the driver.
    Returns (``part``, ``slot``, ``begin``, ``end``) and (``id``, ``part``, ``at``, ``illegal``, ``edits``, ``roles``).
    """
    picks, ends, parts = [], [], {}
    for r in found.where("cost is not null").orderBy("part", "slot").collect():
        parts.setdefault((r.part, r.slot), []).append(r)
    groups: list[list] = []
    for rows in parts.values():
        if groups and groups[-1][-1][0].id == rows[0].id:
            groups[-1].append(rows)
        else:
            groups.append([rows])
    for group in groups:
        best, illegal = {"start": (0, 0, None)}, 0
        for number, rows in enumerate(group):
            illegal += number > 0 and group[number - 1][0].last + rows[0].first not in ("su", "ua", "au")
            new = {}
            for r in rows:
                if r.begin in best:
                    cost, rank, path = best[r.begin]
                    option = (cost + r.cost, rank, r.rank)
                    if r.end not in new or option < new[r.end][0]:
                        new[r.end] = option, (path, (r.part, r.slot, r.begin, r.end))
            order = {x: i for i, x in enumerate(sorted({o[1:] for o, _ in new.values()}))}
            best = {end: (o[0], order[o[1:]], path) for end, (o, path) in new.items()}
        _, _, ending, path = min((cost + COST[INSERT] * len(ENDINGS[end]), rank, ENDINGS[end], path) for end, (cost, rank, path) in best.items())
        if ending or illegal:
            ends.append((group[-1][0].id, group[-1][0].part, group[-1][0].at, int(illegal), INSERT * len(ending), ending))
        while path:
            path, pick = path
            picks.append(pick)
    return picks, ends


def repair(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The edits of each conversation, from ``turn``, ``role`` and ``text``.

    Turns are taken by number, nulls first, then by role and text. A turn's first
    fault counts: ``blank`` (nothing but white space), ``duplicate`` (role and
    text stood earlier) or ``truncated`` (its last character is none of ``.!?``).
    Blank and duplicate turns must be deleted; a truncated one costs 1 more if it
    stays. Only a role's first letter counts for the order of roles; a null role or
    text is empty. Of the cheapest edits, those whose letters sort first are taken.

    A row is an edit (K, R, D or I), in order of ``part``, ``at`` and ``step``:
    ``times`` says how often in a row, ``role`` and ``text`` are as repaired,
    ``fault`` is the turn's, ``illegal`` counts the pairs of neighbouring roles
    up to here that had no place in the pattern, and ``cost`` is that of the edit.
    A row without ``edit`` only adds to ``illegal``.
    """
    spark, text = turns.sparkSession, F.coalesce("text", F.lit(""))
    rows = turns.select(F.col(f"`{id_column}`").alias("id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text.cast("binary")).alias("digest"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    light = rows.groupBy("id", "turn", "role", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.left("text", F.lit(40))).alias("head"), F.min(fault).alias("fault"))
    again = light.groupBy(F.col("id").alias("id2"), F.col("role").alias("role2"), F.col("digest").alias("digest2")).agg(F.min(F.struct("turn")).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = F.col("id").eqNullSafe(F.col("id2")) & (F.col("role") == F.col("role2")) & (F.col("digest") == F.col("digest2"))
    repeated = F.col("n").isNotNull() & ~F.col("turn").eqNullSafe(F.col("earliest.turn"))
    light = light.join(again, same, "left").withColumn("fault", F.when(F.col("fault") == "blank", "blank").when(repeated, "duplicate").otherwise(F.col("fault")))
    order = ["id", "turn", "role", "head", "digest"]
    light = light.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = rows.schema["id"].dataType.simpleString()
    found = light.select("id", F.left("role", F.lit(1)).alias("initial"), "turn", "role", "digest", "copies", "fault").mapInArrow(_search, f"id {kind}, {_FOUND}")
    found = stored(found, "edits")

    picks, ends = _joined(found)
    chosen = spark.createDataFrame(picks, "part int, slot int, begin string, end string").toDF("part2", "slot2", "begin2", "end2")
    fits = (F.col("part") == F.col("part2")) & (F.col("slot") == F.col("slot2")) & (F.col("begin") == F.col("begin2")) & (F.col("end").isNull() | (F.col("end") == F.col("end2")))
    names = ["id", "part", "at", "turn", "role", "digest", "copies", "fault", "illegal", "edits", "roles"]
    edits = found.where("slot is null").select(names)
    edits = edits.union(found.where("slot is not null and cost is null").join(F.broadcast(chosen), fits, "left_semi").select(names))
    ends = spark.createDataFrame(ends, f"id {kind}, part int, at long, illegal long, edits string, roles string")
    edits = edits.unionByName(ends, allowMissingColumns=True)

    forced = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))

    def step(k: Column) -> Column:
        """Edit number k of a row; the last one is that of the turn itself."""
        letter, role = F.substring("edits", k, F.lit(1)), F.substring("roles", k, F.lit(1))
        own = F.col("role").isNotNull() & (k == F.length("edits"))
        return F.struct(
            k.alias("step"), letter.alias("edit"), F.when(own & forced, F.col("copies")).otherwise(1).alias("times"), own.alias("own"),
            F.when(role == "u", "user").when(role == "a", "assistant").otherwise(F.col("role")).alias("new_role"), F.when(own, F.col("fault")).alias("fault"), F.when(k == 1, F.col("illegal")).otherwise(0).alias("illegal"),
        )

    copies = F.struct(F.lit(99).alias("step"), F.lit(DELETE).alias("edit"), (F.col("copies") - 1).alias("times"), F.lit(True).alias("own"), F.col("role").alias("new_role"), F.lit("duplicate").alias("fault"), F.lit(0).cast("long").alias("illegal"))
    border = F.struct(F.lit(1).alias("step"), F.lit(None).cast("string").alias("edit"), F.lit(0).cast("long").alias("times"), F.lit(False).alias("own"), F.lit(None).cast("string").alias("new_role"), F.lit(None).cast("string").alias("fault"), F.col("illegal"))
    steps = F.when(F.col("edits") == "", F.array(border)).otherwise(F.transform(F.sequence(F.lit(1), F.length("edits")), step))
    steps = F.when((F.col("copies") > 1) & ~forced, F.concat(steps, F.array(copies))).otherwise(steps)
    edits = edits.select("id", "part", "at", "turn", "role", "digest", F.inline(steps))
    cost = F.element_at(F.create_map(*[F.lit(x) for item in COST.items() for x in item]), F.col("edit")) * F.col("times") + F.when((F.col("fault") == "truncated") & (F.col("edit") != DELETE), 1).otherwise(0)
    edits = edits.withColumn("cost", F.coalesce(cost, F.lit(0)).cast("long"))

    # Only turns that stay need their text back; copies of a turn combine first.
    stays = F.col("own") & F.col("edit").isin(KEEP, REROLE)
    texts = rows.groupBy(F.col("id").alias("id2"), F.col("turn").alias("turn2"), F.col("role").alias("role2"), F.col("digest").alias("digest2")).agg(F.min("text").alias("text"))
    same = F.col("id").eqNullSafe(F.col("id2")) & F.col("turn").eqNullSafe(F.col("turn2")) & (F.col("role") == F.col("role2")) & (F.col("digest") == F.col("digest2"))
    full = edits.where(stays).join(texts, same)
    rest = edits.where(~stays | F.col("edit").isNull()).withColumn("text", F.when(F.col("edit") == INSERT, F.lit("")))
    names = ["id", "part", "at", "step", "edit", "times", "turn", F.col("new_role").alias("role"), "text", "fault", "illegal", "cost"]
    return full.select(names).unionByName(rest.select(names)).withColumnRenamed("id", id_column)


def summary(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """A row for each conversation: its faults, and the cost, letters and digest of its repair.

    ``gaps`` counts the numbers missing between the first and the last turn. The
    digest is that of the repaired turns as ``role:text`` lines, so their text
    must fit in one row.
    """
    edits = repair(turns, id_column)
    place = [F.col(c) for c in ("part", "at", "step")]
    line = F.when(F.col("edit").isin(KEEP, REROLE, INSERT), F.concat("role", F.lit(":"), "text"))
    faults = [F.coalesce(F.sum(F.when(F.col("fault") == name, F.col("times"))), F.lit(0)).alias(name) for name in ("blank", "duplicate", "truncated")]
    done = edits.groupBy(F.col(id_column).alias("id")).agg(
        *faults, F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(F.when(F.col("edit").isNotNull(), F.struct(*place, F.expr("repeat(edit, cast(times as int))").alias("letters"), line.alias("line"))))).alias("steps"),
    )
    numbers = turns.select(F.col(f"`{id_column}`").alias("id2"), "turn").distinct().groupBy("id2").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    both = done.join(numbers, F.col("id").eqNullSafe(F.col("id2")))
    return both.select(
        F.col("id").alias(id_column), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join(F.col("steps.letters"), "").alias("audit"), F.sha2(F.array_join(F.col("steps.line"), "\n"), 256).alias("repaired_sha256"),
    )

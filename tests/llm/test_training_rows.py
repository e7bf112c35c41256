"""Fill-in-the-middle, conversation repair and source mixing, against plain Python over small rows.
All texts, turns and their damage are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dealvault.llm import conversation_repair, corpus_queries, fill_middle, source_mix

from .texts import SCHEMA, documents


def _rearranged(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark):
    rows = [*documents(), (900, "with a <M> marker", None), (901, "é\U0001f600ß" * 5000, None), (902, "<P", "x"), (903, "S><", "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = fill_middle.rearrange(df).withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert Counter((r.doc_id, r.kept, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in out) == Counter((i, k, *_rearranged(i, t)) for i, t, k in rows)
    assert all(r.restored == (r.text or "") for r in out)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert fill_middle.rearrange(df.limit(0)).collect() == []


def test_places_of_units_in_long_texts():
    rng = random.Random(3)
    text = " ".join(rng.choice(["é", "word", "\U0001f600x", "中文字"]) for _ in range(9000))
    import regex

    unit = regex.compile(r"\S+\s*")
    blocks, starts = fill_middle.TextBlocks(text.encode(), unit), [m.start() for m in unit.finditer(text)]
    for k in [0, 1, 2, 4095, 8999, 9000, *rng.sample(range(9000), 50)]:
        at = starts[k] if k < len(starts) else len(text)
        assert blocks.place(k) == (len(text[:at].encode()), at)


def _cheapest(rows):
    """(cost, letters, repaired turns) of the cheapest edits, by trying them all."""
    best = None

    def go(i, cost, letters, out):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = min(best or (cost, letters, out), (cost, letters, out))
        else:
            role, text, fault = rows[i]
            go(i + 1, cost + 3, letters + "D", out)
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                go(i + 1, cost + late, letters + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + 2 + late, letters + "R", [*out, (new, text)])
        if letters[-2:] != "II":
            for new in ("user", "assistant"):
                go(i, cost + 2, letters + "I", [*out, (new, "")])

    go(0, 0, "", [])
    return best


def _expected(turns):
    turns = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows, seen = [], set()
    for _, role, text in turns:
        role, text = role or "", text or ""
        body = text.strip(" \t\n\x0b\f\r")
        rows.append((role, text, "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None))
        seen.add((role, text))
    cost, letters, out = _cheapest(rows)
    known = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for r, _, _ in rows]
    return (
        max(known) - min(known) + 1 - len(known) if known else 0, *(sum(f == name for *_, f in rows) for name in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    )


def _turns(seed, n):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = rng.choice(["Yes.", "No!", "cut off", "", " \n", None, f"Is it {turn}?", f"It is {turn}"])
            rows += [(conv, rng.choice([turn, turn, turn + 2, None]), role, text)] * rng.choice([1, 1, 1, 2])
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = _turns(1, 60)
    turns = defaultdict(list)
    for conv, *turn in rows:
        turns[conv].append(turn)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    out = {r.conv_id: tuple(r)[1:] for r in conversation_repair.summary(df).collect()}
    assert out == {conv: _expected(t) for conv, t in turns.items()}
    assert conversation_repair.summary(df.limit(0)).collect() == []


def test_a_conversation_over_many_tasks_is_repaired_as_one(spark):
    rng = random.Random(4)
    roles = [rng.choice(["user", "assistant", "tool", "system"]) for _ in range(3000)]
    rows = [(7, i, role, rng.choice([f"Turn {i}.", f"turn {i}", "again."])) for i, role in enumerate(roles)] + [(1, 0, "user", "Hi."), (9, 0, "user", "Hi.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    results = []
    try:
        for parts, joined in ((1, "true"), (7, "false"), (40, "false")):
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", joined)
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append({tuple(r) for r in conversation_repair.summary(df).collect()})
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert results[0] == results[1] == results[2] and len(results[0]) == 3


def _shares(sizes, weights=(3, 1, 2)):
    """Targets by sharing the excess out again until no source is above its cap."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "a", "a", "b", "B", "é", None]), " ".join(["w"] * rng.randrange(300))) for i in range(400)]
    rows += [(1000, "long", "x y\n" * 4000), (1001, "none", None), (1002, "none", " "), (3, "a", "same id"), (3, "a", "same id"), (None, None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    placed, mixed = source_mix.mix(df)
    out = source_mix.tokens_taken(placed, mixed).collect()
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    assert Counter((r.id, r["size"]) for r in out) == Counter((i, len((t or "").split())) for i, _, t in rows)
    expected = _shares(dict(sizes))
    number = {s: i for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    taken = Counter()
    for r in out:
        assert r.taken <= 2 * r["size"]
        taken[r.number] += r.taken
        target = next(expected[s] for s, n in number.items() if n == r.number)
        assert abs(r.target - target) < 1e-6 * (target + 1)
    assert all(abs(taken[number[s]] - expected[s]) <= 2 * source_mix.BLOCK for s in sizes)
    again = source_mix.tokens_taken(*source_mix.mix(df.repartition(2))).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, out))
    assert source_mix.tokens_taken(*source_mix.mix(df.limit(0))).collect() == []


def test_text_queries_return_a_row_for_each_document(spark, small_tables):
    n = spark.read.parquet(f"{small_tables}/documents.parquet").count()
    middles = corpus_queries.fill_in_middle(spark, small_tables)
    original = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
    assert middles.join(original, ["doc_id", "restored_sha256"]).count() == n
    assert corpus_queries.mixed_sources(spark, small_tables).count() == n

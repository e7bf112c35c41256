"""Operators with one right answer, against plain Python over small rows."""

import base64
import hashlib
import io
import os
import random
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash

from dealvault.llm import byte_bpe, corpus_queries, line_windows, packing, rule_ledger, simhash_links, suffix_levels, warc_archive
from dealvault.llm.components import components

from .texts import SCHEMA, documents


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def tokens():
    return corpus_queries.vocabulary()


def test_encoding_equals_the_reference_library(spark, docs, tokens):
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    out = byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens).collect()
    assert len(out) == docs.count()
    for row in out:
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode(docs.limit(0), tokens).collect() == []


def test_encoding_of_random_text(tokens):
    rng = random.Random(5)
    letters = "aabbct  \t\n\x1c\x85​ écdl'stre12١中日é\U0001f600#$\x00"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(50))) for _ in range(3000)] + ["a" * 3000, "ab" * 2000]
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    ids, offsets = byte_bpe.Encoder(byte_bpe.Vocabulary.of(tokens)).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [encoding.encode_ordinary(t) for t in texts]


def test_encoding_with_ranks_below_those_of_their_parts():
    """Vocabularies made up so that a merge often allows one of lower rank."""
    for seed in range(100):
        rng = random.Random(seed)
        longer = list({bytes(rng.choice(b"abc") for _ in range(rng.randint(2, 5))) for _ in range(30)})
        vocabulary = [bytes([i]) for i in range(256)] + longer
        encoding = tiktoken.Encoding("test", pat_str="[a-z]+", mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
        words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 40))) for _ in range(50)]
        ids, sizes = byte_bpe.MergeReplay(byte_bpe.Vocabulary.of(vocabulary)).encode([w.encode() for w in words])
        ends = [0, *sizes.cumsum().tolist()]
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [encoding.encode_ordinary(w) for w in words]


def test_encoding_of_one_long_word(tokens):
    """As many turns as there are ranks at most, however long the word."""
    rng = random.Random(5)
    word = "".join(rng.choice("etaoinshrdlucmfwyp") for _ in range(200_000))
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    ids, _ = byte_bpe.Encoder(byte_bpe.Vocabulary.of(tokens)).encode([word])
    assert ids.tolist() == encoding.encode_ordinary(word)


def test_packing_loses_no_token(spark, docs, tokens):
    import numpy as np

    encoded = byte_bpe.encode(docs, tokens)
    expected = Counter((r.doc_id, tuple(r.token_ids)) for r in encoded.collect() if r.token_ids)
    pieces = defaultdict(list)
    packed = packing.pack(encoded, width=100).collect()
    for row in packed:
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == 100 and row.segment_ends[0] == 0 and (ids[row.segment_ends[-1] :] == 65535).all()
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.segment_ends, row.segment_ends[1:]):
            pieces[doc].append((start, ids[a:b].tolist()))
    whole = Counter()
    for doc, parts in pieces.items():
        copies = sum(start == 0 for start, _ in parts)
        parts.sort()
        whole[(doc, tuple(t for _, p in parts[::copies] for t in p))] += copies
    assert whole == expected
    assert len(packed) <= 1.1 * sum(len(k[1]) * n for k, n in expected.items()) / 100 + 5


def test_packing_keeps_large_ids_and_restarts_positions(spark):
    import numpy as np

    df = spark.createDataFrame([(1, [70_000, 5, 65_535]), (2, [9, 8])], "doc_id long, token_ids array<int>").coalesce(1)
    row = packing.pack(df, width=6, vocabulary_size=100_000).first()
    assert np.frombuffer(row.ids, "<u4").tolist() == [70_000, 5, 65_535, 9, 8, 2**32 - 1]
    assert np.frombuffer(row.positions, "<u4").tolist() == [0, 1, 2, 0, 1, 0]
    with pytest.raises(Exception, match="do not fit"):
        packing.pack(df, width=6).collect()


def _ledger(text):
    words = (text or "").encode().split()
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_ledger_measurements(spark, rows, docs):
    out = rule_ledger.ledger(docs).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in out) == Counter((i, *_ledger(t)) for i, t, _ in rows)
    for r in out:
        assert bool(r.failures & rule_ledger.mask(["few_words"])) == (r.n_words < 10)


def test_ablation_counts(spark, docs):
    table = rule_ledger.ledger(docs)
    policy = rule_ledger.POLICIES["strict-1"]
    bits = [r.failures & rule_ledger.mask(policy) for r in table.collect()]
    for row in rule_ledger.ablation(table, policy).collect():
        bit = rule_ledger.mask([row.rule])
        assert (row.n_failed, row.n_only_this) == (sum(bool(b & bit) for b in bits), sum(b == bit for b in bits))


def _simhash(text, n):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(max(len(words) - n + 1, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        root[find(a)] = find(b)
    return {n: find(n) for n in nodes}


def test_near_duplicates_by_brute_force(spark, rows, docs):
    prints = {t: _simhash(t, 4) for _, t, _ in rows}
    distinct = sorted(set(prints.values()))
    root = _groups(distinct, [(a, b) for a in distinct for b in distinct if a < b and (a ^ b).bit_count() <= 4])
    least = defaultdict(list)
    for i, t, _ in rows:
        if i is not None:
            least[root[prints[t]]].append(i)
    out = simhash_links.near_duplicates(docs).collect()
    expected = Counter((i, prints[t], min(least[root[prints[t]]], default=None)) for i, t, _ in rows)
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in out) == expected


def test_all_near_fingerprints_connect(spark):
    rng = random.Random(3)
    values = {0}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(40):
            near = centre
            for _ in range(rng.randrange(5)):
                near ^= 1 << rng.randrange(64)
            values.add(near)
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    table = spark.createDataFrame([(v, 1 + i % 3) for i, v in enumerate(signed)], "fingerprint long, copies long")
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    expected, links = _groups(signed, pairs), simhash_links.near_links(table).collect()
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 4 for r in links)
    found = _groups(signed, [(r.a, r.b) for r in links])
    assert len(set(found.values())) == len(set(expected.values())) == len({(found[v], expected[v]) for v in signed})


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1060)] + [(5000, 5000), (7000, 7001), (7001, 7000)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(roots) == 201 + 60 + 2 and len({roots[i] for i in range(201)}) == 1 and len(set(roots.values())) == 3
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_repeated_bytes_by_brute_force(spark, rows, docs):
    length = 50
    texts = [(t or "").encode() for _, t, _ in rows]
    places = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for (doc, _, _), t in zip(rows, texts):
        gone = {i + k for i in range(len(t) - length + 1) if places[t[i : i + length]] > 1 for k in range(length)}
        spans = sum(i - 1 not in gone for i in gone)
        expected[(doc, len(t), len(gone), spans, bytes(c for i, c in enumerate(t) if i not in gone))] += 1
    out = suffix_levels.remove_repeats(docs, length).collect()
    assert Counter((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in out) == expected


def test_suffix_levels_stay_few():
    import numpy as np

    levels, rng = suffix_levels.SuffixLevels(), np.random.default_rng(0)
    values = [rng.integers(0, 30_000, 500).astype(np.uint64) for _ in range(64)]
    for v in values:
        levels.add(np.zeros(len(v), np.int64), v)
    flat = np.concatenate(values)
    _, at, n = np.unique(flat, return_inverse=True, return_counts=True)
    assert (levels.repeated == (n[at] > 1)).all() and len(levels.levels) <= 8


def test_line_windows_by_brute_force(spark, rows, docs):
    stored = sorted({(i if i is not None else -1, xxhash.xxh64_intdigest((t or "").encode(), 42) - (1 << 64) * (xxhash.xxh64_intdigest((t or "").encode(), 42) >> 63), t or "") for i, t, _ in rows})
    seen, n = {}, Counter()
    for i, _, t in stored:
        lines = t.split("\n")
        for k in range(len(lines) - 2):
            window = tuple(lines[k : k + 3])
            if "".join(window).strip(" \t\n\r\x0b\f"):
                seen.setdefault(window, (i, t, k))
                n[window] += 1
    expected = Counter()
    for i, t, _ in rows:
        lines, gone = (t or "").split("\n"), set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k : k + 3])
            if n[window] > 1 and seen[window] != (i if i is not None else -1, t or "", k):
                gone.update(range(k, k + 3))
        expected[(i, "\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else t, len(gone), "old" if i is not None else None)] += 1
    out = line_windows.drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "kept", "removed_lines"]
    assert Counter((r.doc_id, r.text, r.removed_lines, r.kept) for r in out.collect()) == expected


def test_repeated_passage_goes_from_a_document_that_has_a_copy(spark):
    passage, own = "p1\np2\np3\np4", "own1\nown2\nown3"
    table = spark.createDataFrame([(1, f"{passage}\nother"), (2, f"{passage}\n{own}"), (3, f"{passage}\n{own}")], "doc_id long, text string")
    out = {r.doc_id: (r.text, r.removed_lines) for r in line_windows.drop_repeated_lines(table).collect()}
    assert out == {1: (f"{passage}\nother", 0), 2: (own, 4), 3: ("", 7)}


def test_archive_round_trip(spark):
    # Made-up pages: copies, an empty and a missing page, a URL with line breaks.
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\r\nX: y", "<p>é</p>"), (3, None, None), (9, "http://c/", ""), (4, "http://d/", "z" * 300_000), (7, "http://e/", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    holder = {}
    for i, _, html in pages:
        holder[html or ""] = max(i, holder.get(html or "", i))
    out = {r.page_id: r for r in warc_archive.archive_and_read(table).collect()}
    assert len(out) == len(pages)
    for i, _, html in pages:
        data, first = (html or "").encode(), holder[html or ""]
        row = out[i]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if i == first else ("revisit", first))
        assert row.payload is None if i != first else bytes(row.payload) == data
    assert warc_archive.archive_and_read(table.limit(0)).collect() == []


def test_damaged_archives_are_refused():
    # Deliberately damaged bytes, made for the test.
    whole = warc_archive.record(1, "http://a/", b"x" * 1000, None) + warc_archive.record(2, "http://b/", b"y", None)
    assert [h["warc-record-id"] for h, _ in warc_archive.ArchiveReader(io.BytesIO(whole))] == ["<urn:page:1>", "<urn:page:2>"]
    for broken in (whole[:-5], whole[:40] + bytes([whole[40] ^ 255]) + whole[41:]):
        with pytest.raises(ValueError):
            list(warc_archive.ArchiveReader(io.BytesIO(broken)))


def test_archives_from_elsewhere_are_read():
    # A made-up record without digests, and one that describes the archive.
    import gzip

    def member(kind, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", *more, f"Content-Length: {len(block)}", "", ""]
        return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n")

    data = member("warcinfo", b"software: x") + member("response", b"HTTP/1.1 200 OK\r\n\r\nhi", "WARC-Target-URI: http://a/")
    assert [(h["warc-type"], len(block)) for h, block in warc_archive.ArchiveReader(io.BytesIO(data))] == [("warcinfo", 11), ("response", 21)]


def test_vocabulary_path_can_be_given():
    assert corpus_queries.vocabulary(os.environ["TOKENIZER_DIR"])[:1] == corpus_queries.vocabulary()[:1]

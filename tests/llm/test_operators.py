"""Corpus operators against brute force, on small texts made up for the tests.

Every table holds nulls, empty texts, repeated rows, and further columns whose
names the operators use inside.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicflow.llm import decontamination, fingerprints, licences, near_duplicates, packing, quality
from civicflow.llm import repeated_passages, token_files, tokens, url_reputation, warc

WORDS = ["the", "river", "old", "mill", "turns", "slowly", "under", "grey", "stone", "bridges", "été", "Straße", "night", "keeps"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)) + "."


def texts():
    rng = random.Random(5)
    out = [sentence(rng, rng.randrange(3, 120)) for _ in range(60)]
    long_ = sentence(rng, 3000)
    line = "A line that stands at the head of a great many documents here.\n"
    out += [long_, long_[:9000] + "changed " + long_[9000:], line + out[3], line + out[4] + "\n" + line, out[5], out[5]]
    words = out[7].split()
    out += [" ".join(words[:-1] + ["other"]), None, None, "", " \n ", "one", "one", "two words", "x" * 300, "x" * 200]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * k + 1, t, "en" if k % 2 else None, k, "clash") for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, tag string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def all_texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_repeated_passages(docs, empty):
    seen, expected = set(), {}
    for id_, text in sorted(all_texts(docs).items()):
        raw = text.encode()
        own = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for i, piece in enumerate(own):
            if piece in seen:
                gone[i:i + 50] = True
        seen.update(own)
        expected[id_] = (int(gone.sum()), bytes(b for b, g in zip(raw, gone) if not g))
    got = by_id(repeated_passages.remove_repeated_passages(docs, carry=["lang", "tag"]))
    assert {k: (r.n_removed, bytes(r.kept)) for k, r in got.items()} == expected
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got.values())
    assert {r.carried.tag for r in got.values()} == {"clash"}
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_repeated_passages_of_rows_without_an_id_of_their_own(spark):
    """Enough rows for short tags of their texts to clash."""
    rng = random.Random(12)
    shared = sentence(rng, 12)
    rows = [(1, shared)] + [(id_, f"{k} " + shared * (k % 3) + "x" * (k % 70)) for id_ in (None, 5) for k in range(700)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), bytes(r.kept)) for r in repeated_passages.remove_repeated_passages(frame).collect())
    seen, expected = set(), []
    for id_ in (1, 5, None):
        own = [t.encode() for i, t in rows if i == id_]
        for raw in own:
            gone = np.zeros(len(raw), bool)
            for i in range(len(raw) - 49):
                if raw[i:i + 50] in seen:
                    gone[i:i + 50] = True
            expected.append((str(id_), bytes(b for b, g in zip(raw, gone) if not g)))
        seen.update(raw[i:i + 50] for raw in own for i in range(len(raw) - 49))
    assert got == sorted(expected)


def test_shared_intervals():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 99, 400).astype(np.uint8)
    raw = text.tobytes()
    order, parted = repeated_passages.shared_intervals(text, 12)
    pieces = [raw[i:i + 12] for i in order]
    assert pieces == sorted(pieces)
    assert [a != b for a, b in zip(pieces, pieces[1:])] == parted[1:].tolist()


def test_near_duplicates(docs, empty):
    sets = {}
    for id_, text in all_texts(docs).items():
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        sets[id_] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    label = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[k]] == label[k] for k in label):
            break
    got = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in got.items()} == {
        k: (len(sets[k]), label[k], label[k] == k) for k in sets
    }
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_copies_of_one_text_are_found_through_it(spark):
    """Copies that resemble the original but hardly each other."""
    rng = random.Random(8)
    original = [f"w{k}" for k in range(200)]
    rows = [(0, " ".join(original))]
    for k in range(1, 120):
        words = list(original)
        for place in rng.sample(range(200), 5):
            words[place] = f"edit{k}-{place}"
        rows.append((k, " ".join(words)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(196)} for i, t in rows}
    linked = {i for i in sets if 100 * len(sets[i] & sets[0]) >= 75 * len(sets[i] | sets[0])}
    assert linked <= {r.doc_id for r in found if r.component_id == 0}


def test_near_copies_in_a_crowd_around_one_passage(spark):
    """9,000 documents hold one passage, which makes strangers 0.70 similar. A
    third of them have a near copy at 0.755."""
    passage = [f"c{k}" for k in range(240)]
    rows = []
    for k in range(3000):
        own = [f"a{k}-{i}" for i in range(50)]
        for i, tail in enumerate((own, [f"b{k}-{i}" for i in range(50)], own[:10] + [f"d{k}-{i}" for i in range(40)])):
            rows.append((3 * k + i, " ".join(passage + tail)))
    words = [rows[k][1].split() for k in range(3)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in words]
    similar = [len(sets[0] & s) / len(sets[0] | s) for s in sets]
    assert similar[1] < 0.71 and 0.75 < similar[2] < 0.76
    group = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    ).collect()}
    assert sum(group[3 * k + 2] == 3 * k for k in range(3000)) >= 2990
    assert all(group[3 * k + 1] == 3 * k + 1 for k in range(3000))


def around_one_passage():
    """1,500 documents hold one passage, some without its last words. It links
    the thirty that have little else, and no others."""
    passage = [f"c{k}" for k in range(240)]
    rows = []
    for k in range(1500):
        own = 36 if k % 50 == 7 else 45
        rows.append((k, " ".join(passage[:240 - k % 3] + [f"a{k}-{i}" for i in range(own)])))
    return rows


def test_documents_that_share_only_a_common_passage(spark):
    rows = around_one_passage()
    sets = {k: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for k, w in ((k, t.split()) for k, t in rows[:200])}
    for a, b in itertools.combinations(sets, 2):
        assert (100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])) == (a % 50 == b % 50 == 7)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: 7 if k % 50 == 7 else k for k, _ in rows}


@pytest.mark.parametrize("together", [4000, 50])
def test_only_similar_sets_of_common_shingles_meet(spark, monkeypatch, together):
    """400 edited copies share most shingles with each other, few are similar."""
    monkeypatch.setattr(near_duplicates, "_TOGETHER", together)
    rng = random.Random(5)
    base = [rng.getrandbits(62) for _ in range(150)]
    kinds = {k: (set(rng.sample(base, rng.randrange(125, 150))), rng.randrange(12)) for k in range(400)}
    rows = [(k, len(s), own, k % 300, k % 300, sorted(s)) for k, (s, own) in kinds.items()]
    frame = spark.createDataFrame(rows, "kind long, size long, own long, low long, high long, common array<long>")
    marked = frame.mapInArrow(near_duplicates._marks, "kind long, size long, own long, low long, high long, mark binary")
    held = [(k, x, 400) for k, (s, _) in kinds.items() for x in sorted(s)[:10]]
    first = spark.createDataFrame(held, "kind long, shingle long, kinds long")
    met = {(r.a, r.b) for r in near_duplicates._meeting_kinds(first.join(marked, "kind")).collect()}
    similar = {
        (a, b) for (a, (x, i)), (b, (y, j)) in itertools.combinations(kinds.items(), 2)
        if a % 300 != b % 300 and 3 * (i + j + len(x ^ y)) <= len(x & y)
    }
    assert len(similar) > 1000 and similar <= met and len(met) < 1.3 * len(similar)


def test_tokens_equal_those_of_whole_texts():
    import pyarrow as pa
    from civicflow.llm import textbytes

    whole = Tokenizer.from_file(tokens.vocabulary_path())
    odd = ["It's 12½ o'clock", "Σας ΑΣ", "a<|endoftext|>b c", "<|endoftext|> <|ENDOFTEXT|> A<|EndOfText|>", "<|ENDOFTEXT|>", "x\u00a0y\x85z", "中文 text", "e\u0301 é", None, ""] + texts()
    ids, at = tokens.WordEncoder(tokens.vocabulary_path()).encode(*textbytes.text_bytes(pa.array(odd, pa.string())))
    for text, s, e in zip(odd, at, at[1:]):
        assert ids[s:e].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packing(docs, empty):
    whole = Tokenizer.from_file(tokens.vocabulary_path())
    rows = packing.pack_documents(docs, width=256, checksums=True).collect()
    filled = {}
    for id_, text in all_texts(docs).items():
        ids = np.array(whole.encode(text, add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == id_), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids == ids[at:at + r.length].tolist()
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
            filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    sizes = []
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        sizes.append(sum(n for _, n in parts))
    assert max(sizes) <= 256
    assert packing.pack_documents(empty).count() == 0


def test_best_cuts_cost_no_more_than_any_others():
    rng = random.Random(1)
    for _ in range(30):
        places = [0]
        while len(places) < 9:
            places.append(places[-1] + rng.randrange(1, 8))
        penalties = [rng.randrange(4) for _ in places]

        def cost(cuts):
            ends = [0, *cuts]
            if any(b - a > 10 for a, b in zip(ends, ends[1:])):
                return float("inf")
            return sum(10 - (b - a) for a, b in zip(ends, ends[1:])) + sum(penalties[places.index(c)] for c in cuts)

        inner = places[1:-1]
        every = [[p for k, p in enumerate(inner) if m >> k & 1] + places[-1:] for m in range(1 << len(inner))]
        assert cost(packing.best_cuts(places, penalties, 10)) == min(map(cost, every))


def test_token_files(spark, docs, empty, tmp_path):
    whole = Tokenizer.from_file(tokens.vocabulary_path())
    folder = f"file://{tmp_path}/tokens"
    placed = token_files.write_token_files(docs.repartition(3), folder, block=500)  # documents cross blocks
    counts = placed.join(token_files.count_document_tokens(spark, folder), ["stream", "position"], "full").collect()
    assert all(r.complete for r in counts)
    assert {r.id: r.n_tokens for r in counts} == {
        k: len(whole.encode(t, add_special_tokens=False).ids) for k, t in all_texts(docs).items()
    }
    # A stream whose last document has no end id.
    os.makedirs(tmp_path / "open")
    for k, ids in enumerate(([7, 7, 9], [7, 7], [7, 9, 7], [7])):
        (tmp_path / "open" / f"{0:08d}-{k:08d}.tokens").write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_files.count_document_tokens(spark, f"file://{tmp_path}/open", end_id=9).collect()
    assert sorted((r.position, r.n_tokens, r.complete) for r in rows) == [(0, 2, True), (1, 3, True), (2, 2, False)]


def test_fingerprints(docs, empty):
    texts_ = sorted(all_texts(docs).items(), reverse=True)
    got = by_id(fingerprints.compare_with_next(docs))
    for k, (id_, text) in enumerate(texts_):
        following, size = texts_[(k + 1) % len(texts_)][1], len(text) // 3
        edited = text[:len(text) - size] + following[:size]
        row = got[id_]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(fingerprints.fingerprint_likeness(row.fingerprint, row.edited_fingerprint))
        if len(text) > 500:
            assert row.near_edited > 0.4
    prints = {}
    for id_, text in texts_:
        prints.setdefault(text, set()).add(got[id_].fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    assert fingerprints.compare_with_next(empty).count() == 0


def test_an_excerpt_is_contained_in_its_source(spark):
    rng = random.Random(8)
    # A few chunks at the ends of an excerpt differ, whatever its length.
    source = sentence(rng, 40000)
    excerpt = source[90000:105000]
    frame = spark.createDataFrame([(2, excerpt), (1, source), (0, None)], "doc_id long, text string")
    got = by_id(fingerprints.compare_with_next(frame))
    assert got[2].within_next > 0.95 and got[2].holds_next < 0.15 and got[2].near_next < 0.15
    assert got[2].within_next == fingerprints.fingerprint_containment(got[2].fingerprint, got[1].fingerprint)
    assert got[2].holds_next == fingerprints.fingerprint_containment(got[1].fingerprint, got[2].fingerprint)
    assert (got[1].within_next, got[1].holds_next, got[1].near_next) == (0, 1, 0)


def test_chunks_end_where_a_byte_by_byte_loop_ends_them():
    data = "".join(t or "" for t in texts()).encode() + b"x" * 500
    bounds = [0, 0, 10, 5000, len(data)]
    expected = []
    for text, (start, stop) in enumerate(zip(bounds, bounds[1:])):
        while start < stop:
            end = start
            while end < stop:
                end += 1
                size = end - start
                last = data[end - fingerprints.LEAST:end]
                h = sum(int(fingerprints._GEAR[b]) << (len(last) - 1 - k) for k, b in enumerate(last)) % 2**32
                bits = fingerprints.RARE_BITS if size < fingerprints.USUAL else fingerprints.FREQUENT_BITS
                if size == fingerprints.MOST or size >= fingerprints.LEAST and h >> (32 - bits) == 0:
                    break
            expected.append((text, end))
            start = end
    got = fingerprints.chunk_ends(np.frombuffer(data, np.uint8), np.array(bounds))
    assert list(zip(*(x.tolist() for x in got))) == expected


def test_archives(spark, tmp_path):
    page = "<p>" + "copy " * 40
    rows = [(5, "http://a/", page), (2, "http://b/\r\nX: y", page), (9, None, page), (1, "http://c/", "short"), (3, "u", "short"), (4, "u", None), (6, "u", "é\r\n\r\nWARC/1.1\r\n" * 30)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, source string")
    folder = f"file://{tmp_path}/archives"
    warc.write_archives(pages, folder)
    got = {int(r.record_id.split(":")[-1]): r for r in warc.assemble_transactions(warc.read_records(spark, folder)).collect()}
    assert {k: r.record_type for k, r in got.items()} == {5: "revisit", 2: "response", 9: "revisit", 1: "response", 3: "response", 4: "response", 6: "response"}
    for id_, _, html in rows:
        raw = (html or "").encode()
        assert (got[id_].payload_bytes, got[id_].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert got[id_].request.block and len(got[id_].metadata) == 1
    assert got[5].refers_to == got[9].refers_to == "urn:capture:2"


def test_archives_of_no_pages(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_records(spark, folder).count() == 0


def test_url_filter(spark):
    urls = [
        "HTTP://News.Example.ORG/es/a?b", "x://example.org/en/12", "x://example.org", "x://a.com/fr/#z", "x://a.com/de/", None, "no scheme",
        "x://bad.net/1", "x://bad.net/2", "x://fresh.io/", "x:///path",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("x://bad.net/", True)] * 60 + [("x://good.net/", False)] * 60 + [("x://new.io/", True), (None, True), ("x://good.net/", None)], "url string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_pages(pages, outcomes).collect()}
    assert got == {
        0: ("news.example.org", "/es/a", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("example.org", "", None, "allow"), 3: ("a.com", "/fr/", "com/fr/", "allow"), 4: ("a.com", "/de/", "com/de/", "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("bad.net", "/1", None, "block"), 8: ("bad.net", "/2", None, "block"),
        9: ("fresh.io", "/", None, "allow"), 10: ("", "/path", None, "allow"),
    }
    assert url_reputation.judge_pages(pages, outcomes.limit(0)).filter("verdict = 'allow'").count() == 8


def test_reputation_of_hosts(spark):
    """Shares worked out host by host, with weights from a plain loop."""
    rng = random.Random(3)
    hosts = {f"{s}.site{d}.{t}": (t, d) for t in ("com", "co.uk", "org.br") for d in range(8) for s in ("a", "b", "c.d")}
    lean = {key: rng.random() ** 2 for key in set(hosts.values())}
    pages = [(h, rng.random() < (lean[key] + rng.random()) / 2) for h, key in hosts.items() for _ in range(rng.randrange(1, 30))]
    frame = spark.createDataFrame([(h, b, 7, "clash") for h, b in pages] + [(None, True, 0, ""), ("", True, 0, ""), ("a.com", None, 0, "")],
                                  "host string, bad boolean, pages long, domain string")

    def totals(key):
        found = {}
        for h, b in pages:
            n, k = found.get(key(h), (0, 0))
            found[key(h)] = n + 1, k + b
        return found

    keys = [lambda h: (), lambda h: hosts[h][:1], lambda h: hosts[h], lambda h: (*hosts[h], h)]
    overall = totals(keys[0])[()]
    share = {(): (overall[1] + 0.5) / (overall[0] + 1)}
    for wider, own in zip(keys, keys[1:]):
        parents, groups = totals(wider), totals(own)
        up = lambda key: key[:-1]
        between = sum(n * (k / n - parents[up(g)][1] / parents[up(g)][0]) ** 2 for g, (n, k) in groups.items()) / (len(groups) - len(parents))
        within = sum((b - groups[own(h)][1] / groups[own(h)][0]) ** 2 for h, b in pages) / (len(pages) - len(groups))
        usual = (len(pages) - sum(n * n / parents[up(g)][0] for g, (n, _) in groups.items())) / (len(groups) - len(parents))
        r = (between - within) / (between + (usual - 1) * within)
        weight = min(max(1 / r - 1, url_reputation.LEAST_PRIOR), url_reputation.MOST_PRIOR) if r > 0 else url_reputation.MOST_PRIOR
        share = {g: (k + weight * share[up(g)]) / (n + weight) for g, (n, k) in groups.items()}
    got = {r.host: r for r in url_reputation.host_reputation(frame).collect()}
    assert {h: r.share for h, r in got.items()} == pytest.approx({g[-1]: s for g, s in share.items()})
    assert all(r.lower < r.share for r in got.values())


def test_registered_domains(spark):
    hosts = {
        "www.example.co.uk": ("uk.co.example", "uk.co"), "example.com": ("com.example", "com"), "a.b.t.co": ("co.t", "co"),
        "co.uk": ("uk.co", "uk.co"), "localhost": ("localhost", "localhost"), "x.gob.mx": ("mx.gob.x", "mx.gob"),
    }
    frame = spark.createDataFrame([(h,) for h in hosts], "host string")
    domain, suffix = url_reputation.registered_domain(frame.host)
    assert {r[0]: (r[1], r[2]) for r in frame.select("host", domain, suffix).collect()} == hosts


def distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, c in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (p != c)))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))).encode() for n in (80, 120))
        assert decontamination.myers_distance(a, b)[0] == distance(a, b)


def test_benchmark_items(spark, docs, empty):
    rng = random.Random(11)
    items = [(k, sentence(rng, 25)) for k in range(4)]
    edited = items[1][1].replace("river", "rivers").upper()
    held = [(1, "Before. " + items[0][1] + " After."), (2, "x " + edited.replace(" ", "\n")), (3, sentence(rng, 200)), (4, None), (5, items[2][1][:60])]
    benchmark = spark.createDataFrame(items + [(8, None), (9, "short")], "item_id long, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(held, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_benchmark_items(empty, benchmark).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = [(1, "What is the capital of Peru?"), (2, "Is it so?"), (3, "the capital of Peru"), (4, "What is the capital of Peru?")]
    held = [(1, "Quiz: what is the\ncapital of PERU"), (2, "what is the capital of Peruvia"), (3, "Somewhat is the capital of Peru."), (4, ""), (5, None)]
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(1, 1, 0), (1, 3, 0), (1, 4, 0), (3, 3, 0)]


def test_licences_within_lines_and_comments(spark):
    rows = [
        (1, "Copyright 2024 Jane Doe. Released under the MIT License."), (2, "Licensed under the MIT license"),
        (3, "x = 1\n# This program is free software: you can redistribute it\n# and/or modify it under the terms of the GNU General Public\n"
            "# License as published by the Free Software Foundation, either\n# version 3 of the License, or (at your option) any later version.\ny = 2"),
        (4, "All of this work is licensed under the GNU General Public License, version 2. See there."), (5, "The MIT in the license plate was released."),
    ]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "MIT"), (2, "MIT"), (3, "GPL-3.0"), (4, "GPL-2.0")]
    first = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][first.start:first.end] == "Released under the MIT License"


def test_licences(spark, docs, empty):
    rows = [(1, "Some prose here.\nReleased  under the MIT license\nMore."), (2, "licensed under cc by-sa 4.0"), (3, "The licence of the river is old."), (4, None), (5, "License")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (2, "CC-BY-SA-4.0")}
    assert licences.find_licences(docs).count() == licences.find_licences(empty).count() == 0


def test_quality_separates_held_out_text(spark, docs, empty):
    rng = random.Random(4)
    good = [(k, sentence(rng, 80), "en", k, "a") for k in range(200)]
    junk = [(1000 + k, " ".join("".join(rng.choice("XQZ#%&!") for _ in range(6)) for _ in range(60)), "en", k, "a") for k in range(40)]
    every = spark.createDataFrame(good + junk + [(5000, None, None, 0, None), (5001, "", "fr", 0, None)], docs.schema)
    trusted = every.filter("doc_id < 100").select("doc_id")
    got = {r.doc_id: r.accepted for r in quality.classify_quality(every, trusted).collect()}
    assert sum(got[k] for k in range(100, 200)) >= 97
    assert not any(got[1000 + k] for k in range(40))
    assert got[5000] and got[5001]
    assert quality.classify_quality(every, trusted.limit(0)).count() == len(got)
    assert quality.classify_quality(empty, trusted).count() == 0


def test_quality_rejects_held_out_toxic_text(spark, docs):
    # Fluent texts made up for the test; every third has one or two insults.
    rng = random.Random(8)
    rows, toxic = [], []
    for k in range(900):
        words = sentence(rng, 120).split()
        if k % 3 == 0:
            for at in rng.sample(range(1, 119), rng.randrange(1, 3)):
                words[at] = rng.choice(["Nitwit,", "nitwit", "\N{LEFT DOUBLE QUOTATION MARK}Blödian!", "БОЛВАН", "болван"])
        rows.append((k, " ".join(words), "en", k, "a"))
        toxic.append((k, k % 3 == 0))
    every = spark.createDataFrame(rows, docs.schema)
    labels = spark.createDataFrame(toxic, "doc_id long, toxic boolean").filter("doc_id < 600")
    got = quality.classify_quality(every, labels.filter("not toxic").select("doc_id"), toxic_labels=labels)
    accepted = {r.doc_id: r.accepted for r in got.collect()}
    assert not any(accepted[k] for k in range(600, 900, 3))
    assert sum(accepted[k] for k in range(600, 900) if k % 3) >= 194


def test_quality_needs_one_python_process_for_each_task(spark, docs, monkeypatch):
    plans, write = [], quality.materialize

    def noted(df, name):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return write(df, name)

    monkeypatch.setattr(quality, "materialize", noted)
    labels = docs.selectExpr("doc_id", "doc_id % 3 = 0 as toxic")
    quality.classify_quality(docs, labels.filter("not toxic").select("doc_id"), toxic_labels=labels)
    assert sum("MapInArrow" in plan for plan in plans) >= 4
    # Between two Python steps, rows have to be exchanged or read from a table.
    chained = re.compile(r"MapInArrow.*\n(?:[ :]*\+- (?:Project|Filter)\b.*\n)*[ :]*\+- MapInArrow")
    assert not [plan for plan in plans if chained.search(plan)]


def test_probabilities_of_a_context_sum_to_one(spark):
    rng = np.random.default_rng(1)
    grams, counts = np.unique(rng.integers(0, 5, (2000, 4)) @ [1 << 48, 1 << 32, 1 << 16, 1], return_counts=True)
    orders = quality.kneser_ney(spark.createDataFrame(list(zip(grams.tolist(), counts.tolist())), "gram long, n long"))
    contexts = [1 << 32 | 2 << 16 | 3, 9 << 32 | 2 << 16 | 3, 9 << 32 | 9 << 16 | 9, 40000 << 32]
    every = spark.range(1 << 16).crossJoin(spark.createDataFrame([(c - (1 << 48) if c >> 47 else c,) for c in contexts], "context long"))
    every = every.selectExpr("shiftleft(context, 16) | id gram")
    sums = quality.probabilities(every, orders).groupBy(F.shiftrightunsigned("gram", 16)).agg(F.sum("p").alias("total")).collect()
    assert len(sums) == 4 and np.allclose([r.total for r in sums], 1, atol=1e-3)


def kneser_ney_surprise(trusted, text):
    """Mean surprise of a text by dictionaries of counts, a character at a time."""
    def grams(t):
        units = np.frombuffer((" " * 3 + t).encode("utf-16-le"), "<u2").tolist()
        return [tuple(units[k:k + 4]) for k in range(len(units) - 3)]

    counts = collections.Counter(g for t in trusted for g in grams(t))
    orders = []
    for _ in range(4):
        n = [sum(c == k for c in counts.values()) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if all(n[1:]) else None
        d = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)] if y else [0.5, 0.75, 0.9]
        d = [min(max(x, 0.1), k) for k, x in enumerate(d, 1)]
        total, left = collections.Counter(), collections.Counter()
        for g, c in counts.items():
            total[g[:-1]] += c
            left[g[:-1]] += d[min(c, 3) - 1]
        orders.insert(0, (counts, d, total, left))
        counts = collections.Counter(g[1:] for g in counts)
    costs = []
    for g in grams(text):
        p = 1 / 65536
        for k, (counts, d, total, left) in enumerate(orders, 1):
            h = g[4 - k:]
            if h[:-1] in total:
                c = counts.get(h, 0)
                p = ((c - d[min(c, 3) - 1]) if c else 0) / total[h[:-1]] + left[h[:-1]] / total[h[:-1]] * p
        costs.append(-np.log(p))
    return len(costs), float(np.mean(costs))


def test_surprise_of_every_text_against_counts_in_dictionaries(spark, docs, monkeypatch):
    # Texts made up for the test; the last ones differ only beyond ASCII.
    monkeypatch.setattr(quality, "BLOCK_SEQUENCES", 2000)
    more = [(1000, "река течёт под мостом " * 9), (1001, "река течёт под мостом"), (1005, "ъэжю щшчц хфут ёыэю яюэь"), (1003, "\U0001F600 漢字 a" * 700)]
    every = docs.unionByName(spark.createDataFrame([(k, t, "ru", 0, None) for k, t in more], docs.schema)).repartition(3)
    trusted = every.filter("doc_id % 2 = 0").select("doc_id")
    texts = {r.doc_id: r.text for r in every.collect()}
    learned = [t for k, t in texts.items() if t and k % 2 == 0]
    got = by_id(quality.score_texts(every, trusted))
    assert got.keys() == texts.keys()
    for k, text in texts.items():
        if text:
            assert (got[k].n_scored, got[k].surprise) == pytest.approx(kneser_ney_surprise(learned, text), abs=1e-5)
        else:
            assert (got[k].n_scored, got[k].surprise) == (0, None)
    assert got[1005].surprise > 2 * got[1001].surprise


def test_pipeline(spark, docs, tmp_path):
    import corpus_pipeline

    tables = str(tmp_path)
    docs = docs.select("doc_id", "text", "lang")
    docs.write.parquet(f"{tables}/documents.parquet")
    docs.selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(f"{tables}/labels.parquet")
    item = docs.filter("doc_id = 10").selectExpr("1L item_id", "text")
    item.write.parquet(f"{tables}/benchmark.parquet")
    current = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = corpus_pipeline.materialize(stage(spark, current, tables))
        assert current.columns == docs.columns
    left = {r.doc_id for r in current.collect()}
    assert 10 not in left and len(left) > 50
    assert {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()} == left


def test_pipeline_keeps_one_of_those_that_share_a_common_passage(spark):
    import corpus_pipeline

    docs = spark.createDataFrame(around_one_passage(), "doc_id long, text string").repartition(8)
    left = {r.doc_id for r in corpus_pipeline.keep_distinct(spark, docs, "").collect()}
    assert left == {k for k in range(1500) if k % 50 != 7 or k == 7}


def test_pipeline_takes_any_columns_and_rows(spark, tmp_path):
    import corpus_pipeline

    tables, rng = str(tmp_path), random.Random(6)
    rows = [(k, sentence(rng, 90), "en", 1.5, True, "x") for k in range(40)]
    rows += [rows[3], rows[3], (None, None, None, None, None, None), (None, rows[5][1] + " More.", "en", 0.0, False, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, surprise double, accepted boolean, perplexity string")
    docs.selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    for name, table in (("some", docs), ("none", docs.limit(0))):
        current = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            current = corpus_pipeline.materialize(stage(spark, current, tables))
            assert current.columns == docs.columns
        ids = [r.doc_id for r in current.collect()]
        assert (sorted(i for i in ids if i is not None) == list(range(40))) if name == "some" else not ids
        corpus_pipeline.STAGES[-1][1](spark, current, tables).collect()


def test_similar_documents_share_one_of_their_rarest_shingles(spark):
    """Every pair above the threshold, and few others, against all pairs."""
    rng = random.Random(21)
    passage = [f"p{k}" for k in range(30)]
    sets, rows = {}, []
    for k in range(300):
        own = [f"w{rng.randrange(60)}" for _ in range(60)]
        for i in range(2):
            words = passage + own
            for place in rng.sample(range(30, 90), 2 * i):
                words[place] = f"edit{k}"
            rows.append((2 * k + i, " ".join(words)))
            sets[2 * k + i] = {tuple(words[j:j + 5]) for j in range(len(words) - 4)}
    rare = near_duplicates._rarest_shingles(spark.createDataFrame(rows, "id long, text string").repartition(3)).collect()
    held = {}
    for r in rare:
        held.setdefault(r.shingle, set()).add(r.id)
    met = {(a, b) for ids in held.values() for a in ids for b in ids if a < b}
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert len(similar) > 200 and similar <= met and len(met) < 400

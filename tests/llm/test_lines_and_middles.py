"""Common lines, fill-in-middle texts and the source audit against brute force. All texts are made up."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from zonecache.llm import common_lines, fill_middle, source_audit

BLANK = " \t\n\v\f\r"
ODD = [None, "", " ", "\n", "\n\t", "é", "x" * 70_000, "   ", "a\r\nb\r\n"]


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANK))


def without_common_lines(texts, least):
    lines = [(text or "").split("\n") for text in texts]
    seen = Counter(key for text in lines for key in {key_of(line) for line in text})
    return [[x for x in text if not key_of(x) or seen[key_of(x)] < least] for text in lines], lines


def test_every_line_has_a_slot_of_its_own():
    hashes = common_lines.hash_keys([str(i).encode() for i in range(5000)])
    shard = common_lines.LineShard(hashes[:4000], np.arange(1, 4001))
    assert len(shard.counts) == 4000 == shard.before[-1]
    assert shard.documents(hashes).tolist() == [*range(1, 4001), *[0] * 1000]
    assert common_lines.LineShard(hashes[:0], np.arange(0)).documents(hashes[:3]).tolist() == [0, 0, 0]


@pytest.mark.parametrize("pages", [1, 7])
def test_common_lines_equal_brute_force(spark, monkeypatch, pages):
    if pages > 1:  # several shards, each a page of its own, and two passes
        monkeypatch.setattr(common_lines, "SHARD_LINES", 4)
        monkeypatch.setattr(common_lines, "PAGE_SHARDS", 1)
        monkeypatch.setattr(common_lines, "PAGES_PER_PASS", 3)
    texts = ["\n".join(["  Menu ", f"own {i}", *(f"Line {j}" for j in range(30) if i % (j + 1) == 0), "", "MENU\t"]) for i in range(40)]
    texts += ["menu", "menu\nmenu", "menu\n", "line 0\n\nkept\nline 0", *ODD, *ODD]
    rows = [(i if i % 5 else None, text, "old") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_dropped string")
    expected, lines = without_common_lines(texts, 4)
    got = common_lines.drop_common_lines(df, min_documents=4).collect()
    assert sorted((r["text"] or "", r["kept_text"], r["n_lines"], r["n_dropped"]) for r in got) == sorted(
        (text or "", "\n".join(kept), len(all_), len(all_) - len(kept)) for text, kept, all_ in zip(texts, expected, lines)
    )
    assert common_lines.drop_common_lines(df.limit(0)).count() == 0


def test_skip_list_finds_every_rank():
    for n in (0, 1, 15, 16, 17, 300, 5000):
        widths = np.random.default_rng(n).integers(1, 9, n)
        units = fill_middle.SkipList(widths)
        ends = [0, *np.cumsum(widths)]
        assert [units.offset(rank) for rank in range(0, n + 1, max(1, n // 50))] == ends[:: max(1, n // 50)]
        assert len(units.lanes[-1][0]) <= 16


def test_middles_equal_a_direct_cut_and_restore_the_text(spark):
    texts = [f"  word{i} and\tsome more é words {i}\n" * (i % 4 + 1) for i in range(300)] + ["has <S> mark", *ODD]
    ids = [None if i == 7 else i // 2 if i < 20 else i for i in range(len(texts))]
    df = spark.createDataFrame([*zip(ids, texts, ids)], "doc_id long, text string, FIM_FORM long")
    made = fill_middle.fill_in_middle(df).select("*", fill_middle.restored_text().alias("again")).collect()
    expected = []
    for doc_id, text in zip(ids, texts):
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        parts = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or "<S>" in text or h[2] % 100 >= 50:
            expected.append((text, "plain", len(units), text, None, None))
        elif h[3] % 100 < 80:
            expected.append((f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}", "spm", len(units), text, len(parts[0]), len(parts[1])))
        else:
            expected.append((f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}", "psm", len(units), text, len(parts[0]), len(parts[1])))
    got = [(r["fim_text"], r["fim_form"], r["n_units"], r["again"], r["prefix_chars"], r["middle_chars"]) for r in made]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {form for _, form, *_ in got} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(df.limit(0)).count() == 0


def audit(rows, least, top):
    """The audit by its definition, with a share for every term in every source."""
    rows = [tuple(x or "" for x in row) for row in rows]
    out = set()
    for lang in {row[0] for row in rows}:
        words = [(source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", key_of(text))) for at, source, text in rows if at == lang]
        seen = Counter(term for _, terms in words for term in set(terms))
        kept = {term for term, n in seen.items() if n >= least}
        counts = {source: Counter() for source, _ in words}
        for source, terms in words:
            counts[source].update(term for term in terms if term in kept)
        def shares(count):
            total = sum(count.values()) + 2 * len(kept)
            return {term: 1 + 1_000_000_000 * (count[term] + 2) // total for term in kept}
        own, all_ = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for source, p in own.items():
            pair = [(sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), item) for item, q in own.items() if item != source]
            term = [((p[t] - all_[t]) ** 2 // (p[t] + all_[t]), t) for t in kept if counts[source][t] and p[t] > all_[t]]
            for part, found in ("pair", pair), ("term", term):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found, 1) if part == "pair" or rank <= top}
    return out


def test_source_audit_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "abcdéß" for b in ("un", "ER", "Ä", "日本")]
    rows = [(("en", "de")[i % 2], f"s{i * i % 7}", " 1,".join(draw.choice(words[: 6 + i % 18], 12))) for i in range(300)]
    rows += [("en", "s1", "copied text of many")] * 9 + [("en", "s2", "copied text of many")] * 2
    rows += [("en", "empty", None), ("xx", "a", "rare"), ("xx", "b", ""), (None, None, "rare words"), ("en", None, " ")]
    df = spark.createDataFrame([(*row, "more") for row in rows], "lang string, source string, text string, term string")
    got = source_audit.audit_sources(df, min_documents=10, top_terms=4).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == audit(rows, 10, 4)
    assert source_audit.audit_sources(df.limit(0)).count() == 0

"""Operators on texts, against brute force and round trips. All texts are made up for the tests."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecache.llm import (
    bytepair, languages, minhash_forest, repeated_passages, shards, tiling, token_files, token_totals, toxicity,
)

DRAW = random.Random(8)
WORDS = ["".join(DRAW.choices("abcdefghij", k=DRAW.randint(2, 7))) for _ in range(300)]
ODD = [None, "", " ", "\n\t", "é", "a", "x" * 700, "no spaces" * 90]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts, ids=None):
    """Texts with extra columns, one of them named like an operator's output."""
    rows = [(i if ids is None else ids[i], text, "en", "old") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, token_ids string")


def test_codec_joins_give_the_tokens_of_the_whole():
    ranks = bytepair.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bytepair.RANK_FILE))
    whole, small = bytepair.TreeCodec(ranks, 1 << 30), bytepair.TreeCodec(ranks, 3)
    texts = [prose(40, 1), "it's  we'll\n\n  12345 !!? 日本語のテキスト " * 3, " " * 50, "a" * 90, "é à  b\x1c c\t d"]
    for text in texts + [x or "" for x in ODD]:
        ids = small.encode(text)
        assert ids.tolist() == whole.encode(text).tolist()
        assert small.decode(ids) == text.encode()


def test_encode_and_decode_every_row(spark):
    rows = bytepair.decode_tokens(bytepair.encode_texts(table(spark, ODD + ODD))).collect()
    assert sorted(bytes(r["decoded"]) for r in rows) == sorted((x or "").encode() for x in ODD + ODD)
    assert bytepair.encode_texts(table(spark, [])).count() == 0


def test_toxicity_ignores_swapped_groups():
    clean = [set(prose(12, i).split()) for i in range(300)]
    toxic = [set(prose(12, 900 + i).split()) | {"vile", "muslim"} for i in range(100)]
    free = toxicity.fit(clean + toxic, [0] * 300 + [1] * 100, swap_penalty=0.0)
    fair = toxicity.fit(clean + toxic, [0] * 300 + [1] * 100)
    assert fair.score("a vile text") > 0.5 > fair.score("a muslim family")
    assert fair.score("a muslim family") < free.score("a muslim family")
    assert abs(fair.score("a muslim") - fair.score("a hindu")) < 0.1
    assert toxicity.fit([], []).score(None) < 0.5


def test_toxicity_scores_odd_rows(spark):
    model = toxicity.ToxicityModel(-1.0, {"vile": 3.0})
    rows = toxicity.score_toxicity(table(spark, [*ODD, "So VILE."]), model).orderBy("doc_id").collect()
    assert len(rows) == len(ODD) + 1 and rows[-1]["toxicity"] > 0.5 > rows[0]["toxicity"]


def test_toxicity_keeps_the_mix_of_classes_when_it_samples(spark):
    rows = spark.range(1100).selectExpr("'same words' AS text", "int(id < 100) AS toxic")
    model = toxicity.train(rows, max_per_class=100)
    assert model.score("same words") == pytest.approx(100 / 1100, rel=0.02)


def test_languages_of_held_out_text(spark):
    ends = {"aa": "ung", "bb": "eau", "cc": "ción"}
    def text(lang, seed):
        return " ".join(w + ends[lang] for w in prose(60, seed).split())
    rows = [(text(lang, i), lang) for lang in ends for i in range(60)]
    net = languages.train(spark.createDataFrame([*rows, (None, "aa"), ("text", None)], "text string, lang string"))
    names, scores = languages.identify([text(x, 999) for x in ends] + [None, "12 !", "", "½ ² Ⅷ ①"], net)
    assert names == [*ends, "und", "und", "und", "und"] and all(0 <= x <= 1 for x in scores)
    assert languages.identify(["text"], None) == (["und"], [0.0])


def test_reordered_benchmark_passages_leak(spark):
    item, other = prose(40, 1), prose(40, 2)
    halves = item.split()[20:] + ["zzz"] + item.split()[:20]
    texts = [f"{prose(9, 3)} {item.upper()} end", " ".join(halves), " ".join(item.split()[:20]), *ODD]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, "too short"), (4, None)], "item_id long, text string")
    for size in (1 << 20, 50):  # one block, and several
        rows = tiling.find_leaks(table(spark, texts), benchmark, block_bytes=size).orderBy("doc_id").collect()
        leaks = [[(x["item_id"], x["coverage"], x["n_tiles"]) for x in r["leaks"]] for r in rows]
        assert leaks == [[(1, 1.0, 1)], [(1, 1.0, 2)]] + [[]] * (1 + len(ODD))


def test_short_and_unspaced_benchmark_items_leak():
    index = tiling.TileIndex([(1, "Name the capital"), (2, "日本の首都はどこですか"), (3, "capital the name"), (4, "")])
    assert index.matches("please name the capital now", 0.8) == [(1, 1.0, 1)]
    assert index.matches("問題：日本の首都はどこですか。", 0.8) == [(2, 1.0, 1)]
    assert index.matches("name", 0.8) == index.matches(None, 0.8) == []
    assert tiling.TileIndex([(1, "Yes")], short_items=False).matches("yes and no", 0.8) == []


def longest_runs_one_by_one(item, text, shortest):
    """Tiles as the definition has them: every start compared with every other, one tile at a time."""
    item, text, tiles = list(item), list(text), []
    while True:
        best = (shortest - 1, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                size = 0
                while a + size < len(item) and b + size < len(text) and item[a + size] == text[b + size] != 0:
                    size += 1
                if size > best[0]:
                    best = (size, a, b)
        size, a, b = best
        if size < shortest:
            return tiles
        tiles.append((a, b, size))
        item[a : a + size] = text[b : b + size] = [0] * size


def test_tiles_equal_brute_force():
    draw = np.random.default_rng(5)
    for _ in range(150):
        words = int(draw.integers(1, 5))
        item = draw.integers(1, words + 1, draw.integers(1, 30)).astype(np.uint64)
        text = draw.integers(0, words + 1, draw.integers(1, 40)).astype(np.uint64)
        shortest = int(draw.integers(1, 5))
        assert tiling.greedy_tiles(item, text, shortest) == longest_runs_one_by_one(item, text, shortest)


def test_a_million_equal_words_against_a_repetitive_item():
    index = tiling.TileIndex([(1, "la " * 60), (2, "la " * 4000), (3, "la " * 30 + "end " * 30)])
    tracemalloc.start()
    found = index.matches("la " * 1_000_000, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(1, 1.0, 1), (2, 1.0, 1)] and peak < 500 << 20


def test_suffix_order_and_prefixes():
    for alphabet in (1, 2, 4, 200):
        text = np.random.default_rng(alphabet).integers(0, alphabet, 400).astype(np.uint8)
        order, data = repeated_passages.suffix_order(text, 24), text.tobytes()
        assert sorted(order.tolist()) == list(range(400))
        heads = [data[i : i + 24] for i in order if i <= 376]
        assert heads == sorted(heads)


@pytest.mark.parametrize("common", [4096, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    shared, n = prose(12, 5), 24
    texts = [prose(20, i) + shared[i:] + prose(9, 50 + i) for i in range(12)] + ["ab" * 40, shared, shared, *ODD]
    data, seen = [(x or "").encode() for x in texts], {}
    for text in data:
        for i in range(len(text) - n + 1):
            seen[text[i : i + n]] = seen.get(text[i : i + n], 0) + 1
    rows = repeated_passages.remove_repeats(table(spark, texts), length=n).orderBy("doc_id").collect()
    for text, row in zip(data, rows):
        gone = [any(seen.get(text[j : j + n], 0) > 1 for j in range(max(0, i - n + 1), i + 1)) for i in range(len(text))]
        assert bytes(row["kept_bytes"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert row["n_removed"] == sum(gone)
        assert row["n_spans"] == sum(g and not p for g, p in zip(gone, [False, *gone]))


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for group in range(12):
        base = prose(60, group).split()
        for copy in range(6):
            words = list(base)
            for at in random.Random(group * 10 + copy).sample(range(60), copy // 2):
                words[at] = "edit"
            texts.append(" ".join(words))
    texts += ["one two", "ONE  two", "one two three", *ODD]
    sets = [set(minhash_forest.shingle_set(x, 4).tolist()) for x in texts]
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    rows = minhash_forest.near_duplicates(table(spark, texts), width=4).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == root
    assert [r["n_shingles"] for r in rows] == [len(x) for x in sets]
    assert minhash_forest.near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_of_different_lengths_below_80_percent(spark):
    texts = [text for i in range(20) for text in (prose(63, i), f"{prose(63, i)} {prose(22, 100 + i)}")]
    rows = minhash_forest.near_duplicates(table(spark, texts), width=4, percent=70).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == [i - i % 2 for i in range(40)]


def test_near_duplicates_among_thousands_from_one_template(spark):
    template = prose(103, 1)
    own = [30 if i % 100 else 10 for i in range(4000)]
    texts = [" ".join([template, *(f"w{i}x{j}" for j in range(n))]) for i, n in enumerate(own)]
    rows = minhash_forest.near_duplicates(table(spark, texts), width=4).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == [i if i % 100 else 0 for i in range(4000)]


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    texts, ids = [*ODD, prose(500, 1), "It's 12, naïve ΑΣ.", "x"], [5, 3, 3, None, 8, 1, 0, 2, 9, 11, 10]
    token_files.write_token_files(table(spark, texts, ids), f"{scratch}/t")
    rows = token_files.read_token_files(spark, f"{scratch}/t").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    expect = sorted((i is not None, i or 0, [*tokenizer.encode(x or "", add_special_tokens=False).ids, 2]) for i, x in zip(ids, texts))
    got = [(r["doc_id"] is not None, r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert sorted(got) == expect
    starts = sorted((r["start"], len(r["ids"]) // 4) for r in rows)
    assert [s for s, _ in starts] == [sum(n for _, n in starts[:i]) for i in range(len(starts))]
    assert [r["doc_id"] for r in token_files.read_token_files(spark, f"{scratch}/t", [9]).collect()] == [9]


def test_only_full_buckets_split(spark):
    rows = shards.assign_shards(table(spark, ["x" * 100] * 400 + ODD), limit=3000).collect()
    size = {}
    for r in rows:
        size[r["shard"]] = size.get(r["shard"], 0) + r["n_bytes"]
    assert len(rows) == 400 + len(ODD)
    assert all(r["fits"] and r["shard_bytes"] == size[r["shard"]] <= 3000 for r in rows)
    for name in size:  # together with its sibling no shard would fit
        assert sum(n for other, n in size.items() if other.startswith(name[:-1])) > 3000
    assert {r["shard"] for r in shards.assign_shards(table(spark, ["a", "b"])).collect()} == {""}


def test_token_totals_follow_changes_once(spark, scratch):
    kind = "change string, source string, lang string, tokenizer string, n_tokens long, old_tokens long"
    first = spark.createDataFrame([("insert", "a", "en", "t", 10, None), ("insert", "a", "en", "t", 5, None),
                                   ("insert", None, "de", "t", 7, None)], kind)
    second = spark.createDataFrame([("delete", "a", "en", "t", 5, None), ("revise", None, "de", "t", 9, 7)], kind)
    assert token_totals.token_totals(spark, scratch).count() == 0
    assert token_totals.commit_batch(scratch, "one", first)
    assert token_totals.commit_batch(scratch, "two", second)
    assert not token_totals.commit_batch(scratch, "two", second)
    assert {tuple(r) for r in token_totals.token_totals(spark, scratch).collect()} == {("a", "en", "t", 1, 10), (None, "de", "t", 1, 9)}
    counted = token_totals.count_tokens(table(spark, ODD)).where(F.col("text").isNull()).first()
    assert counted["n_tokens"] == 0


def test_document_totals_after_changes_equal_a_fresh_count(spark, small_dir, monkeypatch):
    done, commit = [], token_totals.commit_batch
    monkeypatch.setattr(token_totals, "commit_batch", lambda *args: done.append(commit(*args)))
    rows = token_totals.document_token_totals_job(spark, small_dir).collect()
    counted = token_totals.count_tokens(spark.read.parquet(f"{small_dir}/documents.parquet"))
    fresh = counted.groupBy(*token_totals.GROUP).agg(F.count("*"), F.sum("n_tokens")).collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in fresh}
    assert done == [True, True, True, False]


def test_columns_with_clashing_names_pass_through(spark):
    text = prose(60, 1)
    names = ["text_key", "span_starts", "span_stops", "more_leaks", "_same", "node", "row", "a"]
    docs = spark.createDataFrame([(i, f"{text} {prose(i, i)}", *names) for i in range(3)], ["doc_id", "text", *names])
    benchmark = spark.createDataFrame([(i, prose(9, i)) for i in range(5)], "item_id long, text string")
    for made in (repeated_passages.remove_repeats(docs), tiling.find_leaks(docs, benchmark, block_bytes=50)):
        assert [tuple(r) for r in made.select(*names).distinct().collect()] == [tuple(names)] and made.count() == 3
    assert [tuple(r)[2:] for r in minhash_forest.drop_near_duplicates(docs).collect()] == [tuple(names)]
    for made in (repeated_passages.remove_repeats, minhash_forest.drop_near_duplicates):
        assert made(docs.limit(0)).count() == 0


def test_word_ids_equal_those_of_whole_texts():
    tokenizer = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    # Made-up words: letters that the tokenizer takes apart, punctuation before and behind, other white space.
    texts = ["İ. İstanbul,", "क़. क़a!", "it's 'r we're.", "Ends&&& &&&starts a-b. 12. x1!", "a\tb c\r\n\n d", "", None]
    assert tokenizer.encode(texts) == tokenizer.pack([text or "" for text in texts])


def test_new_words_are_encoded_together(monkeypatch):
    tokenizer = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    pack, given = tokenizer.pack, []
    monkeypatch.setattr(tokenizer, "pack", lambda texts: given.extend(texts) or pack(texts))
    letters = "abcdefghijklmnopqrst"
    tokenizer.encode([" ".join(a + b + c for b in letters for c in letters) for a in letters])
    assert len(given) < 20


def test_repeats_are_found_without_joining_places_back(spark):
    # Made-up texts: two share a passage of 300 bytes between different ones.
    rng = np.random.default_rng(3)
    a, b, c, d, shared = (rng.integers(97, 123, 300, np.uint8).tobytes() for _ in range(5))
    texts = spark.createDataFrame([(b"1", a + shared + b), (b"2", c + shared + d)], "text_key binary, text binary")
    found = repeated_passages.find_repeats(texts)
    covered = {bytes(k): set() for k in (b"1", b"2")}
    for row in found.collect():
        covered[bytes(row["text_key"])] |= set(range(row["first"], row["last"] + 1))
    assert covered == {b"1": set(range(300, 401)), b"2": set(range(300, 401))}
    # One join for places that repeat as a whole, one for very common anchors.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2

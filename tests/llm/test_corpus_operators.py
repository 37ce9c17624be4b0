"""Operators that compare or weigh rows, against plain versions; all texts are made up for these tests."""

from __future__ import annotations

import random
import re
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from gridmart.llm import embedding_dedup, line_dedup, mixing, simhash
from gridmart.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_components(ids, pairs):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_and_random_links(spark):
    r = random.Random(5)
    pairs = [(i, i + 1) for i in range(40)] + [(r.randint(100, 400), r.randint(100, 400)) for _ in range(150)]
    links = spark.createDataFrame([*pairs, *pairs[:5], (7, 7), (None, 3)], "a long, b long")
    expected = plain_components({x for p in pairs for x in p}, pairs)
    got = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert all(expected[n] == c for n, c in got.items())
    assert set(got) | set(expected.values()) >= {n for n in expected if expected[n] != n}


@pytest.mark.parametrize("tile", [2, simhash.TILE])
def test_fingerprint_links_are_complete(spark, tile):
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2**63, 60, dtype=np.int64)
    prints = {int(b) for b in base}
    for b in base:
        for _ in range(5):
            prints.add(int(b) ^ int(sum(1 << int(x) for x in rng.choice(62, rng.integers(1, 7), replace=False))))
    prints = sorted(prints)
    pairs = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 4]
    number = {p: i for i, p in enumerate(prints)}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    found = [(number[r["a"]], number[r["b"]]) for r in simhash.fingerprint_links(table, 4, tile).collect()]
    assert plain_components(range(len(prints)), found) == plain_components(range(len(prints)), pairs)


def test_fingerprint_equals_its_definition():
    r = random.Random(12)
    for _ in range(200):
        text = "".join(r.choice(["a", "B", "É", "日", " ", "\n", "\t "]) for _ in range(r.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
        assert simhash.simhash(text, 4) == expected


@pytest.mark.parametrize("max_bits", [0, 1, 3])
def test_every_distance_has_complete_links(spark, max_bits):
    prints = sorted({p ^ (1 << a) ^ (1 << b) for p in (0, 12345 << 20, -77) for a in range(0, 63, 9) for b in range(0, 63, 7)})
    pairs = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i])
             if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    number = {p: i for i, p in enumerate(prints)}
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits).collect()
    assert plain_components(range(len(prints)), [(number[r["a"]], number[r["b"]]) for r in found]) == (
        plain_components(range(len(prints)), pairs))


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text), (3, text.upper()), (9, text + " more"), (4, None), (2, ""), (8, "short text"), (None, text)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = {r["id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert got[5]["component"] == got[3]["component"] == 3
    assert got[4]["component"] == got[2]["component"] == 2 and got[4]["fingerprint"] == "0" * 16
    assert got[None]["component"] == 3 and got[8]["component"] == 8
    nearly = docs.where("doc_id IS NULL OR doc_id = 9").unionByName(docs.where("doc_id = 8").withColumn("doc_id", F.lit(None)))
    assert sorted((r["id"] is None, r["component"] or 0) for r in simhash.near_duplicates(nearly).collect()) == [
        (False, 9), (True, 0), (True, 9)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [7, 4096])
def test_vector_links_equal_all_pairs(spark, tile):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 20))
    vectors = np.repeat(centres, 6, axis=0) + rng.normal(scale=0.25, size=(72, 20))
    rows = [(i, i % 3, v.tolist()) for i, v in enumerate(vectors)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.arange(72)[:, None] % 3 == np.arange(72) % 3)
    np.fill_diagonal(close, False)
    table = spark.createDataFrame(rows, "id long, label int, v array<double>")
    found = embedding_dedup.cosine_links(table, 0.93, tile).groupBy("id").agg(F.sum("n").alias("n")).collect()
    assert {r["id"]: r["n"] for r in found} == {i: int(n) for i, n in enumerate(close.sum(1)) if n}


def test_vectors_meet_only_within_reach(spark):
    rng = np.random.default_rng(3)
    v = np.c_[np.linspace(-1, 1, 60), rng.normal(scale=0.3, size=(60, 3))]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, 1, x.tolist()) for i, x in enumerate(v)], "id long, label int, v array<double>")
    place = embedding_dedup.place_on(np.array([1.0, 0, 0, 0]))
    tiles = {}
    for r in embedding_dedup.deal(table, place, 0.3, tile=5).collect():
        tiles.setdefault((r["low"], r["high"]), []).append((r["id"], r["block"]))
    met = [(a, b) for (low, high), rows in tiles.items() for a, x in rows for b, y in rows
           if (x, y) == (low, high) and (low < high or a < b)]
    apart = np.abs(unit[:, None, 0] - unit[None, :, 0])
    pairs = {(min(p), max(p)) for p in met}
    assert len(pairs) == len(met)  # no pair is compared twice
    assert pairs >= {(i, j) for i in range(60) for j in range(i + 1, 60) if apart[i, j] <= 0.3}
    assert max(apart[i, j] for i, j in pairs) <= 0.3 + 0.15 + 1e-6


def test_links_of_equal_vectors_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>, label int, block string, place int"
    table = spark.createDataFrame([(i, [3.0, 4.0], 1, "clash", i) for i in range(20)], schema)
    for threshold in (0.93, 1 - 1e-12):
        got = embedding_dedup.near_duplicate_vectors(table, threshold).collect()
        assert {(r["n_links"], r["component"]) for r in got} == {(19, 0)} and len(got) == 20
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_unusable_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.01], 1), (3, None, 1), (4, [0.0, 0.0], 1), (5, [float("nan"), 1.0], 1),
            (6, [1.0, None], 1), (7, [1.0, 0.0], None), (8, [1.0, 0.0, 0.0], 1), (9, [], 1), (10, [1.0, 0.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["id"]: (r["n_links"], r["component"]) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), **{i: (0, i) for i in range(3, 11)}}


def test_only_lines_of_many_sites_go(spark):
    own = [f"Own line {i} of this page with some words" for i in range(40)]
    rows = [(i, f"{own[i]}\nShared by all\n\n{own[i]} again" + ("\nRare" if i < 3 else ""), "en", f"site{i % 10}", 1)
            for i in range(40)]
    rows += [(100, None, "en", "site1", 1), (101, "Shared by all", "en", None, 1), (102, "", "en", "site2", 1)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("lines", F.lit("clash"))
    got = {r["row"]["doc_id"]: r for r in line_dedup.remove_boilerplate(docs, min_sites=8).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["clean"] == rows[i][1].replace("Shared by all\n", "") and got[i]["n_removed"] == 1 for i in range(40))
    assert got[100]["clean"] is None and got[101]["clean"] == "Shared by all" and got[102]["clean"] == ""


def test_shared_lines_go_from_texts_that_are_mostly_shared(spark):
    menu, passage = "Home\nShop\nHelp and contact", "A passage that every site prints in full. " * 20
    rows = [(i, f"{menu}\n{passage}", "en", f"site{i}", 1) for i in range(8)]
    rows += [(10, f"{menu}\nOpen today", "en", "site1", 1), (11, f"Our view\n{passage}\n", "en", "site2", 1),
             (12, f"{menu}\n \n", "en", "site3", 1)]
    cleaned = line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS), min_sites=8)
    got = {r["row"]["doc_id"]: (r["clean"], r["n_removed"]) for r in cleaned.collect()}
    assert got[10] == ("Open today", 3) and got[11] == ("Our view\n", 1)
    assert all(got[i] == (text, 0) for i, text, *_ in rows if i not in (10, 11))


def test_every_shared_line_goes(spark):
    rows = [(i, f"Own {i}\r\n \tShared  line\r\n\n{'Shared  line' if i % 2 else 'shared line'}", "en", f"site{i % 9}", 1)
            for i in range(18)]
    rows += [(20, "Shared  line", "en", None, 1), (21, None, "en", "x", 1), (22, "", "en", "x", 1), (23, "Shared line\n", "en", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["row"]["doc_id"]: (r["clean"], r["n_removed"]) for r in line_dedup.remove_shared_lines(docs, 9).collect()}
    assert got[0] == ("Own 0\r\n", 2) and got[1] == ("Own 1\r\n", 2)
    assert got[20] == ("", 1) and got[21] == (None, 0) and got[22] == ("", 0) and got[23] == ("Shared line\n", 0)


def test_line_removal_equals_plain_counts(spark):
    rng = np.random.default_rng(11)
    rows = [(i, "\n".join(f"line {n}" if n % 9 else " " for n in rng.zipf(1.3, rng.integers(1, 8)) % 60), "en",
             f"site{rng.integers(12)}", 1) for i in range(300)]
    sites = {}
    for _, text, _, site, _ in rows:
        for line in text.split("\n"):
            sites.setdefault(line, set()).add(site)
    got = {r["row"]["doc_id"]: r for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS), 5).collect()}
    for key, text, *_ in rows:
        kept = [x for x in text.split("\n") if not x.strip() or len(sites[x]) < 5]
        expected = "\n".join(kept) if any(map(str.strip, kept)) else text
        assert got[key]["clean"] == expected
        assert got[key]["n_removed"] == text.count("\n") - expected.count("\n")


def test_exact_site_counts_decide_at_the_threshold(spark):
    rows = [(n, site) for n in range(1, 20) for site in range(n)] * 3
    lines = spark.createDataFrame(rows, "line long, n long").select("line", F.col("n").cast("string").alias("site"))
    assert sorted(r[0] for r in line_dedup.boilerplate_lines(lines, 8).collect()) == list(range(8, 20))


def test_targets_and_copies(spark):
    sizes = {"a": 10, "b": 1000, "c": 3000, "d": 500, None: 40}
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    rows = {r["source"]: r for r in mixing.source_rates(table).collect()}
    weights, left, capped = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, 1.5 * sum(sizes.values()), {}
    while True:
        level = left / sum(w for s, w in weights.items() if s not in capped)
        over = [s for s, w in weights.items() if s not in capped and w * level > 2 * sizes[s]]
        if not over:
            break
        capped |= {s: 2 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(capped.values())
    for source, row in rows.items():
        assert np.isclose(row["target"], capped.get(source, weights[source] * level))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i % 50), "en", None if i % 7 == 0 else f"s{i % 3}", 1) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (9999, None, "en", "s1", 1)], DOCS).withColumn("size", F.lit("clash"))
    first, again = (
        sorted(mixing.mix(d).select("row.doc_id", "row.source", "size", "target", "copies").collect(), key=str)
        for d in (docs, docs.repartition(5)))
    assert first == again and max(r["copies"] for r in first) <= 2
    for source in {r["source"] for r in first}:
        own = [r for r in first if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) / own[0]["target"] - 1) < 0.05


def test_copies_equal_plain_draws(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "word " * int(rng.integers(1, 60)), "en", f"s{i % 4}", 1) for i in range(200)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS)).select("row.doc_id", "row.source", "size", "source_size",
                                                                "target", "copies").collect()

    def drawn(row, seed: int) -> int:
        start = xxhash.xxh64_intdigest(struct.pack("<i", seed), 42)
        draw = (xxhash.xxh64_intdigest(struct.pack("<q", row["doc_id"]), start) % 2**53) / 2**53
        rate = row["target"] / row["source_size"]
        return int(rate) + (draw < rate - int(rate))

    for source in {r["source"] for r in mixed}:
        own = [r for r in mixed if r["source"] == source]
        assert all(r["size"] == len(rows[r["doc_id"]][1].split()) for r in own)
        plans = [[drawn(r, seed) for r in own] for seed in range(mixing.SEEDS)]
        best = min(plans, key=lambda plan: abs(sum(n * r["size"] for n, r in zip(plan, own)) - own[0]["target"]))
        assert [r["copies"] for r in own] == best


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    texts = {c: " ".join(f"{c}{i}" for i in range(200)) for c in "abcdef"}
    rows = [(None, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "c"), (7, "d"), (5, "e"), (3, "e"), (None, "e"), (9, "f")]
    docs = spark.createDataFrame([(i, texts[c], "en", "x", 1) for i, c in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r["text"][0], r["doc_id"]) for r in kept) == [
        ("a", None), ("b", None), ("c", 7), ("d", 7), ("e", 3), ("f", 9)]


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            out = stage(spark, given, sf0001)
            assert out.dtypes == docs.dtypes
            assert given is docs or out.count() == 0
    assert corpus_pipeline.run(spark, sf0001).where("n_tokens >= 2").count() > 0

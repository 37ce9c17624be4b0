"""Centroid clustering, page extraction and the filter audit, against plain versions.

All pages, texts and vectors are made up for these tests.
"""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from gridmart.llm import centroid_clustering, filter_audit, html_extraction, queries, text_measures

VECTORS = "embedding array<float>, vec_id long, cluster string"


# ------------------------------------------------------------ clusters
@pytest.mark.parametrize("spread", [3, 300])
def test_nearest_centroids_equal_brute_force(spread):
    rng = np.random.default_rng(3)
    centroids = rng.integers(-spread, spread, (17, 5))
    centroids[9] = centroids[4]  # a tie goes to the smaller number
    vectors = np.concatenate([rng.integers(-spread, spread, (3000, 5)), centroids])
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    number, distance = centroid_clustering.nearest_centroids(vectors, centroids)
    assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_of_odd_vectors(spark):
    good = [([0.5, 0.25], 1), ([0.5, 0.25], 1), ([-0.001, 0.0], 2), ([0.1, 0.1], None)]
    bad = [(None, 5), ([], 6), ([1.0], 7), ([None, 1.0], 8), ([float("nan"), 1.0], 9), ([float("inf"), 0.0], 10)]
    rows = spark.createDataFrame([(*r, "taken") for r in good + bad], VECTORS)
    found = centroid_clustering.cluster_vectors(rows, k=9, size=2).collect()
    assert sorted((r["id"] is None, r["id"]) for r in found) == [(False, 1), (False, 1), (False, 2), (True, None)]
    assert {r["inertia"] for r in found} == {0}
    assert {tuple(r["centroid"]) for r in found if r["id"] == 2} == {(-1, 0)}  # rounded down, not towards zero
    assert centroid_clustering.cluster_vectors(rows.limit(0), k=3, size=2).collect() == []


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    values = (rng.normal(size=(300, 3)) / 4).astype(np.float32)
    rows = spark.createDataFrame([(v.tolist(), i, "") for i, v in enumerate(values)], VECTORS).repartition(5)
    found = {r["id"]: r for r in centroid_clustering.cluster_vectors(rows, k=6, size=3, rounds=4).collect()}
    whole = np.floor(256 * values.astype(float)).astype(int)
    vectors = rows.select("vec_id", centroid_clustering.whole_steps(rows["embedding"], 3).alias("v"))
    centroids = centroid_clustering.first_centroids(vectors.withColumnRenamed("vec_id", "id"), 6, 2)
    for step in range(5):
        distances = np.square(whole[:, None] - centroids).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < 4:
            centroids = np.array([whole[nearest == c].sum(axis=0) // max(1, (nearest == c).sum())
                                  if (nearest == c).any() else centroids[c] for c in range(6)])
    assert [found[i]["cluster"] for i in range(300)] == nearest.tolist()
    assert [found[i]["distance"] for i in range(300)] == distances.min(axis=1).tolist()
    assert found[0]["inertia"] == distances.min(axis=1).sum()


# ------------------------------------------------------------ pages
LAYOUTS = {
    "article": "<nav><a href=/>Home page</a></nav><div class='ad'>Buy our excellent new shoes today at half price</div>"
               "<article>{}</article><footer>&copy; all rights of this site are reserved</footer>",
    "main": "<header><h1>Site name and its motto</h1></header><main id=content>{}</main><aside>More to read elsewhere</aside>",
    "plain": "<ul class='menu'><li>One<li>Two</ul><div>{}</div><form>Your name <input name=x><button>Send it</button></form>",
}
ARTICLE = ("<h1>Title &amp; more</h1><script>var x = '</p><p>no text';</script><p>First <b>para</b>graph\n of  text.<br>New line"
           "<!-- <p>hidden --><div class=\"ad wide\">An advert of quite a few words</div><style>p > a {}</style>"
           "<p>3 < 4 &lt;b&gt; caf&eacute; <a href='a>b'>a link</a></p><ul><li>item</li></ul>"
           "<section id=comments><p>A reader says many words in this comment</p></section>")
TEXT = "Title & more First paragraph of text. New line 3 < 4 <b> café a link item"


@pytest.fixture(scope="module")
def weights():
    pages = [LAYOUTS["article"].format(f"<h1>Words</h1><p>{'word ' * n}</p><p>more</p>") for n in range(30)]
    counts = sum(map(html_extraction.count_labels, pages), html_extraction.Counter())
    return html_extraction.weights_from_counts(counts)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_found_in_each_layout(weights, layout):
    page = f"<!DOCTYPE html><html><head><title>A title</title></head><body>{LAYOUTS[layout].format(ARTICLE)}</body></html>"
    assert html_extraction.main_text(page, weights) == TEXT
    assert html_extraction.main_text(page.upper().replace("&AMP;", "&amp;").replace("&LT;B&GT;", "&lt;B&gt;")
                                     .replace("CAF&EACUTE;", "CAFÉ"), weights) == TEXT.upper()


def test_short_articles_and_odd_pages(weights):
    assert html_extraction.main_text(LAYOUTS["article"].format("<p>Hi"), weights) == "Hi"
    assert html_extraction.main_text(LAYOUTS["article"].format(""), weights) == ""
    long = "<p>" + "many words " * 200_000
    assert html_extraction.main_text(long, weights) == ("many words " * 200_000).strip()
    for page in (None, "", " ", "<", "<a", "</", "<!--", "<script>x", "<p class='", "</p></p>", "<b>" * 20_000, "<a =" * 20_000):
        assert html_extraction.main_text(page, weights) in ("", "<", "</")


def test_best_stretch_equals_brute_force():
    r = random.Random(8)
    for _ in range(200):
        scores = [r.randint(-5, 4) for _ in range(r.randint(0, 12))]
        best = max([0, *(sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))])
        start, end = html_extraction.best_stretch(np.array(scores, float))
        assert sum(scores[start:end]) == best


def test_pages_without_labels_or_rows(spark):
    pages = spark.createDataFrame([(1, "<p>Some text"), (2, None)], "text long, html string")
    learned = html_extraction.train_page_weights(pages)
    got = pages.select("text", html_extraction.extracted_text(pages["html"], learned).alias("found")).collect()
    assert [tuple(r) for r in got] == [(1, "Some text"), (2, "")]
    assert html_extraction.train_page_weights(pages.limit(0)) == learned


# ------------------------------------------------------------ filters
def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))]


def test_text_measures_equal_plain_counts():
    r = random.Random(9)
    texts = ["", " ", "\n\n", "a", "É", "x" * 3000, "AB# ab# AB#", "long" * 5 + " " + "long" * 5 + "r " + "long" * 5]
    texts += ["".join(r.choice("ab C#\n\téß日🙂") for _ in range(r.randint(0, 90))) for _ in range(300)]
    texts += [" ".join(r.choice(["same", "sameness", "samenesses", "Ünlike", "x" * 70]) for _ in range(400))]
    data = [t.encode() for t in texts]
    for block in (50, text_measures.BLOCK_BYTES):
        assert text_measures.measure(data, block).tolist() == [plain_measures(t) for t in texts]
    assert text_measures.measure([]).shape == (0, 5)


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(text_measures.WordTable, "hashes", lambda self: np.zeros(len(self.starts), np.uint64))
    texts = ["one two three two one", "one four", "longer-than-eight longer-than-eighty longer-than-eight"]
    assert text_measures.measure([t.encode() for t in texts])[:, 1].tolist() == [3, 2, 2]


def test_audit_equals_applying_the_filters(spark):
    r = random.Random(10)
    rows = [(r.choice(["x", "y"]), r.randrange(8), r.choice([True, False, None]), r.choice([True, None])) for _ in range(200)]
    table = spark.createDataFrame(rows, "part string, failed int, good boolean, toxic boolean")
    got = {(g["part"], g["filter_order"], g["step"]): g for g in filter_audit.audit_filters(table, "PQR").collect()}
    assert len(got) == 2 * 6 * 3
    for part in "xy":
        mine = [row for row in rows if row[0] == part]
        removed_in_all = dict.fromkeys("PQR", 0)
        for order in permutations("PQR"):
            live = mine
            for step, name in enumerate(order, 1):
                bit = 1 << "PQR".index(name)
                gone, live = [x for x in live if x[1] & bit], [x for x in live if not x[1] & bit]
                removed_in_all[name] += len(gone)
                g = got[part, "".join(order), step]
                assert (g["kept"], g["removed"], g["good_lost"], g["toxic_lost"]) == (
                    len(live), len(gone), sum(x[2] is True for x in gone), sum(x[3] is True for x in gone))
                assert g["redundant"] == sum(bool(x[1] & bit) for x in mine) - len(gone)
                assert g["unique_fails"] == sum(x[1] == bit for x in mine)
        assert all(got[part, o, s]["shapley"] == removed_in_all[o[s - 1]] for p, o, s in got if p == part)


def test_copies_of_earlier_rows(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (None, "b"), (3, "b"), (None, "c"), (5, None), (4, None)]
    found = filter_audit.copies_of_earlier(spark.createDataFrame(rows, "id long, digest string"), "id", "digest")
    assert sorted(((r["id"] or 0, r["digest"] or "", r["is_copy"]) for r in found.collect())) == [
        (0, "b", True), (0, "c", False), (1, "a", False), (2, "a", True), (3, "b", False), (3, "b", False),
        (4, "", False), (5, "", True)]


def test_filter_interactions_of_odd_documents(spark, tmp_path):
    docs = [(1, None, None), (2, "", "en"), (2, "", "en"), (7, "A" * 50, "en"), (None, "A" * 50, "en")]
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, good string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, 1, 1), (7, 0, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = {(r["part"], r["filter_order"], r["step"]): r
            for r in queries.filter_interactions(spark, str(tmp_path)).collect()}
    assert len(rows) == 2 * 120 * 5
    assert rows["en", "EABCD", 1]["removed"] == 3 and rows["", "EABCD", 1]["removed"] == 0
    assert rows["en", "CABDE", 1]["good_lost"] == 1 == rows["en", "CABDE", 1]["toxic_lost"]

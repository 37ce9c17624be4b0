"""Operators that look at one text at a time, against the libraries or plain versions of themselves.

All texts, credentials among them, are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmart.llm import language_id, line_labelling, piece_codec, secret_scan, token_counts, token_files

ODD_TEXTS = [None, "", " ", "\n\n", "a", "the the  the", "日本語 é́ 🙂▁x", "<s> </s> <unk>", "x" * 5000, "word " * 3000, " " * 700]


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


@pytest.fixture(scope="module")
def model(folder):
    return piece_codec.read_model(f"{folder}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "de" if i % 2 else None, 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int")


def random_texts(alphabets, n, seed=1):
    r = random.Random(seed)
    return ["".join(r.choice(r.choice(alphabets)) for _ in range(r.randint(0, 60))) for _ in range(n)]


def test_piece_ids_equal_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = random_texts(["aAbB  \n▁", "the in er ", "日é🙂 0", "aaaab", "-=_* "], 3000) + [t or "" for t in ODD_TEXTS]
    for text, ids in zip(texts, piece_codec.codec(model).encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), text


def test_pieces_decode_to_the_text(spark, odd, model):
    ids = odd.select("text", piece_codec.encode_pieces(F.col("text"), model).alias("ids"))
    for row in ids.select("text", piece_codec.decode_pieces(F.col("ids"), model).alias("back")).collect():
        assert row["back"].replace("▁", " ") == (row["text"] or "").replace("▁", " ")


def test_chunked_counts_equal_whole_counts(model):
    counter = token_counts.counter(model)
    for text in random_texts(["ab  ▁", "the in er \n", "日é🙂 ", "abc"], 800) + ["no" * 400, "the end " * 200]:
        assert counter.count(text, chunk=20, overlap=4) == len(counter.library.encode(text)), text


def test_token_files_read_back(spark, odd, folder, tmp_path):
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer = file.read()
    docs = odd.select("doc_id", "text", F.lit(7).alias("id")).union(spark.sql("SELECT NULL, 'no id', 7 UNION ALL SELECT 3, 'again', 7"))
    out = str(tmp_path / "out")
    parts = token_files.write_token_files(docs, out, tokenizer, end_id=2, task_bytes=9000, part_bytes=500).persist()
    assert parts.count() > docs.count() // 4
    found = token_files.read_token_digests(spark, out, token_files.token_index(parts)).orderBy("start").collect()
    library, start = Tokenizer.from_str(tokenizer), 0
    given = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in given]
    texts = {r["doc_id"]: r["text"] or "" for r in given}
    for row in found:
        assert row["start"] == start
        start += row["n_tokens"]
        if row["doc_id"] != 3:
            ids = [*library.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2]
            assert (row["n_tokens"], row["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    nothing = token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer, end_id=2)
    assert token_files.read_token_digests(spark, str(tmp_path / "none"), token_files.token_index(nothing)).count() == 0


def plain_secrets(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_separate_searches():
    bits = ["token", "Secret", "passwd", "api_key", " ", ":", "=", '"', "'", "abc", "deadbeef", "0123456789abcdef",
            "AKIA", "ABCDEFGH12345678", "é", "\n", "toktoken", "日"]
    texts = ["", *random_texts([bits], 4000)]
    for text, spans in zip(texts, secret_scan.scanner(secret_scan.RULES).scan(texts, lane_bytes=64)):
        assert spans == plain_secrets(text), text


def test_private_key_header_is_found(spark, odd):
    # A header without a key behind it, made up for this test.
    text = "é -----BEGIN RSA PRIVATE KEY-----\n"
    spans = secret_scan.scanner(secret_scan.RULES).scan([text])[0]
    assert spans == [("private_key", 2, len(text) - 1)]
    assert odd.select(secret_scan.secret_spans(F.col("text")).alias("s")).where("size(s) > 0").count() == 0


def test_best_label_sequence_is_found():
    rng = np.random.default_rng(3)
    field = line_labelling.LineField(rng.normal(size=(len(line_labelling.FEATURES), 2)), rng.normal(size=(2, 2)))
    documents = [rng.integers(0, 2, (n, len(line_labelling.FEATURES))).astype(float) for n in (1, 5, 3, 7)]

    def score(lines, labels):
        return (sum(lines[i] @ field.lines[:, x] for i, x in enumerate(labels))
                + sum(field.follows[a, b] for a, b in zip(labels, labels[1:])))

    scores = [line_labelling.line_scores(lines, field) for lines in [*documents, documents[0][:0]]]
    found = line_labelling.viterbi(field.follows, scores)
    assert found.pop().tolist() == [] and line_labelling.viterbi(field.follows, []) == []
    for lines, labels in zip(documents, found):
        every = [[n >> i & 1 for i in range(len(lines))] for n in range(1 << len(lines))]
        assert np.isclose(score(lines, labels.tolist()), max(score(lines, x) for x in every))


def test_lines_of_good_and_bad_documents_are_told_apart(spark):
    prose = "These are the plain words of an ordinary sentence that goes on and on for quite a while."
    table = "Home | Shop | *** | Cart | ### | Login | %%% | Help |"
    footer = "All rights reserved by the owner"  # on documents of many sources
    rows = [(i, "\n".join([*((prose if i % 2 else table) + f" {i}{j}" for j in range(9)), footer]), f"site {i}")
            for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    field = line_labelling.train_line_field(docs, labels)
    mixed = "\n\n".join([table, *[f"{prose} {j}" for j in range(8)], footer])
    scores = [line_labelling.line_scores(line_labelling.line_features(t)[0], field) for t in (rows[0][1], rows[1][1], mixed)]
    bad, good, both = line_labelling.viterbi(field.follows, scores)
    assert bad.all() and good.tolist() == [0] * 9 + [1] and both.tolist() == [1] + [0] * 8 + [1]


def plain_counts(text):
    """The plain rules' counts, straight from their definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_plain_counts_equal_brute_force(spark, monkeypatch):
    r = random.Random(11)
    texts = [t or "" for t in ODD_TEXTS if t != "word " * 3000]
    texts += ["".join(r.choice(["a ", "b ", "é#", "\n", "日 ", "\t", "a\n", " "]) for _ in range(r.randint(0, 200))) for _ in range(150)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = docs.select(line_labelling.quality(F.col("text"), line_labelling.untrained()).alias("v")).select("v.*").collect()
    assert [tuple(row)[:6] for row in got] == [plain_counts(t) for t in texts]
    whole = [line_labelling.line_features(t) for t in texts]
    monkeypatch.setattr(line_labelling, "BLOCK_BYTES", 7)
    for (features, sizes, repeats), text in zip(whole, texts):
        again = line_labelling.line_features(text)
        assert (again[0] == features).all() and (again[1] == sizes).all() and again[2] == repeats


def test_quality_of_odd_texts_and_untrained_field(spark, odd):
    docs = odd.withColumn("source", F.lit(None).cast("string"))
    field = line_labelling.train_line_field(docs, spark.createDataFrame([], "doc_id long, quality int"))
    rows = odd.select(line_labelling.quality(F.col("text"), field).alias("v")).select("v.*").collect()
    assert len(rows) == len(ODD_TEXTS) and not any(r["kept"] for r in rows)
    assert line_labelling.repeated_words(b"a b c x a b c".split()) == 6


def test_language_of_held_out_texts_and_odd_ones(spark, odd):
    words = {"aa": "lorem ipsum dolor sit amet", "bb": "zwölf große Boxkämpfer jagen", "cc": "être où çà garçon déjà"}
    r = random.Random(4)
    rows = [(i, " ".join(r.choice(words[lang].split()) for _ in range(12)), lang)
            for i in range(90) for lang in [r.choice(list(words))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    codes = language_id.train_codes(docs.where("doc_id < 60"))
    held_out = docs.where("doc_id >= 60").select("lang", language_id.language(F.col("text"), codes)["lang_pred"].alias("p"))
    assert held_out.where("lang != p").count() == 0
    got = [r[0] for r in odd.select(language_id.language(F.col("text"), codes)["lang_pred"]).collect()]
    assert got[:4] == ["und"] * 4
    nothing = language_id.train_codes(docs.limit(0))
    assert {r[0] for r in docs.select(language_id.language(F.col("text"), nothing)["lang_pred"]).collect()} == {"und"}


@pytest.mark.parametrize("n", [2, 4, 7, 20])
def test_codewords_differ_in_several_bits(n):
    codes = language_id.codewords(n)
    apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(apart) >= max(1, codes.shape[1] // 4)


def test_language_equals_plain_decoding(spark):
    rng = np.random.default_rng(4)
    names, words = ["de", "en", "fr", "nl"], language_id.codewords(4)
    codes = language_id.LanguageCodes(names, words, rng.normal(size=(language_id.BUCKETS, words.shape[1])).astype(np.float32),
                                      rng.dirichlet(np.ones(words.shape[1])))
    texts = ["".join(rng.choice(list("abcdeäß xyz"), rng.integers(1, 90))) + "q" for _ in range(60)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in table.select(language_id.language(F.col("text"), codes)).collect()]
    for text, found in zip(texts, got):
        raw, counts = text.encode(), Counter()
        for n in (1, 2, 3):
            for i in range(len(raw) - n + 1):
                counts[(int.from_bytes(raw[i:i + n], "big") + n) * 2654435761 % 2**32 >> 20] += 1
        length = math.sqrt(sum(counts.values()))
        bits = sum(math.sqrt(c) / max(1, length) * codes.weights[g].astype(float) for g, c in counts.items())
        losses = [sum(w * math.log1p(math.exp(-b * bit)) for w, b, bit in zip(codes.trust, bits, word)) for word in words]
        assert found["lang_pred"] == names[int(np.argmin(losses))]
        score = 1 / sum(math.exp(8 * (min(losses) - x)) for x in losses)
        assert found["score"] == pytest.approx(score, abs=1e-4)
        assert found["ambiguous"] == (found["score"] < language_id.AMBIGUOUS_BELOW)

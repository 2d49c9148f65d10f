"""Vector codes, fill-in-the-middle and language identification against plain versions of themselves."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keepwise.llm import queries
from keepwise.llm.fill_in_middle import CHUNK_MOST, LineCounter, chunk_borders, fill_in_middle, original_text
from keepwise.llm.language_id import SYMBOLS, UNDETERMINED, identify_languages, kneser_ney, letter_symbols, train_languages
from keepwise.llm.vector_codes import EntryLists


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Vector codes


@pytest.mark.parametrize("spread", [3, 40, 4000])
def test_search_finds_the_first_of_the_nearest_entries(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, (200, 4))
    entries[50:60] = entries[:10]  # equal entries: the lower number counts
    points = np.concatenate((entries, rng.integers(-2 * spread, 2 * spread, (3000, 4))))
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    best, distance = EntryLists(entries).nearest(points)
    assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain_codes(rows):
    """Codes, errors and codebooks of (id, label, vector) rows by comparing every part with every entry."""
    kept = sorted((i, label, np.floor(1024 * np.array(v)).astype(int).reshape(4, -1)) for i, label, v in rows
                  if v and all(x is not None and np.isfinite(x) for x in v))
    parts = np.stack([v for _, _, v in kept], axis=1)
    books = parts[:, :256].copy()

    def nearest():
        distances = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=0)

    for _ in range(4):
        codes, _ = nearest()
        for part, entry in np.ndindex(books.shape[:2]):
            if (members := parts[part][codes[part] == entry]).size:
                books[part, entry] = members.sum(axis=0) // len(members)
    codes, errors = nearest()
    return {i: ("".join(f"{c:02x}" for c in codes[:, n]), int(errors[n]), label) for n, (i, label, _) in enumerate(kept)}, books


@pytest.mark.parametrize("n", [700, 40])
def test_codes_equal_those_of_a_full_comparison(spark, workdir, n):
    rng = random.Random(n)
    rows = [(i * 3, rng.choice([1, 1, 2, None]), [rng.gauss(i % 9, 0.3) for _ in range(8)]) for i in range(n)]
    rows += [(5000, 1, None), (5001, 1, []), (5002, 1, [0.5] * 7 + [None]), (5003, 1, [float("nan")] * 8), (1, 2, [float("inf")] * 8),
             (5004, 3, rows[0][2]), (5005, 3, rows[0][2])]
    schema = "vec_id long, label int, embedding array<double>"
    spark.createDataFrame(rows, schema).withColumn("code", F.lit("clash")).write.parquet(f"{workdir}/embeddings.parquet")
    codes, books = plain_codes(rows)
    by_label = Counter()
    for _, error, label in codes.values():
        by_label[label] += error
    found = queries.vector_codes(spark, workdir).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == {i: (c, e, by_label[label]) for i, (c, e, label) in codes.items()}
    assert len(found) == len(codes) and {r.codebooks_sha256 for r in found} == {sha(",".join(map(str, books.ravel())))}


def test_no_vectors_give_no_codes(spark, workdir):
    spark.createDataFrame([(1, 1, None)], "vec_id long, label int, embedding array<float>").write.parquet(f"{workdir}/embeddings.parquet")
    assert queries.vector_codes(spark, workdir).count() == 0


# Fill-in-the-middle


def plain_middle(doc_id, text):
    """n, form, both lengths and the new text by splitting the whole text into lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(sha(f"7:{doc_id}")[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), out


def test_middles_equal_those_of_split_lines_and_texts_come_back(spark):
    rng = random.Random(8)
    passage = "".join(rng.choice(["é", "日本", "word ", "\n", "\r\n", "<P", "S>", "😀"]) for _ in range(4000))
    texts = ["", None, "\n", "no end", "\n\n\n", "a <M> b", "<\nP>", "x" * 300_000, "line\n" * 50_000, passage, passage * 3]
    texts += ["".join(rng.choice(["é\n", "a", "\n", " ", passage[:3000]]) for _ in range(rng.randrange(12))) for _ in range(200)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form int")
    changed = fill_in_middle(docs)
    found = changed.withColumn("back", original_text("text", "form")).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.text) == plain_middle(r.doc_id, text) and r.back == text
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert {r.form for r in fill_in_middle(docs, rearranged_percent=0).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_shared_passages_share_their_chunks():
    rng = random.Random(9)
    passage, one, other = (rng.randbytes(200_000) for _ in range(3))
    chunks = [{t[a:b] for a, b in zip(borders, borders[1:])} for t in (one + passage, other + passage) for borders in [chunk_borders(t)]]
    assert sum(map(len, chunks[0] & chunks[1])) > 0.9 * len(passage)
    borders = chunk_borders(b"a" * 300_000)
    assert borders[0] == 0 and borders[-1] == 300_000 and all(0 < b - a <= CHUNK_MOST for a, b in zip(borders, borders[1:]))


def test_forgetting_chunks_changes_nothing():
    text = b"".join(b"%d\n" % i for i in range(30_000))
    short, full = LineCounter(remembered_bytes=5000), LineCounter()
    assert all(short.read(text).after(n) == full.read(text).after(n) for n in (0, 1, 777, 29_999, 30_000))


# Languages


def test_probabilities_sum_to_one_and_follow_the_formula():
    rng = np.random.default_rng(3)
    counts = np.zeros((SYMBOLS,) * 3, np.int64)
    text = rng.integers(0, 6, 3000)
    np.add.at(counts, (text[:-2], text[1:-1], text[2:]), 1)
    found = kneser_ney(counts)
    assert np.allclose(found.sum(axis=2), 1)
    pairs, singles = (counts > 0).sum(axis=0), ((counts > 0).sum(axis=0) > 0).sum(axis=0)

    def discount(table):
        once, twice = (table == 1).sum(), (table == 2).sum()
        return once / (once + 2 * twice) if once and twice else 0.5

    def level(table, context, last, shorter):
        row = table[context]
        return (max(row[last] - discount(table), 0) + discount(table) * (row > 0).sum() * shorter) / row.sum()

    one = level(singles, (), 2, 1 / SYMBOLS)
    assert np.isclose(found[1, 3, 2], level(counts, (1, 3), 2, level(pairs, (3,), 2, one)))


SYLLABLES = {"north": "ska fjo rn ei vik", "south": "la mar io sol que", "east": "ящ ко ра ми до"}


def made_up(rng, language, words):
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words))


def test_unseen_texts_get_their_language(spark):
    rng = random.Random(10)
    rows = [(i, made_up(rng, lang := rng.choice(list(SYLLABLES)), rng.choice((3, 30, 300))), lang) for i in range(600)]
    odd = [(900, None, "north"), (901, "", "south"), (902, "12 + 3 = 15 😀", "south"), (903, "words in no tongue", None), (904, "𐌰𐌱", None)]
    schema = "doc_id long, text string, lang string"
    models = train_languages(spark.createDataFrame(rows[:400] + odd, schema))
    assert models.languages == sorted(SYLLABLES)
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows[400:] + odd, schema), models).collect()}
    unseen = [(found[i], lang) for i, _, lang in rows[400:]]
    assert sum(r.lang_pred == lang for r, lang in unseen) >= 0.99 * len(unseen)
    assert all(0 <= r.score <= 1 for r in found.values()) and sum(r.accepted for r, _ in unseen) > 0.95 * len(unseen)
    assert all((found[i].lang_pred, found[i].score) == (UNDETERMINED, 0.0) for i in (900, 901, 902))
    assert found[904].lang_pred in SYLLABLES and not found[903].accepted


def test_nothing_learned_or_nothing_to_say(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    models = train_languages(empty)
    one = spark.createDataFrame([(1, "words", "en")], empty.schema)
    assert identify_languages(one, models).first().lang_pred == UNDETERMINED and identify_languages(empty, models).count() == 0
    assert identify_languages(one, train_languages(one)).first() is not None


def test_letters_join_over_everything_else():
    assert letter_symbols("  Ab, 12 c!").tolist() == [1, 2, 0, 3, 0] and letter_symbols("12 😀") is None


def test_held_out_documents_are_recognised(spark, workdir):
    rng = random.Random(11)
    rows = [(i, made_up(rng, lang := rng.choice(list(SYLLABLES)), 60), lang if i % 7 else None) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{workdir}/documents.parquet")
    found = queries.document_languages(spark, workdir).collect()
    right = {i: lang for i, _, lang in rows if lang}
    assert len(found) == 300 and 40 < sum(r.held_out for r in found) < 110
    assert all(r.lang_pred == right[r.doc_id] for r in found if r.held_out and r.doc_id in right)

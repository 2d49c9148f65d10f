"""Corpus operators on hostile texts and on rows without an id of their own."""

import random
import re
import time
from collections import Counter

import pytest

from keepwise.llm import queries
from keepwise.llm.html_text import main_text
from keepwise.llm.licenses import CONTAINMENT, PHRASES, TEMPLATES, TemplateIndex, _scan_text
from keepwise.llm.near_duplicates import keep_one_of_similar
from keepwise.llm.quality import keep_good_documents
from tests.llm.test_codes_middles_languages import sha

PARAGRAPHS = [f"Paragraph {i}, and it's one of the article's." for i in range(4)]


@pytest.mark.parametrize("attribute", ["title=it's", "title=\"it's\"", "title='say \"x > y\"'", "data-x = 'a>b'", "' \"", "title=\"unclosed"])
def test_quotes_in_tags_lose_no_paragraph(attribute):
    html = f"<article><p {attribute}>{PARAGRAPHS[0]}</p>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS[1:]) + "</article>"
    assert main_text(html, None).split("\n") == PARAGRAPHS


@pytest.mark.parametrize("piece", ["<p a='x ", '<p a="', "<a ", "<p a=\"'x>t ", "<div>", "<div></b>", "<!-- "])
def test_a_megabyte_of_broken_tags_takes_seconds(piece):
    began = time.monotonic()
    assert main_text("<p>Text.</p>" + piece * (1_000_000 // len(piece)) + " ' > \" end", None)
    assert time.monotonic() - began < 30


def test_ten_megabytes_of_phrases_take_seconds():
    index = TemplateIndex(TEMPLATES, {}, CONTAINMENT)
    began = time.monotonic()
    found = _scan_text("under the mit license " * 450_000, {f" {phrase} ".encode(): label for phrase, label in PHRASES.items()}, index)
    assert found[:4] == (1_800_000, 450_000, 0, 1_799_996) and time.monotonic() - began < 30


def prose(rng, words=200):
    return " ".join(rng.choice("the of and to in is that it for was".split()) if rng.random() < 0.5 else
                    "".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(words)) + "."


SCHEMA = "doc_id long, text string, lang string, kept_id long, row int"


def test_quality_judges_rows_and_not_ids(spark):
    rng = random.Random(1)
    rows = [(i if i < 20 else None, prose(rng), "en", 0, i) for i in range(40)]
    rows += [(3, "bad", "en", 0, 100), (None, "bad", "en", 0, 101), (None, None, None, 0, 102)]
    kept = keep_good_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.row for r in kept.collect()) == list(range(40)) and kept.columns == ["doc_id", "text", "lang", "kept_id", "row"]


def test_copies_without_an_id_of_their_own_stay_once(spark):
    rng = random.Random(2)
    same, other, third = (prose(rng) for _ in range(3))
    near = same + " end"
    rows = [(7, same), (7, same), (None, same), (None, same), (None, near), (5, other), (5, third), (None, third), (1, "alone"), (9, near)]
    docs = spark.createDataFrame([(i, t, "en", 0, n) for n, (i, t) in enumerate(rows)], SCHEMA)
    kept = keep_one_of_similar(docs)
    texts = Counter(r.text for r in kept.collect())
    assert kept.columns == docs.columns and texts == {near: 1, other: 1, third: 1, "alone": 1}
    assert {r.doc_id for r in kept.collect() if r.text == near} == {9}
    assert keep_one_of_similar(docs.limit(0)).count() == 0


def test_line_removal_equals_counting_lines(spark, workdir):
    rng = random.Random(3)
    lines = ["Menu", " menu\t", "MENU ", "Ménu", "", "  ", "\x0b", "x" * 5000, *(f"line {i}" for i in range(40))]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randrange(9))) for i in range(150)} | {150: None, 151: "", 152: "\n\n"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    documents = Counter(k for text in texts.values() for k in {key(line) for line in (text or "").split("\n")} if k)
    found = {r.doc_id: r for r in queries.documents_without_repeated_lines(spark, workdir).collect()}
    for i, text in texts.items():
        whole = (text or "").split("\n")
        rest = [line for line in whole if documents[key(line)] < 10]
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept_sha256) == (len(whole), len(whole) - len(rest), sha("\n".join(rest)))


def test_exact_groups_and_mix_equal_plain_counts(spark, workdir):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, "", "a b", "A b", "a b ", "w " * rng.randrange(60)]), rng.choice(["s", "t", "u", None])) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{workdir}/documents.parquet")
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    assert {tuple(r) for r in queries.exact_duplicate_groups(spark, workdir).collect()} == {
        (i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    sizes = {i: len((text or "").split()) for i, text, _ in rows}
    by_source = Counter()
    for i, _, source in rows:
        by_source[source] += sizes[i]
    mixed = {r.doc_id: r for r in queries.source_mix(spark, workdir).collect()}
    assert len(mixed) == len(rows)
    for source, total in by_source.items():
        mine = [mixed[i] for i, _, s in rows if s == source]
        assert all(r.size == sizes[r.doc_id] and r.source_size == total and r.taken in (0, r.size, 2 * r.size) for r in mine)
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 120
    assert abs(sum({s: mixed[i].target for i, _, s in rows}.values()) - 1.5 * sum(sizes.values())) < 1e-6

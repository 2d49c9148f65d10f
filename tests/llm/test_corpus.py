"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import random
import re
from itertools import combinations
from textwrap import wrap

import pytest
from pyspark.sql import functions as F

from keepwise.llm import chat
from keepwise.llm.exact_duplicates import exact_duplicates
from keepwise.llm.html_text import extract_pages, main_text
from keepwise.llm.licenses import CONTAINMENT, TEMPLATES, TemplateIndex, scan_licenses, words_of
from keepwise.llm.mixing import mix_documents, sample_copies, source_targets
from keepwise.llm.near_duplicates import near_duplicates
from keepwise.llm.packing import pack_documents
from keepwise.llm.quality import judge_documents, keep_good_documents
from keepwise.llm.repeated_lines import without_repeated_lines
from keepwise.llm.token_counts import prefix_token_counts, token_counts
from keepwise.llm.tokenizing import PrefixCounter, WordTokenizer, tokenizer_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, component string"


def documents(spark, texts):
    """Documents with clashing extra columns; ``texts`` are (id, text) or (id, text, source)."""
    rows = [(i, t, "en", rest[0] if rest else "s", 1, "x", "y", "z") for i, t, *rest in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [(900, None), (901, ""), (902, " \n "), (903, "Two words"), (904, "two  WORDS"), (904, "two  WORDS"), (None, "two words")]
    for family in range(12):  # copies with more and more words changed, around the threshold
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice((8, 15, 40, 300)))]
        for copy in range(6):
            changed = list(words)
            for _ in range(copy * max(1, len(words) // 120)):
                changed[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts.append((family * 10 + copy, " ".join(changed)))
            texts.append((1000 + family * 10 + copy, " ".join(changed[:60] * 20)))  # the same passage over and over
    parent = {i: i for i, _ in texts if i is not None}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    known = [(i, shingles(t)) for i, t in texts if i is not None]
    for (a, one), (b, other) in combinations(known, 2):
        if one and other and 100 * len(one & other) >= 75 * len(one | other) and root(a) != root(b):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    found = near_duplicates(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        (i, len(s), root(i)) for i, s in known}
    assert near_duplicates(documents(spark, [])).count() == 0


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = [(1, "a"), (2, "a"), (70_000, "a"), (3, "A"), (4, None), (5, ""), (6, "x" * 200_000), (7, "x" * 200_000), (2, "a")]
    found = exact_duplicates(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [
        (1, 70_000, 4), (2, 70_000, 4), (2, 70_000, 4), (3, 3, 1), (4, 5, 2), (5, 5, 2), (6, 7, 2), (7, 7, 2), (70_000, 70_000, 4)]
    assert sorted(r.doc_id for r in found if r.kept) == [3, 5, 7, 70_000]
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_repeated_lines_go_and_the_rest_keeps_its_order(spark):
    texts = [(i, f" Menu\nown {i}\n\nMENU\t\nlast") for i in range(9)] + [(9, "menu"), (10, None), (11, "Ménu\nmÉnu")]
    out = {r.doc_id: r for r in without_repeated_lines(documents(spark, texts), min_documents=10).collect()}
    assert out[3].text == "own 3\n\nlast" and out[3].n_chars == len(out[3].text) and out[3].size == "x"
    assert out[9].text == "" and out[10].text == "" and out[11].text == "Ménu\nmÉnu"
    assert without_repeated_lines(documents(spark, [])).columns == documents(spark, []).columns


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 100)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    # 1665 words; a is full at 20 and null at 200, so b takes the rest
    assert found == pytest.approx({"a": 20.0, "b": 1445.0, None: 200.0})


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(2)
    texts = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice("abc")) for i in range(900)] + [(900, None, None)]
    docs = documents(spark, texts)
    sized = docs.select("doc_id", "source", F.size(F.split(F.coalesce("text", F.lit("")), " ")).cast("long").alias("size"))
    first, again = (sorted(sample_copies(df).select("doc_id", "copies").collect()) for df in (sized, sized.repartition(5)))
    assert first == again and max(c for _, c in first) <= 2
    taken = sample_copies(sized).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n"), F.first("target").alias("target"))
    assert all(abs(r.n - r.target) <= 120 for r in taken.collect() if r.source)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(c for i, c in first if i != 900)
    assert mix_documents(documents(spark, [])).count() == 0


def test_events_fold_into_messages_that_read_back(spark):
    # Made-up chat log; control strings in texts are there on purpose.
    text = r"</s>[INST] ok [/INST] <\|im_end|> <|im_end|>"
    log = [(1, 1, "message", None, "user", text), (1, 2, "message", None, "assistant", ""), (1, 3, "delta", 2, None, "Hel"),
           (1, 4, "delta", 2, None, "lo"), (1, 5, "message", None, "user", "gone"), (1, 6, "regenerate", 2, None, None),
           (1, 7, "delta", 2, None, "Bye"), (1, 8, "delta", 99, None, "lost"), (2, 1, "message", None, None, None),
           (None, 1, "message", None, "a\nb\\n", "x"), (1, 9, "message", None, "user", "q"), (1, 10, "edit", 9, None, "Q")]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, target long, role string, text string")
    shown = chat.format_conversations(chat.fold_events(events))
    read = {r.conv_id: r for r in shown.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", text), ("assistant", "Bye"), ("user", "Q")] and read[1].loss == ["Bye"]
    assert [tuple(t) for t in read[2].turns] == [("", "")] and [tuple(t) for t in read[None].turns] == [("a\nb\\n", "x")]
    digest = {r.conv_id: r for r in chat.conversation_digests(events).collect()}[1]
    assert digest.turns_sha256 == sha(f"user\n{text}\nassistant\nBye\nuser\nQ\n") and digest.loss_sha256 == sha("Bye")
    assert chat.conversation_digests(events.limit(0)).count() == 0


PIECES = ["'re", "'r", "'s", "!", "  ", " ", "\n", "\t", "a", "the", "There", "é", "ß", "<|endoftext|>", "12", "²", "_", "\x1c",
          " ", "中文", "İ", "Σ", "…", " ", "é", "😀", "hello"]


def test_token_counts_and_ids_equal_the_library(spark):
    counter, words = PrefixCounter(tokenizer_file("byte_bpe_50k.json")), WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    rng = random.Random(3)
    for _ in range(400):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(9)))
        alone = [len(counter._library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
        assert counter.prefix_counts(text) == alone, text
        expected = words._library.encode(text, add_special_tokens=False).ids
        assert words.ids(text) == b"".join(i.to_bytes(4, "little") for i in expected), text
    docs = documents(spark, [(1, None), (2, "é is " * 600), (3, "")])
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    found = {r.doc_id: r for r in token_counts(docs, tokenizer).collect()}
    prefixes = {r.doc_id: r.counts for r in prefix_token_counts(docs, tokenizer).collect()}
    assert found[1].n_tokens == 0 and prefixes[1] == [] and found[2].n_bytes == 3600 and found[2].over_limit
    assert prefixes[2][-1] == found[2].n_tokens and prefixes[2][found[2].fitting_chars - 1] <= 512


def test_packing_places_every_token_once(spark):
    rng = random.Random(4)
    texts = [(i, "word " * rng.randrange(0, 90)) for i in range(300)] + [(300, "long " * 500), (301, None), (301, None)]
    tokenizer = tokenizer_file("word_bpe_49k.json")
    rows = pack_documents(documents(spark, texts), tokenizer, sequence_tokens=128).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 128
    total = sum(r.length for r in rows)
    assert total == sum(len((t or "").split()) + 1 for _, t in texts)
    assert len(sequences) <= -(-total // 128) + 1
    assert [(r.piece, r.start, r.length) for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == 300] == [
        (0, 0, 128), (1, 128, 128), (2, 256, 128), (3, 384, 117)]
    assert pack_documents(documents(spark, []), tokenizer).count() == 0


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(5)
    common = "the of and to in is that it for was".split()

    def prose(n):
        return " ".join(rng.choice(common) if rng.random() < 0.5 else f"{rng.choice('bcdf')}{rng.choice('aeiou')}rt" for _ in range(n))

    texts = [(i, prose(300)) for i in range(60)]
    texts += [(100, " ".join(f"{w.upper()}!!###" for w in prose(300).split())), (101, "same line here\n" * 30), (102, None), (103, "short text")]
    found = {r.doc_id: r for r in judge_documents(documents(spark, texts)).collect()}
    assert all(found[i].kept for i in range(60))
    assert not any(found[i].kept for i in (100, 101, 102, 103)) and not found[100].base_failed
    repeated = found[101]
    assert (repeated.n_words, repeated.word_chars, repeated.n_dup_lines, repeated.n_repeat_words) == (90, 360, 29, 90)
    assert found[100].n_symbols == 900
    good = keep_good_documents(documents(spark, texts))
    assert good.count() == 60 and good.columns == documents(spark, []).columns
    assert judge_documents(documents(spark, [])).count() == 0


def test_verdicts_do_not_follow_tables_or_lone_documents(spark):
    rng = random.Random(7)
    common = "the of and to in is that it for was".split()

    def prose(n):
        return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(n)) + "."

    def table(n):
        return " ".join(str(rng.randrange(10**6)) for _ in range(n))

    def salad(n):
        return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(n))

    rows = [(i, prose(400), "en") for i in range(40)] + [(100 + i, table(400), "en") for i in range(20)]
    rows += [(200, table(60_000), "en")]  # more characters than all prose
    rows += [(300 + i, prose(400), "de") for i in range(4)] + [(400 + i, table(400), "de") for i in range(12)]
    rows += [(500, table(400), "fr"), (501, prose(400), "es"), (502, prose(400), None)]
    rows += [(600 + i, prose(400), "it") for i in range(20)] + [(700 + i, salad(400), "it") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert kept == {*range(40), *range(300, 304), 501, 502, *range(600, 620)}


def test_license_scan_finds_phrases_and_whole_templates(spark):
    texts = [(1, "Released UNDER the MIT-License. under the mit license"), (2, "licensed under the GNU General Public License, version 3"),
             (3, "the general public under a version"), (4, None), (5, "cc by\nnc")]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 1, 5, "mit")
    assert (found[2].base_labels, found[2].labels, found[2].score) == ("", "gpl-3", 1.0)
    assert (found[3].labels, found[3].score, found[4].n_words, found[5].base_labels) == ("", 0.0, 0, "cc-by-nc")


@pytest.mark.parametrize("label", TEMPLATES)
@pytest.mark.parametrize("width", [30, 75])
def test_wrapped_notices_are_found_and_scattered_words_are_not(label, width):
    index = TemplateIndex(TEMPLATES, {}, CONTAINMENT)
    notice = "\n".join(f" * {line}" for line in wrap(f"Copyright 2020. {TEMPLATES[label]}. All else is reserved.", width))
    assert index.find(words_of(notice)) == {label: 1.0}
    assert index.find(words_of(" and so on it went ".join(TEMPLATES[label].split()))) == {}


def test_a_notice_beside_a_longer_one_is_found_too():
    index = TemplateIndex(TEMPLATES, {}, CONTAINMENT)
    lesser, general = TEMPLATES["lgpl-3"], "licensed under the terms of the\nGNU General Public License, version 3"
    assert set(index.find(words_of(f"{lesser}. {'Other words. ' * 10}"))) == {"lgpl-3"}
    assert set(index.find(words_of(f"{lesser}. {'Other words. ' * 10} {general}"))) == {"lgpl-3", "gpl-3"}


def test_template_filters_lose_no_match():
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(14)]
    templates = {f"t{i}": " ".join(rng.sample(vocabulary, 6)) for i in range(8)}
    index = TemplateIndex(templates, {w.encode(): rng.randrange(9) for w in vocabulary}, 0.8)
    for _ in range(500):
        block = {w.encode() for w in rng.sample(vocabulary, rng.randrange(12))}
        sets = {label: set(words_of(text)) for label, text in templates.items()}
        assert set(index.matches(block)) == {label for label, words in sets.items() if len(words & block) >= 5}


PAGE = """<html><head><title>T</title><script>a("<p>no</p>")</script></head><body><header>Site</header><nav><a>Menu</a></nav>
<div class="{container}"><h1>Head &amp; line</h1><p>First   <b>bold</b>
text {n}</p><p class="ad">Buy<p>Second &eacute;<br>line<div class="comments"><p>Nice!</div></div><footer>&copy;</footer></body></html>"""


def test_pages_give_their_article_only(spark):
    rows = [(n, "https://a.example/x", PAGE.format(container=f"post post-{n}", n=n)) for n in range(4)]
    rows += [(9, None, None), (10, "https://a.example/y", "<p>Other page"), (11, "https://b.example", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: r for r in extract_pages(pages).collect()}
    assert found[2].text == "Head & line\nFirst bold text 2\nSecond é line" and found[2].n_chars == len(found[2].text)
    assert (found[9].text, found[10].text, found[11].text) == ("", "Other page", "")
    assert extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", [
    'div class="content has-sidebar"', 'div class="no-comments"', 'div id="with-header"', 'div class="sidebar"', "form action='/'", "header"])
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_elements_around_the_article_stay(wrapper, article):
    html = (f"<body><nav>Menu</nav><{wrapper}><{article}><h1>Head</h1><p>Some text of the article.</p></{article}>"
            f"<div class='comments-area'><p>{'A long comment. ' * 20}</p></div><div class='ad-slot'>Buy</div></{wrapper.split()[0]}>"
            "<div class='site-footer'><p>Imprint</p></div></body>")
    assert main_text(html, None) == "Head\nSome text of the article."


def test_sentences_go_on_behind_dropped_words():
    html = "<article><p>One <span class='ad'>Buy</span>sentence.</p><table><tr><td>a</td><td>b</td></tr></table></article>"
    assert main_text(html, None) == "One sentence.\na b"


@pytest.mark.parametrize("article", ["article", "main", "div class='post'"])
def test_headline_and_captions_beside_the_body_stay(article):
    body = "".join(f"<p>{'Words of the body. ' * 20}</p>" for _ in range(5))
    html = (f"<html><body><div class='page'><nav>Menu</nav><{article}><h1>Head</h1><div class='lead'>Lead</div><div class='body'>{body}</div>"
            f"<div class='caption'>Caption</div><div class='comments'>Nice!</div></{article.split()[0]}><div>Imprint</div></div></body></html>")
    lines = main_text(html, None).split("\n")
    assert lines[:2] == ["Head", "Lead"] and len(lines) == 8 and lines[-1] == "Caption"


def test_word_pattern_agrees_with_licence_words():
    text = "Ünder the_MIT-license²!\x0b7x"
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    assert [w.decode() for w in words_of(text)] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

"""Mixing, outlier rules, leaks and page texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streakwise.llm import curriculum, decontamination, outliers
from streakwise.llm.html_text import extract_text, main_text
from streakwise.llm.text_statistics import with_word_statistics
from tests.llm.conftest import words_of


def test_word_statistics(documents, texts):
    for row in with_word_statistics(documents).collect():
        text, words = texts[row.doc_id] or "", words_of(texts[row.doc_id])
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {at + k for at in range(len(words) - 2) if runs[tuple(words[at : at + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected, row.doc_id


def test_outliers_are_rejected(spark):
    rng = random.Random(2)
    plain = lambda: " ".join("abcdefgh"[: rng.randint(2, 8)] + str(rng.randint(0, 999)) for _ in range(rng.randint(60, 300)))
    rows = [(i, plain(), "en", "web") for i in range(300)]
    rows += [(300 + i, plain().replace(" ", "### "), "en", "web") for i in range(10)]
    rows += [(400, None, None, None), (401, "short", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    measured = with_word_statistics(docs).withColumn("base_failed", F.col("n_words") < 50)
    kept = {r.doc_id: r.kept for r in outliers.reject_outliers(measured).collect()}
    assert len(kept) == len(rows)
    assert {i for i, own in kept.items() if not own} == {*range(300, 310), 400, 401}
    assert outliers.reject_outliers(measured.limit(0)).count() == 0


def test_small_sources_and_languages_are_judged_by_all_documents(spark):
    rng = random.Random(4)
    plain = lambda: " ".join("abcdefgh"[: rng.randint(2, 8)] + str(rng.randint(0, 999)) for _ in range(rng.randint(60, 300)))
    junk = lambda: plain().replace(" ", "### ")
    rows = [(i, plain(), "en", "web") for i in range(300)]
    rows += [(300, junk(), "en", "one"), (301, plain(), "en", None), (302, junk(), "en", None), (303, junk(), "en", None)]
    rows += [(310, junk(), "fr", "web"), (311, junk(), None, None), (312, plain(), None, "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    measured = with_word_statistics(docs).withColumn("base_failed", F.col("n_words") < 50)
    kept = {r.doc_id: r.kept for r in outliers.reject_outliers(measured).collect()}
    assert len(kept) == len(rows)
    assert {i for i, own in kept.items() if not own} == {300, 302, 303, 310, 311}


def test_mix_reaches_its_targets(documents, no_documents):
    rows = curriculum.mix(documents).collect()
    total = sum(r.size for r in rows)
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        assert r.target <= 2 * r.source_size + 1e-6
        assert (r.position is None) == (r.taken == 0) and 0 <= (r.position or 0) <= 1
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())
    placed = [r.position for r in rows if r.position is not None]
    assert placed == sorted(placed)
    again = {(r.doc_id, r.taken, r.position) for r in curriculum.mix(documents.repartition(3)).collect()}
    assert again == {(r.doc_id, r.taken, r.position) for r in rows}
    assert curriculum.mix(no_documents).count() == 0


def test_leaks_are_found_when_edited(spark, documents, no_documents):
    items = {i: [f"q{i}x{k}" for k in range(20)] for i in range(3)} | {3: ["tiny", "item"]}
    edited = [*items[1][:6], "new", *items[1][7:12], *items[1][13:]]
    rows = [(1, " ".join(["pre", *items[0], "post"])), (2, " ".join([*["w"] * 50, *edited])), (3, "none of it"), (4, None)]
    rows += [(5, " ".join(items[2][:5])), (6, "a Tiny item here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame([*((i, " ".join(own)) for i, own in items.items()), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, table).collect()}
    assert set(found) == {(1, 0), (2, 1), (6, 3)}
    assert found[1, 0] == 1 and 0.7 < found[2, 1] < 1
    assert decontamination.find_leaks(no_documents, table).count() == 0
    assert decontamination.find_leaks(docs, table.limit(0)).count() == 0


def test_leaks_are_found_with_few_words_left_in_a_row(spark):
    """Every fourth, fifth or sixth word is changed, and other documents hold phrases of the items."""
    items = {i: [f"q{i}x{k}" for k in range(18 + 6 * i)] for i in range(4)}
    changed = {i: [w if (k + 1) % (4 + i % 3) else f"new{k}" for k, w in enumerate(own)] for i, own in items.items()}
    rows = [(i, " ".join(["pre", *own, "post"])) for i, own in changed.items()]
    rows += [(10 + i, " ".join(own)) for i, own in items.items()]
    rows += [(100 + k, " ".join(["some", *items[k % 4][:4], "other"])) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(own)) for i, own in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, table).collect()}
    assert found == {(i, i) for i in items} | {(10 + i, i) for i in items}


def test_page_texts(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a href=x>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies for the good of all of us and that is it for now, dear reader.</div>"
        "<article><h1>A  title</h1><p>Fish &amp;\n chips<br>for all<p>End</article><section id=comments><p>I like it</section></body>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p>")], "page_id long, url string, html string")
    got = [(r.page_id, r.text, r.n_chars) for r in extract_text(rows).collect()]
    assert got == [(1, "A title\nFish & chips for all\nEnd", 32), (2, "", 0), (3, "", 0), (4, "", 0)]
    prose = "It was the best of times and it was the worst of times, and that is all there is to say of it."
    assert main_text(f"<ul><li><a>Home</a></ul><h2>Short</h2><p>{prose}</p><p>{prose}</p><div><a>More</a></div>") == f"Short\n{prose}\n{prose}"


# Made-up pages for the test: an English, a Russian and a Chinese paragraph.
PARAGRAPHS = {
    "en": "The house of the man is on the hill and it was built by his father for the family in that year. ",
    "ru": "Дом этого человека стоит на холме, и его построил отец семьи в том году, когда была война. ",
    "zh": "这座房子坐落在山上，是他的父亲在那一年为家人建造的，当时战争刚刚结束。",
}


@pytest.mark.parametrize("language", list(PARAGRAPHS))
@pytest.mark.parametrize("article", [True, False])
@pytest.mark.parametrize(
    "frame",
    ["", 'class="overflow-hidden"', 'class="no-sidebar"', 'id="search-results-page"', 'aria-hidden="false"', 'class="sidebar wide"'],
)
def test_frames_and_languages_do_not_lose_the_text(language, article, frame):
    text = PARAGRAPHS[language] * 2
    inner = f"<h1>Title</h1><p>{text}</p><p>{text}</p>"
    inner = f"<article>{inner}</article>" if article else inner
    page = (
        f"<body><nav><a href=x>Home</a></nav><div {frame}>{inner}"
        f'<div class="comments-area"><article><p>{text} spam</p></article></div></div>'
        f'<div class="site-footer"><p>{text} legal</p></div><p hidden>{text} gone</p></body>'.replace("<p hidden", "<div hidden><p")
    )
    assert main_text(page) == "\n".join(["Title", text.strip(), text.strip()])


def test_short_blocks_follow_their_nearest_neighbour():
    text, links = PARAGRAPHS["en"], "<p><a href=x>" + "More of these " * 8 + "</a></p>"
    page = f"<body>{links}<p>Near links</p><div><p>lorem</p></div>{links}<h2>Heading</h2><p>{text}</p><p>Caption</p><p>{text}</p></body>"
    assert main_text(page).split("\n") == ["Heading", text.strip(), "Caption", text.strip()]


def test_links_in_an_article_follow_the_text_around_them():
    text, menu = PARAGRAPHS["en"], "<ul><li><a href=x>One</a></li><li><a href=x>Two</a></li></ul>"
    title = "<h1><a href=x>Linked title</a></h1>"
    assert main_text(f"<article>{title}<p>{text}</p><p>Short</p>{menu}</article>").split("\n") == ["Linked title", text.strip(), "Short"]
    assert main_text(f"<article>{title}<p>Short</p></article>") == "Linked title\nShort"
    near_menu = f"<article><p>{text}</p><p>Short</p><p>More</p><p><a href=x>Offer</a></p><p>Ad</p>{menu}</article>"
    assert main_text(near_menu).split("\n") == [text.strip(), "Short", "More", "Ad"]

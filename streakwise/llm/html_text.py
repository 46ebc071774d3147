"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block elements. Blocks in parts whose element,
role, id or class says that they are menus, adverts, notices, comments and the
like are out. The first pass judges each other block by itself: blocks made of
links are out, and long ones are in if enough of their words are common words;
on pages in a language without listed common words, length is enough. Short
blocks stay open. In the second pass each open block takes the label of its
nearest decided neighbour, of two as near that of the next, as a heading does.

If a page has an article element with text, only its blocks are judged, and all
of them that are text are in. Of its blocks made of links, those in a row are a
menu; a single one, such as a linked title, is open and takes the label of its
nearest decided neighbour like any other. A class may call the frame of a whole page a
sidebar or a search page, so such a name does not count for an article in that
part, nor if the page would be left without text.

Defined results: null and empty pages, and pages without main text, give an
empty text. Character references are decoded, white space within a block
becomes one space, and blocks are joined by line breaks. Pages are independent
of each other, so repeated rows give repeated results.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from streakwise.llm.words import text_slices

# Common words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to a in is that for it on with as was be by are this from at or an not have he she they you which "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an "
    "le la les de et un une des que qui dans pour du sur par est pas au plus ne ce il elle "
    "el los las y en que del se por con para una su al lo como más o pero sus".split()
)
LONG = 70  # characters from which a block is judged by its words
STOP_SHARE = 0.2  # of the words of a long block
LINK_SHARE = 0.5  # of the characters of a block

_PARTS_OUT = "nav footer aside form menu dialog select button iframe object svg canvas".split()
# Names of parts that are no main text, alone or as the last word of a class, as in "site-footer".
_NAMES_OUT = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "newsletter subscribe breadcrumb breadcrumbs footer share sharing social signup skip contentinfo "
    "comment comments disqus respond replies related recommended".split()
)
# Those of parts that are no main text either, but are also given to the frame of a whole page.
_FRAMES_OUT = frozenset("sidebar menu nav navbar navigation notice popup modal login widget toolbar complementary search alert".split())
# Words after a name that do not change what it says, and words before it that do.
_ENDINGS = frozenset("area bar block body box container content inner item left list link links right section top wrap wrapper".split())
_DENIALS = frozenset("has is no not show with without".split())

_CONTAINERS = frozenset(
    "div section article main header table tbody tr td th ul ol dl figure fieldset details".split() + _PARTS_OUT
)
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote hr address figcaption summary body html head".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)

_IN, _FRAME_OUT, _OUT = range(3)


class Block(NamedTuple):
    text: str
    linked: int  # characters within links
    out: int  # whether it is within a part that is no main text, for certain or unless it frames the page
    article: bool  # within an article


def blocks(page: str) -> Iterator[Block]:
    """The blocks of a page that have text, in page order."""
    open_parts: list[tuple[str, int, bool]] = []  # element, whether it is out, whether it is in an article
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> Iterator[Block]:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, out, article = open_parts[-1] if open_parts else ("", _IN, False)
            yield Block(text, linked, out, article)
        pieces.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(page[at : found.start()])
            linked += (found.start() - at) * in_link
        at = found.end()
        if not found[3]:
            continue
        name, ends = found[3].lower(), bool(found[2])
        if name == "a":
            in_link = not ends
        elif name == "br":
            pieces.append(" ")
        if name not in _BLOCKS:
            continue
        yield from close()
        if name not in _CONTAINERS:
            continue
        if not ends:
            _, out, article = open_parts[-1] if open_parts else ("", _IN, False)
            own = name in ("article", "main")
            if own and out == _FRAME_OUT:
                out = _IN
            open_parts.append((name, max(out, _part_out(name, found[4], article)), article or own))
        elif any(name == part for part, _, _ in open_parts):
            while open_parts.pop()[0] != name:
                pass
    pieces.append(page[at:])
    yield from close()


def _part_out(name: str, attributes: str, article: bool) -> int:
    """Whether an element opens a part that is no main text."""
    if name in _PARTS_OUT or (name == "header" and not article):
        return _OUT
    given = {found[1].lower(): found[2] or found[3] or found[4] or "" for found in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in given or given.get("aria-hidden", "").lower() == "true" or _NO_DISPLAY.search(given.get("style", "")):
        return _OUT
    out = _IN
    for label in " ".join(given.get(key, "") for key in ("class", "id", "role")).lower().split():
        words = [word for word in re.split(r"[^a-z]+", label) if word]
        while len(words) > 1 and words[-1] in _ENDINGS:
            words.pop()
        if label == "hidden" or (words and words[-1] in _NAMES_OUT and _DENIALS.isdisjoint(words)):
            return _OUT
        if words and words[-1] in _FRAMES_OUT and _DENIALS.isdisjoint(words):
            out = _FRAME_OUT
    return out


def _made_of_links(block: Block) -> bool:
    return block.linked > LINK_SHARE * len(block.text)


def _is_long(text: str) -> bool:
    # A character of a script without letter case and spaces stands for about two or three letters.
    return len(text) >= LONG or (text.count(" ") < len(text) / 20 and not text.isascii() and 3 * len(text) >= LONG)


def _common_words(text: str) -> float:
    """The share of common words among all words."""
    words = [word.strip(".,;:!?\"'()#*$%&") for word in text.lower().split()]
    return sum(word in STOP_WORDS for word in words) / max(1, len(words))


def judged(found: list[Block]) -> list[bool | None]:
    """First pass: whether each block is main text, None where it can't be told."""
    long = [block.text for block in found if _is_long(block.text) and not _made_of_links(block)]
    listed = _common_words(" ".join(long)) >= STOP_SHARE / 2
    labels: list[bool | None] = []
    for block in found:
        if _made_of_links(block):
            labels.append(False)
        elif not _is_long(block.text):
            labels.append(None)
        else:
            labels.append(not listed or _common_words(block.text) >= STOP_SHARE)
    return labels


def settled(labels: list[bool | None]) -> list[bool]:
    """Second pass: open blocks take the label of the nearest decided one, of two as near the next."""
    far = len(labels) + 1

    def distances(labels: Iterable[bool | None]) -> list[tuple[int, bool]]:
        near, found = (far, False), []
        for label in labels:
            near = (near[0] + 1, near[1]) if label is None else (0, label)
            found.append(near)
        return found

    before, after = distances(labels), reversed(distances(reversed(labels)))
    return [(one if one[0] < other[0] else other)[1] for one, other in zip(before, after, strict=True)]


def main_text(page: str | None) -> str:
    """The page's main text, a line for each block."""
    found = list(blocks(page or ""))
    article = [block for block in found if block.article and block.out == _IN]
    links = [_made_of_links(block) for block in article]
    if not all(links):
        menus = [own and (before or after) for before, own, after in zip([False, *links[:-1]], links, [*links[1:], False], strict=True)]
        # Inside an article a low share of common words is no reason to drop a block, only not to decide by it.
        labels = [False if menu else label or None for menu, label in zip(menus, judged(article), strict=True)]
        if not any(labels):
            labels = [False if menu else None if link else True for menu, link in zip(menus, links, strict=True)]
        kept = settled(labels)
        return "\n".join(block.text for block, link, stays in zip(article, links, kept, strict=True) if stays or not link)
    for allowed in (_IN, _FRAME_OUT):
        first = iter(judged([block for block in found if block.out <= allowed]))
        labels = settled([next(first) if block.out <= allowed else False for block in found])
        texts = [block.text for block, stays in zip(found, labels, strict=True) if stays]
        if texts:
            return "\n".join(texts)
    return ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by its main ``text`` and ``n_chars``."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
            rest = [name for name in batch.schema.names if name != "html"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in rest), texts, pc.utf8_length(texts).cast(pa.int64())],
                [*rest, "text", "n_chars"],
            )

    given = pages.drop("text", "n_chars")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in given.schema if f.name != "html")
    return given.mapInArrow(extract, f"{fields}text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))

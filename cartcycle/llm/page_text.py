"""The main text of web pages, by templates deduced from each host's pages.

Pages of one host come from a few templates. What a template prints, be it an
element or a phrase, occurs equally often on the same pages as the elements
around it; what an author wrote does not. So for every element path and every
block of text, the number of times it occurs on each page of the host is summed
up in one checksum. Equal checksums make an equivalence class, and a text in the
class of an element belongs to the template, if the text around it differs from
page to page: an article at several addresses is no template. The other texts
fill its slots: together they are the article, wherever on the page they stand.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcycle.llm.frames import slices, stored

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?>[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?/a-z][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr label".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold others; blocks like paragraphs and headings are no such containers.
CONTAINERS = set("html body div main article section table td".split())
ASIDE = set("head nav footer header aside button select dialog menu".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement sponsored banner promo cookie cookies consent notice alert popup modal newsletter subscribe"
    " share social comment comments sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead related pagination".split()
)
ARTICLE_NAMES = set("article post entry content story".split())
#: Parts of an article's own name that make it an aside all the same.
ABOUT_ARTICLE = set("ad ads advert advertisement sponsored newsletter subscribe share social comment comments related".split())
#: Words that say nothing about what an element holds.
PLAIN_NAMES = set("area bar block bottom box container inner item items left link links list main outer page panel reader right section site top user widget wrap wrapper".split())
#: Elements that hold the article; a name like right-sidebar tells how they are laid out, not what they are.
WHOLE = set("html body main article".split())
#: Names like has-sidebar or nav-open tell the state of something else.
STATE = re.compile(r"(?:has|with|without|no)[-_]|.*[-_]open$")


@dataclass(frozen=True)
class Block:
    within: tuple[str, ...]  # the containers, outermost first
    text: str


@dataclass(frozen=True)
class Element:
    name: str
    aside: bool
    in_article: bool
    form: int | None  # the outermost form around it
    within: tuple[str, ...]


def _named_aside(words: list[str], in_article: bool) -> bool:
    """Whether class names or ids are those of menus, notices, adverts, comments or the like.

    In an article, a name counts only if nothing in it tells otherwise: a section ``notice-period`` is text.
    """
    for word in words:
        parts = re.split(r"[-_]+", word)
        if parts[0] in ARTICLE_NAMES:
            found = bool(ABOUT_ARTICLE.intersection(parts))
        else:
            found = bool(ASIDE_NAMES.intersection(parts)) and not (in_article and set(parts) - ASIDE_NAMES - PLAIN_NAMES)
        if found and not STATE.match(word):
            return True
    return False


def _inside(outer: Element, name: str, attributes: str, place: int) -> Element:
    words = " ".join("".join(found) for found in NAMED.findall(attributes)).lower().split() if attributes else []
    aside = outer.aside or name in ASIDE and not (name == "header" and outer.in_article)
    aside = aside or name not in WHOLE and _named_aside(words, outer.in_article)
    in_article = outer.in_article or name in ("article", "main") or not ARTICLE_NAMES.isdisjoint(words)
    form = place if name == "form" and outer.form is None else outer.form
    within = outer.within
    if name in CONTAINERS:
        within = (*within, f"{name}.{words[0]}" if words else name)
    return Element(name, aside, in_article, form, within)


def blocks(page: str | None) -> list[Block]:
    """The texts between block elements, without what stands aside; white space is one space.

    Forms stand aside too, but for one that holds more text than the rest of the page: it is wrapped around the article.
    """
    found: list[tuple[int | None, Block]] = []
    text: list[str] = []
    open_ = [Element("", False, False, None, ())]
    after, page = 0, page or ""

    def close() -> None:
        if text:
            words = " ".join(entities.unescape("".join(text)).split())
            text.clear()
            if words and not open_[-1].aside:
                found.append((open_[-1].form, Block(open_[-1].within, words)))

    for m in MARKUP.finditer(page):
        if m.start() > after:
            text.append(page[after : m.start()])
        after = m.end()
        name = (m["name"] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in INLINE or name in EMPTY - {"hr"}:
            continue
        close()
        if m["end"]:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].name == name), None)
            if depth is not None:
                del open_[depth:]
            continue
        if name in ("p", "li", "tr", "td", "option") and open_[-1].name in (name, "p"):
            open_.pop()
        if name != "hr":
            open_.append(_inside(open_[-1], name, m["attributes"], m.start()))
    text.append(page[after:])
    close()
    sizes: Counter[int | None] = Counter()
    for form, block in found:
        sizes[form] += len(block.text)
    return [block for form, block in found if form is None or 2 * sizes[form] > sizes.total()]


def token(within: tuple[str, ...], text: str) -> int:
    return xxhash.xxh64_intdigest("\0".join([*within, "", text])) - (1 << 63)


def host_of(url: str) -> str:
    """SQL for the host of an address; pages without one share the empty host."""
    return rf"lower(coalesce(regexp_extract({url}, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1), ''))"


def templates(pages: DataFrame, least_pages: int = 3, least_share: float = 0.005) -> DataFrame:
    """For each host of ``pages`` (host, page_key, html): the template's texts.

    Returns host and fixed (hashes of texts with their paths). A text counts as
    printed by the template if ``least_pages`` pages have it and ``least_share``
    of the host's pages. So however many pages a host has, its list is no longer
    than ``1 / least_share`` times the blocks of an average page.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = []
            for host, key, page in zip(*(c.to_pylist() for c in batch.columns)):
                texts, paths = Counter(), {""}
                for b in blocks(page):
                    texts[b] += 1
                    paths.update("/".join(b.within[:depth]) for depth in range(len(b.within) + 1))
                # The longest text beside it tells whether the pages of a text are different ones.
                longest = [*sorted({b.text for b in texts}, key=lambda t: (-len(t), t))[:2], "", ""]
                beside = {t: xxhash.xxh64_intdigest(longest[t == longest[0]]) - (1 << 63) for t in {b.text for b in texts}}
                rows += [(host, key, token(b.within, b.text), False, n, beside[b.text]) for b, n in texts.items()]
                rows += [(host, key, token((p,), ""), True, 1, 0) for p in paths]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()))],
                names=["host", "page_key", "token", "element", "n", "beside"],
            )

    met = pages.select("host", "page_key", "html").mapInArrow(count, "host string, page_key long, token long, element boolean, n long, beside long")
    vector = F.sum((F.xxhash64("page_key", "n").bitwiseAND((1 << 52) - 1)).cast("decimal(20,0)"))
    differs = (F.min("beside") != F.max("beside")).alias("differs")
    tokens = met.groupBy("host", "token", "element").agg(F.count("*").alias("pages"), vector.alias("vector"), differs)
    tokens = stored(tokens.where(F.col("pages") >= least_pages), "page_tokens")
    every = tokens.where(F.col("element") & (F.col("token") == token(("",), ""))).select("host", F.col("pages").alias("all_pages"))
    classes = tokens.where("element").select("host", "pages", "vector").distinct()
    texts = tokens.where("NOT element AND differs").join(every, "host").where(F.col("pages") >= F.col("all_pages") * least_share)
    return texts.join(classes, ["host", "pages", "vector"], "left_semi").groupBy("host").agg(F.collect_list("token").alias("fixed"))


def main_text(page: str | None, fixed: list[int] | None) -> str:
    """All blocks of the page but the template's texts; a page that has nothing else keeps them."""
    found = blocks(page)
    printed = set(fixed or ())
    own = [b.text for b in found if token(b.within, b.text) not in printed] if printed else []
    return " ".join(own or [b.text for b in found])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article on each page of ``pages`` (page_id, url, html): page_id, url, text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out. Blocks follow in page order, joined by a space. A null
    or empty page has an empty text; a page without a url is compared with the
    others that lack one. Repeated rows are answered as often as they occur.
    """
    pages = pages.select("page_id", "url", "html").withColumn("host", F.expr(host_of("url")))
    known = stored(templates(pages.withColumn("page_key", F.xxhash64("page_id", "url", "html"))), "page_templates")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(*row) for row in zip(*(batch.column(k).to_pylist() for k in (2, 3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    joined = pages.join(known, "host", "left").select("page_id", "url", "html", "fixed")
    return joined.mapInArrow(extract, "page_id long, url string, text string")

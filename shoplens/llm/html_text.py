"""Main text of web pages through wrappers inferred for each template of a host.

The pages of a host come from a few templates, told apart by the slots they share.  A page is read as a stream of text
slots, each named by the elements around it.  Streams of the same template are
aligned one after the other into a union-free regular expression: slots that
repeat in place become a repeated group, and slots that some pages lack become
optional.  The wrapper then tells which of the host's slots hold the article, and
every page's text is read through it.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterable
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Streams of one host are merged in so many parts first, so that no task gets a whole large host.
PARTS = 32

#: A comment, declaration or tag.  Quotes count after ``=`` alone.  What is not closed goes on to the end of the
#: page, as in browsers; so each character is read once, however broken the page is.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|</?([a-zA-Z][\w:-]*+)"
                   r"((?:[^=>]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(?:>|\Z)", re.S)
#: Elements whose content is no markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var".split())
#: Elements without text that may stand inside a word or line.
UNBROKEN = {"img", "wbr", "picture", "source"}
#: Elements nested deeper than this count as part of the one at this depth, unless they hold no article text.
MAX_DEPTH = 100
#: Elements, roles and words in class or id that mark what is no article text.
OUTSIDE_TAGS = set("head nav footer aside form button select option menu dialog svg canvas object "
                   "audio video".split()) | RAW
OUTSIDE_NAMES = set(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disqus footer header login masthead menu nav navbar navigation newsletter notice "
    "notices pagination pager popup promo promoted promotion related reply replies respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget alert".split())
MAIN = {"article", "main"}
#: Elements that text is written in, unlike a bare line in a box.
CONTENT = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption".split())
#: Beginnings of class names that tell the topic of a text, not what the element is for.
TOPICS = ("category-", "tag-")
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class Open(NamedTuple):
    """An open element: its path without inline elements, and where the nearest block stands among the open ones."""

    tag: str
    name: str
    path: str
    depth: int
    block: int


class Slot(NamedTuple):
    """A place for text in a wrapper: its elements, and how it occurs."""

    path: str
    repeated: bool
    optional: bool
    chars: int


def _names_no_article(value: str) -> bool:
    """Whether a class, id or role is that of a menu, notice, advert or the like."""
    for name in value.strip("\"'").lower().split():
        if name.startswith(TOPICS):
            continue
        words = re.findall(r"[a-z]+", name)
        if words and words[0] not in ("has", "with", "no") and (
                words[0] in OUTSIDE_NAMES or words[-1] in OUTSIDE_NAMES - {"header"}
                or (words[-1] == "header" and words[0] in ("site", "page", "top"))):
            return True
    return False


@lru_cache(maxsize=10_000)
def _element(tag: str, attributes: str, nested: bool = False) -> str:
    """An element's name in a path: its tag, its class and id words, and ``!`` if text in it is no article.

    An article is one whatever its class, unless it is ``nested`` in another, as comments are.
    """
    values = [value for _, value in ATTRIBUTE.findall(attributes)]
    named = tag not in ("html", "body", "main") and (tag != "article" or nested)
    outside = tag in OUTSIDE_TAGS or (named and any(map(_names_no_article, values)))
    return ("!" if outside else "") + ".".join([tag, *re.findall(r"[a-z]+", " ".join(values).lower())])


def text_slots(page: str) -> list[tuple[str, str]]:
    """``(path, text)`` of every block of text, in page order, references decoded, space collapsed."""
    stack = [Open("", "", "", 0, 0)]
    opened: Counter = Counter()
    blocks: list[tuple[str, str]] = []
    held: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            blocks.append((stack[-1].path, text))
        held.clear()

    def close_elements(first: int) -> None:
        opened.subtract(element.tag for element in stack[first:])
        del stack[first:]

    at = 0
    while at < len(page):
        token = TOKEN.search(page, at)
        held.append(page[at:token.start() if token else len(page)])
        if not token:
            break
        at = token.end()
        tag = (token[1] or "").lower()
        if not tag or tag in UNBROKEN:
            continue
        closing = token[0][1] == "/"
        name = tag if closing else _element(tag, token[2], tag == "article" and opened[tag] > 0)
        if tag not in INLINE or name[0] == "!" or (closing and stack[-1].tag == tag and stack[-1].name[0] == "!"):
            close_block()
        if closing:
            if opened[tag] > 0:
                first = len(stack) - 1
                while stack[first].tag != tag:
                    first -= 1
                close_elements(first)
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not token[0].endswith("/>"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):  # their end tags may be left out
                if stack[stack[-1].block].tag == tag:
                    close_elements(stack[-1].block)
            stack.append(_within(stack[-1], len(stack), tag, name))
            opened[tag] += 1
    close_block()
    return _with_main_element(blocks)


def _with_main_element(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The blocks, without the mark of elements that only their class puts outside but that hold the page.

    Such an element has most of the page's text and a main heading or an article
    in it; long comments or side bars have the first alone.
    """
    chars: Counter = Counter()
    headed = set()
    total = 0
    for path, text in blocks:
        parts = path.split("/")
        if any(p[:1] == "!" and p[1:].split(".")[0] in OUTSIDE_TAGS for p in parts):
            continue
        total += len(text)
        for i, part in enumerate(parts):
            if part[:1] == "!":
                element = "/".join(parts[:i + 1])
                chars[element] += len(text)
                if any(p.split(".")[0] in ("h1", *MAIN) for p in parts[i + 1:]):
                    headed.add(element)
    for element in sorted((e for e in headed if 2 * chars[e] > total), key=len, reverse=True):
        before, _, name = element.rpartition("!")
        blocks = [(before + name + path[len(element):] if f"{path}/".startswith(f"{element}/") else path, text)
                  for path, text in blocks]
    return blocks


def _within(parent: Open, place: int, tag: str, name: str) -> Open:
    """The element as opened in ``parent``, at its ``place`` among the open ones."""
    block = parent.block if tag in INLINE else place
    if tag in INLINE and name[0] != "!":
        return Open(tag, name, parent.path, parent.depth, block)
    if parent.depth >= MAX_DEPTH and (name[0] != "!" or parent.path.rpartition("/")[2][:1] == "!"):
        return Open(tag, name, parent.path, parent.depth, block)
    return Open(tag, name, f"{parent.path}/{name}" if parent.path else name, parent.depth + 1, block)


def fold(slots: list[Slot]) -> list[Slot]:
    """Neighbours with the same path, and repeated pairs of paths, as repeated slots."""
    folded: list[Slot] = []
    for slot in slots:
        for back in (1, 2):
            if len(folded) >= back and folded[-back].path == slot.path:
                old = folded[-back]
                folded[-back] = Slot(slot.path, True, old.optional or slot.optional, old.chars + slot.chars)
                break
        else:
            folded.append(slot)
    return folded


def align(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """One wrapper that matches whatever either matches: slots of one side alone become optional."""
    steps = SequenceMatcher(None, [s.path for s in wrapper], [s.path for s in other], autojunk=False)
    merged: list[Slot] = []
    for what, a, b, c, d in steps.get_opcodes():
        if what == "equal":
            merged += [Slot(x.path, x.repeated or y.repeated, x.optional or y.optional, x.chars + y.chars)
                       for x, y in zip(wrapper[a:b], other[c:d])]
        else:
            merged += [s._replace(optional=True) for s in (*wrapper[a:b], *other[c:d])]
    return fold(merged)


def _inside(path: str) -> bool:
    """Whether text at this path can belong to an article."""
    return "!" not in _after_main(path)


def _tags(path: str) -> list[str]:
    return [part.split(".")[0] for part in path.split("/")]


def article_paths(wrapper: list[Slot]) -> set[str]:
    """Paths of the slots that hold the article.

    Text in menus, notices and the like is out.  Of the rest, what stands in an
    article or main element counts if there is any; else the element that holds
    most of the template's text next to or below each other, and the paragraphs,
    lists, tables and headings of the elements beside it.  Main headings always count.
    """
    inside = [s for s in wrapper if _inside(s.path)]
    titles = {s.path for s in inside if "h1" in _tags(s.path)}
    named = {s.path for s in inside if MAIN.intersection(_tags(s.path))}
    if named:
        return named | titles
    chars: dict[str, int] = {}
    for slot in inside:
        holder = slot.path.rpartition("/")[0]
        chars[holder] = chars.get(holder, 0) + slot.chars
    holder = max(chars, key=lambda h: (chars[h], h), default="")
    around = holder.rpartition("/")[0]
    below = lambda path, element: not element or path == element or path.startswith(f"{element}/")
    return titles | {s.path for s in inside if below(s.path, holder) or (
        below(s.path, around) and CONTENT.intersection(_tags(s.path[len(around):].lstrip("/"))))}


class Templates:
    """The wrappers of a host's templates, and which of them a page belongs to.

    A page belongs to the template that has most of its slots outside menus and
    the like, if that is half of the page's or the template's at least.  Pages
    with an article or main element and pages without never share a template.
    """

    def __init__(self, wrappers: list[list[Slot]] = ()):
        self.wrappers: list[list[Slot]] = []
        self.sizes: list[int] = []
        self.holding: dict[tuple[bool, str], set[int]] = {}
        for wrapper in wrappers:
            self._put(len(self.wrappers), wrapper)

    @staticmethod
    def _keys(paths: Iterable[str]) -> set[tuple[bool, str]]:
        inside = {path for path in paths if _inside(path)}
        named = any(MAIN.intersection(_tags(path)) for path in inside)
        return {(named, path) for path in inside}

    def _put(self, number: int, wrapper: list[Slot]) -> None:
        keys = self._keys(s.path for s in wrapper)
        self.wrappers[number:number + 1] = [wrapper]
        self.sizes[number:number + 1] = [len(keys)]
        for key in keys:
            self.holding.setdefault(key, set()).add(number)

    def find(self, paths: Iterable[str]) -> int | None:
        keys = self._keys(paths)
        shared = Counter(number for key in keys for number in self.holding.get(key, ()))
        near = [(n / min(len(keys), self.sizes[i]), n, -i) for i, n in shared.items()
                if 2 * n >= min(len(keys), self.sizes[i])]
        return -max(near)[2] if near else None

    def add(self, wrapper: list[Slot]) -> None:
        """Align the wrapper with that of its template, or start a new one."""
        number = self.find(s.path for s in wrapper)
        if number is None:
            self._put(len(self.wrappers), wrapper)
        else:
            self._put(number, align(self.wrappers[number], wrapper))


@lru_cache(maxsize=100_000)
def _after_main(path: str) -> str:
    """The path, with the page's own header marked, and an article's header, which has its title, not."""
    parts = path.split("/")
    within = False
    for i, part in enumerate(parts):
        within = within or part.split(".")[0] in MAIN
        if part.split(".")[0] == "header" and not within:
            parts[i] = "!header"
    return "/".join(parts)


def _merge(encoded: list[str]) -> list[list[Slot]]:
    templates = Templates()
    for wrappers in sorted(encoded):
        for wrapper in json.loads(wrappers):
            if any(_inside(path) for path, *_ in wrapper):
                templates.add([Slot(*s) for s in wrapper])
    return templates.wrappers


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrappers``: the aligned slots of each template of every host of ``pages(host, html)``.

    Pages with the same slots are counted together where they are read.  The
    rest of a host is aligned in parts, and then the parts.
    """

    def streams(batches):
        import pyarrow as pa

        for batch in batches:
            chars: dict[tuple, Counter] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                slots = fold([Slot(path, False, False, len(text)) for path, text in text_slots(page.as_py() or "")])
                kind = (host, tuple((s.path, s.repeated) for s in slots))
                chars.setdefault(kind, Counter()).update({i: s.chars for i, s in enumerate(slots)})
            rows = [(host, json.dumps([[(path, repeated, False, total[i])
                                        for i, (path, repeated) in enumerate(slots)]]))
                    for (host, slots), total in chars.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["host", "wrappers"])

    def merge(table):
        import pyarrow as pa

        merged = json.dumps(_merge(table.column("wrappers").to_pylist()))
        return pa.table({"host": table.column("host")[:1], "wrappers": pa.array([merged])})

    schema = "host string, wrappers string"
    parts = (pages.mapInArrow(streams, schema)
             .withColumn("part", F.pmod(F.xxhash64("wrappers"), F.lit(PARTS)))
             .groupBy("host", "part").applyInArrow(merge, schema))
    return parts.groupBy("host").applyInArrow(merge, schema)


@lru_cache(maxsize=1_000)
def _stored_templates(wrappers: str) -> tuple[Templates, list[set[str]]]:
    templates = Templates([[Slot(*s) for s in wrapper] for wrapper in json.loads(wrappers)])
    return templates, [article_paths(wrapper) for wrapper in templates.wrappers]


def _article(blocks: list[tuple[str, str]], wrappers: str) -> str:
    """The page's text at its template's article slots, or at its own if it has none of those."""
    templates, articles = _stored_templates(wrappers)
    number = templates.find({path for path, _ in blocks})
    text = "" if number is None else " ".join(t for path, t in blocks if path in articles[number])
    if not text:
        own = article_paths([Slot(path, False, False, len(t)) for path, t in blocks])
        text = " ".join(t for path, t in blocks if path in own)
    return text


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    The text is that of the article's blocks, joined by blanks in page order,
    with character references decoded and white space collapsed.  Pages without
    an article, NULL and empty ones have an empty text.  Pages whose ``url`` is
    NULL or names no host are sorted into templates together.  Repeated rows stay repeated.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^:/?#]+)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = infer_wrappers(hosted.select("host", "html"))

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            texts = [_article(text_slots(page.as_py() or ""), wrappers.as_py())
                     for page, wrappers in zip(batch.column("html"), batch.column("wrappers"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return hosted.join(wrappers, "host").select("page_id", "url", "html", "wrappers").mapInArrow(
        read, "page_id long, url string, text string, n_chars long")

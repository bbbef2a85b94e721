"""Main text of web pages, by what the pages of a host have in common.

On each page, every container is scored by the running text in it, links left
out. The best one is widened to those around it as long as they add mostly such
text, and votes for its path of tags and classes, numbers left out. The
path with most votes on a host is where its pages keep their articles: each page
is extracted anew from there, or from its own best container where it has none.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.urls import host_and_path
from feedgate.operators.lookup import stored

_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
#: What may come next in a tag: its end, or an attribute's value in quotes.
_TAG_PART = re.compile(r">|=\s*([\"'])")
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that an opening tag of the same group ends.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
#: Elements that such an end doesn't reach over.
_HOLDS = set("article aside body div footer form header main nav section table ul ol dl blockquote".split())
#: The empty tag is the page itself, for text outside all elements.
_CONTAINERS = {"", "article", "main", "section", "div", "td", "body", "blockquote"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements without article text.
OTHER_TAGS = set("aside button dialog footer form head menu nav object select svg".split()) | _RAW_TEXT
#: First or last words of the class, id or role of elements without article text.
OTHER_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo recommended related search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Words that only say where or what such an element is. With any others, as in "ad-hoc-networks", its links decide.
PLAIN_NAMES = set(
    "area articles bar block body bottom box button buttons center column container content first fixed group header "
    "holder icons inline inner item items last left links list main outer page panel post posts primary reader right row "
    "secondary section site slot stories text thread top unit user wrap wrapper zone".split()
)

#: Running text of fewer characters may be a teaser.
PARAGRAPH = 100


@dataclass
class Node:
    """An open or closed element, and whether it is outside the article text.

    ``step`` is its part of the path of tags and classes. ``hinted`` elements have a name that may
    speak against them. Of all text in it, ``letters`` are counted, and those that aren't in links
    (``plain``); ``running`` is the plain text of the article kind.
    """

    tag: str
    step: str
    parent: Node | None
    other: bool
    hinted: bool
    header: bool
    link: bool
    #: The nearest element, itself included, that an opening tag may end or that stops it.
    near: Node | None = None
    score: float = 0.0
    running: int = 0
    plain: int = 0
    letters: int = 0

    def path(self) -> str:
        steps, node = [], self
        while node:
            steps.append(node.step)
            node = node.parent
        return "".join(f">{s}" for s in reversed(steps) if s)


@dataclass
class Page:
    """The text blocks of a page in order: element, text, and how much of it isn't in links."""

    blocks: list[tuple[Node, str, int]] = field(default_factory=list)
    #: All elements, parents before their children.
    nodes: list[Node] = field(default_factory=list)


def _names(attributes: str) -> tuple[str, bool, bool, bool]:
    """The first class without digits; whether any name surely or maybe is another element's, or a header's."""
    shown, other, hinted, header = "", False, False, False
    for match in _ATTRIBUTE.finditer(attributes):
        value = match[2] or match[3] or match[4] or ""
        for name in value.split():
            words = [w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()) if w]
            if words and words[0] not in {"has", "no", "with", "without"}:
                named = words[0] in OTHER_WORDS or words[-1] in OTHER_WORDS
                other |= named and PLAIN_NAMES.union(OTHER_WORDS).issuperset(words)
                hinted |= named
                header |= words[-1] == "header"
            if match[1].lower() == "class" and not shown:
                shown = "." + "-".join(words)
    return shown, other, hinted, header


def _markup(source: str) -> Iterator[tuple[int, int, str, str, str]]:
    """All markup in order: begin, end, "/" of closing tags, tag name (empty for comments) and attributes.

    Never goes back, so that broken markup takes no longer. A quote that isn't closed is an ordinary character.
    """
    at, unclosed = source.find("<"), set()
    while at >= 0:
        end, tag = at + 1, _TAG.match(source, at + 1)
        if source.startswith("<!--", at):
            close = source.find("-->", at + 4)
            end = close + 3 if close >= 0 else len(source)
            yield at, end, "", "", ""
        elif source.startswith(("<!", "<?"), at):
            end = source.find(">", at) + 1 or len(source)
            yield at, end, "", "", ""
        elif tag:
            end = tag.end()
            while (part := _TAG_PART.search(source, end)) and part[1]:
                close = -1 if part[1] in unclosed else source.find(part[1], part.end())
                if close < 0:
                    unclosed.add(part[1])
                end = close + 1 or part.end()
            if not part:
                return
            end = part.end()
            after = yield at, end, tag[1], tag[2].lower(), source[tag.end() : end - 1]
            end = after or end
        at = source.find("<", end)


def read_page(source: str) -> Page:
    """Parse a page, however broken: unknown ends are ignored, missing ones are assumed."""
    page = Page()
    node = Node("", "", None, False, False, False, False)
    page.nodes.append(node)
    text: list[str] = []
    is_open: Counter[str] = Counter()
    plain = end = 0

    def close_block() -> None:
        nonlocal plain
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            page.blocks.append((node, joined, min(plain, len(joined))))
        plain = 0

    def leave(upto: Node) -> None:
        nonlocal node
        while node is not upto:
            is_open[node.tag] -= 1
            node = node.parent

    markup = _markup(source)
    found = next(markup, None)
    while found:
        begin, after, closes, tag, attributes = found
        text.append(source[end:begin])
        plain += 0 if node.link else len(source[end:begin].strip())
        end, jump = after, None
        if tag == "br":
            text.append(" ")
        elif tag and tag not in _INLINE:
            close_block()
        if closes:
            if is_open[tag]:
                ended = node
                while ended.tag != tag:
                    ended = ended.parent
                if (ended.other or ended.hinted) and tag in _INLINE:
                    close_block()
                leave(ended.parent)
        elif tag in _RAW_TEXT:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, end)
            end = jump = closing.end() if closing else len(source)
        elif tag and tag not in _VOID:
            if tag in _ENDS or tag in _HOLDS:
                ended, near = _ENDS.get(tag, {"p"}), node.near
                while near and near.tag not in ended and near.tag not in _HOLDS:
                    near = near.parent.near
                if near and near.tag in ended:
                    leave(near.parent)
            shown, other, hinted, header = _names(attributes) if attributes else ("", False, False, False)
            whole = tag in {"html", "body", "article", "main"}
            other, hinted = other and not whole or tag in OTHER_TAGS, hinted and not whole
            if (other or hinted) and tag in _INLINE:
                close_block()
            node = Node(
                tag, "" if tag == "html" else tag + shown, node, node.other or other, hinted,
                tag not in _HEADINGS and (node.header or header or tag == "header"), node.link or tag == "a", node.near,
            )
            if tag in _ENDS or tag in _HOLDS:
                node.near = node
            is_open[tag] += 1
            page.nodes.append(node)
        try:
            found = markup.send(jump)
        except StopIteration:
            found = None
    text.append(source[end:])
    plain += 0 if node.link else len(source[end:].strip())
    close_block()
    _judge(page)
    return page


def _judge(page: Page) -> None:
    """Count what each element holds, and leave out those with a doubtful name that are mostly links."""
    for node, text, plain in page.blocks:
        node.plain += plain
        node.letters += len(text)
    for node in reversed(page.nodes[1:]):
        node.parent.plain += node.plain
        node.parent.letters += node.letters
    for node in page.nodes[1:]:
        node.other |= node.parent.other or node.hinted and 2 * node.plain <= node.letters
    for node, _, plain in page.blocks:
        if _counts(node):
            node.running += plain
    for node in reversed(page.nodes[1:]):
        node.parent.running += node.running


def _counts(node: Node) -> bool:
    return not node.other and not node.header


def best_container(page: Page) -> Node | None:
    """The container of the article.

    It is looked for from the one with most running text, where a block counts for
    its own, and half for each one further out.
    """
    for node, _, plain in page.blocks:
        if _counts(node):
            node.score += plain
    for node in reversed(page.nodes[1:]):
        node.parent.score += node.score / 2 if node.tag in _CONTAINERS else node.score
    # Of equal ones the innermost comes first.
    best = max((n for n in reversed(page.nodes) if n.tag in _CONTAINERS), key=lambda n: n.score)
    return _widened(best) if best.score else None


def _widened(best: Node) -> Node:
    """The outermost container up to which each adds mostly running text, such as a title or a lead.

    Containers that add none are passed over; what else they add counts against the next.
    """
    around = best.parent
    while around:
        added = around.running - best.running
        if around.tag in _CONTAINERS and added:
            if 2 * added <= around.letters - best.letters:
                break
            best = around
        around = around.parent
    return best


def _at_path(page: Page, path: str) -> list[Node]:
    """The outermost elements with this path that aren't left out."""
    steps = path.split(">")[1:]
    fits, found = {id(page.nodes[0]): 0}, []
    for node in page.nodes[1:]:
        depth = fits.get(id(node.parent))
        if depth is None:
            continue
        if not node.step:
            fits[id(node)] = depth
        elif node.step == steps[depth]:
            if depth + 1 < len(steps):
                fits[id(node)] = depth + 1
            elif not node.other:
                found.append(node)
    return found


def text_below(page: Page, path: str | None) -> str:
    """The article text in all elements with this path.

    A page without them has its article elsewhere, and so has one whose own best container holds at least
    a paragraph and twice as much running text: there, it is the text of that container.
    """
    best, roots = best_container(page), _at_path(page, path) if path else []
    if best and (not roots or best.running >= max(PARAGRAPH, 2 * sum(n.running for n in roots))):
        roots = [best]
    inside = {id(n) for n in roots}
    for node in page.nodes[1:]:
        if id(node.parent) in inside:
            inside.add(id(node))
    return " ".join(text for node, text, _ in page.blocks if id(node) in inside and _counts(node))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and the host's ``path`` of each row.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. A
    null or empty page has an empty text. Pages without a host vote together.
    Rows that repeat an id are extracted each. Of paths with equally many votes
    on a host, the longer one wins.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_container(read_page(source or "")) for source in batch.column("html").to_pylist()]
            paths = pa.array([node.path() if node else None for node in best], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("host"), paths], ["host", "path"])

    host, _ = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").where("path is not null")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    won = counted.groupBy(F.col("host").alias("voted_host")).agg(
        F.max_by("path", F.struct("votes", F.length("path"), "path")).alias("path")
    )
    # Once stored, the paths are known to be small, and the pages aren't shuffled for them.
    won = stored(won, "page_paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)
            texts = pa.array([text_below(read_page(source or ""), path) for source, path in sources], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), texts, batch.column("path")],
                ["page_id", "url", "text", "path"],
            )

    return (
        pages.join(won, pages.host == won.voted_host, "left")
        .select("page_id", "url", "html", "path")
        .mapInArrow(extract, "page_id long, url string, text string, path string")
    )

"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share a layout.  Each page names the container that holds most of
its running text, as a path of tags and classes; the host's pages vote, and the
text is then taken from the winning container of each page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from engagekit.llm.storage import stored
from engagekit.llm.words import blocks

# A comment, an element without readable text, a tag, or text.
TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b(?:.*?</(?P=raw)\s*>|.*)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)>"
    r"|<[!?][^>]*>|(?P<text>[^<]+|<)", re.I | re.S)
NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I | re.S)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("html body main article section div td".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
NOT_CONTENT = frozenset("head title nav footer aside button select dialog menu".split())
CONTROLS = frozenset("label legend".split())  # beside those that are never content
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ASIDE = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|menu|nav\w*|breadcrumbs?|"
          r"sidebar|side|footer|masthead|comments?|replies|respond|disqus|share|social|related|newsletter|subscribe|login|search)")
_PART = (r"(?:site|page|main|top|bottom|left|right|header|global|primary|secondary|mobile|posts?|articles?|list|section|box|bar|"
         r"widgets?|area|wrap|wrapper|container|content|inner|links?|buttons?|icons?|form|block|panel|signup|[0-9]+)")
NOT_CONTENT_NAME = re.compile(rf"(?:^|[\s_-]){_ASIDE}(?:$|[\s_-])", re.I)
# The same as a whole name, alone or with words for parts of a page: "related-posts", but not "related-work".
NOT_CONTENT_WHOLE_NAME = re.compile(rf"(?:{_PART}[_-]+)*+{_ASIDE}(?:[_-]+(?:{_ASIDE}|{_PART}))*+", re.I)
ENCLOSING = re.compile(r".*/(?:article|main)(?=[./]|$)[^/]*", re.S)  # a path up to its innermost article or main
NEARLY_ALL = 0.9
LEAST_SHARE = 0.2      # of the running text in a page's own best container


def _named_aside(tag: str, names: dict[str, str], within: bool) -> bool:
    """Whether an element's names say that it is not content.

    An id may be the anchor of a heading or section, so it must say so as a whole and does not
    count for headings.  Inside an article only whole classes and roles of containers count.
    """
    styles = f"{names.get('class', '')} {names.get('role', '')}"
    if within:
        return (tag in CONTAINERS or tag in ("ul", "ol")) and any(map(NOT_CONTENT_WHOLE_NAME.fullmatch, styles.split()))
    anchor = "" if tag in HEADINGS else names.get("id", "").strip()
    return bool(NOT_CONTENT_NAME.search(styles) or NOT_CONTENT_WHOLE_NAME.fullmatch(anchor))


def text_blocks(html: str) -> list[tuple[str, str, int]]:
    """The blocks of readable text of a page: container path, text, characters inside links.

    White space inside a block becomes one space.  Menus, footers, adverts, forms,
    comments and the like are left out, as is a page header outside the article.
    Of a form with most of the page's running text only the controls are left out.
    """
    found = list(_blocks_and_forms(html))
    sizes: dict[int, float] = {}
    for _, text, linked, form in found:
        sizes[form] = sizes.get(form, 0.0) + running_text(text, linked)
    most = sum(sizes.values()) / 2
    return [(path, text, linked) for path, text, linked, form in found if not form or sizes[form] > most]


def _blocks_and_forms(html: str) -> Iterator[tuple[str, str, int, int]]:
    """Blocks as in ``text_blocks``, those of forms too, with the number of their form or 0."""
    stack: list[tuple[str, str, bool, int]] = []  # tag, container path, whether text here is left out, form
    parts: list[str] = []
    linked = 0

    def block():
        nonlocal parts, linked
        text, inside = " ".join("".join(parts).split()), linked
        parts, linked = [], 0
        return [(path, text, inside, form)] if text else []

    def close(tag: str) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == tag:
                del stack[i:]
                return
            if stack[i][0] in CONTAINERS and tag not in CONTAINERS:
                return

    path, form, forms = "", 0, 0
    for token in TOKEN.finditer(html):
        text, tag = token["text"], token["tag"]
        if text:
            if not (stack and stack[-1][2]):
                parts.append(unescape(text))
                linked += len(text) if any(s[0] == "a" for s in stack[-4:]) else 0
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            yield from block()
        if token["end"]:
            close(tag)
        elif tag not in VOID:
            if tag not in INLINE:
                close("p")
            if tag in CLOSED_BY_NEXT:
                close(tag)
            if tag == "body":
                stack = [s for s in stack if s[0] == "html"]
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(token["attributes"])}
            above, out, own_form = stack[-1][1:] if stack else ("", False, 0)
            if tag == "form":
                forms += 1
                own_form = forms
            within = "/article" in above or "/main" in above
            out = out or tag in NOT_CONTENT or (tag == "header" and not within) or (own_form > 0 and tag in CONTROLS) or (
                tag not in ("html", "body", "article", "main") and _named_aside(tag, names, within))
            own = above
            if tag in CONTAINERS:
                kind = re.sub(r"\d+", "#", " ".join(names.get("class", "").lower().split()))
                own = f"{above}/{tag}" + (f".{kind}" if kind else "")
            stack.append((tag, own, out, own_form))
        path, form = (stack[-1][1], stack[-1][3]) if stack else ("", 0)
    yield from block()


def running_text(text: str, linked: int) -> float:
    """How much running text a block is: its text outside links, more with commas and full stops."""
    return max(0, len(text) - 2 * linked) * (1 + min(3, text.count(",") + text.count(".")) / 3)


def best_container(found: list[tuple[str, str, int]]) -> tuple[str, float]:
    """The container of the article, and the score of the running text that led to it.

    A block counts for its own container, and for the containers around it by half each.
    The best one may be only a part of the article, so the result is the article or main
    element around it, or else the smallest container around it with nearly all running text.
    """
    scores: dict[str, float] = {}
    whole: dict[str, float] = {}
    for path, text, linked in found:
        score = size = running_text(text, linked)
        while path:
            scores[path] = scores.get(path, 0.0) + score
            whole[path] = whole.get(path, 0.0) + size
            path, score = path.rpartition("/")[0], score / 2
    best, score = max(scores.items(), key=lambda x: (x[1], x[0]), default=("", 0.0))
    if enclosing := ENCLOSING.match(best):
        return enclosing[0], score
    enough = NEARLY_ALL * sum(running_text(text, linked) for _, text, linked in found)
    while best and whole[best] < enough:
        best = best.rpartition("/")[0]
    return best, score


def host(url: str) -> F.Column:
    """Host name of a URL, in lower case; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def winning_paths(pages: DataFrame) -> DataFrame:
    """One container path for each host: the one that most pages name, then the higher score."""
    def vote(batches):
        for block in blocks(batches, "html"):
            best = [best_container(text_blocks(h or "")) for h in block["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([block["host"], pa.array([p for p, _ in best], pa.string()),
                                              pa.array([s for _, s in best], pa.float64())], names=["host", "path", "score"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score double")
    counted = votes.where("host <> '' and path <> ''").groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.sum("score").alias("score"))
    return counted.groupBy("host").agg(F.max_by("path", F.struct("pages", "score", "path")).alias("winner"))


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``main_text``, the article's blocks in page order, one to a line.

    A page without its host's winning container, or without a host, uses its own best
    container.  So does a page with another layout, where the winner holds less than a fifth of the
    running text in its own best container.  A null or empty page has an empty text.  An existing column of that
    name is replaced.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c != "main_text"]
    named = pages.select(*(pages[c].alias(f"_{i}") for i, c in enumerate(keep)), host(url).alias("host"),
                         pages[html].alias("html"))
    winners = stored(winning_paths(named), "host-paths")
    schema = StructType([pages.schema[c] for c in keep] + [StructField("main_text", StringType())])

    def main_text(page: str, winner: str | None) -> str:
        found = text_blocks(page)
        inside = lambda path: [b for b in found if b[0] == path or b[0].startswith(f"{path}/")]
        size = lambda part: sum(running_text(text, linked) for _, text, linked in part)
        by_host, own = inside(winner) if winner else [], inside(best_container(found)[0])
        chosen = by_host if by_host and size(by_host) >= LEAST_SHARE * size(own) else own
        return "\n".join(text for _, text, _ in chosen)

    def extract(batches):
        for block in blocks(batches, "html"):
            texts = [main_text(h or "", w) for h, w in zip(block["html"].to_pylist(), block["winner"].to_pylist())]
            yield pa.RecordBatch.from_arrays([block[f"_{i}"] for i in range(len(keep))] + [pa.array(texts, pa.string())],
                                             names=schema.names)

    return named.join(winners, "host", "left").drop("host").mapInArrow(extract, schema)

"""Main text of web pages, by wrappers inferred for each host.

A wrapper is a regular expression without alternatives over the tokens of a
page: nested elements, some optional, some repeated, with slots for text.  It
starts as the first page of a host and is aligned with one page after the
other.  Where the two differ, the element that only one of them has becomes
optional, neighbours of one kind become a repeated group, and text that
differs becomes a slot; text that never differs belongs to the template.

Pages are folded where they lie, so each task hands on one wrapper for each of
its hosts, however many pages a host has.  The wrapper shows which element
holds the main text and which parts of it are template.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.session import checkpoint_dir

OPENING = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][\w:-]*)")
ATTRIBUTES = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
BOILERPLATE_TAGS = RAW | {
    "head", "nav", "footer", "aside", "form", "button", "select", "svg", "menu", "dialog", "object", "canvas", "audio", "video",
}
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related", "respond", "search",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words that a name may have besides: "share-box" is boilerplate, "no-sidebar" and "comments-open" are not.
NEUTRAL_WORDS = {
    "area", "bar", "block", "box", "button", "buttons", "container", "icons", "inner", "item", "items", "link", "links",
    "list", "main", "outer", "panel", "posts", "section", "site", "top", "bottom", "wrap", "wrapper",
}
MAIN_TAGS = {"article", "main"}
NEVER_SKIPPED = MAIN_TAGS | {"html", "body"}
TEMPLATE_PAGES = 2
TASK_HOSTS = 2_000
BROADCAST_CHARS = 16_000_000
MOST_DEPTH = 150  # elements nested deeper are dissolved into the one around them


def names_boilerplate(name: str) -> bool:
    """Whether a class, id or role as a whole, not just a word in it, stands for boilerplate."""
    words = {word.lower() for word in WORD.findall(name)}
    return not BOILERPLATE_WORDS.isdisjoint(words) and words <= BOILERPLATE_WORDS | NEUTRAL_WORDS


class Node:
    """An element: its kind, its blocks of text and inner elements in order."""

    __slots__ = ("kind", "tag", "skip", "parts")

    def __init__(self, tag: str, attributes: str = "") -> None:
        found = {name.lower(): (value or "").strip("\"'") for name, value in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}"
        words = sorted({word.lower() for word in WORD.findall(names)})
        self.tag, self.kind = tag, ".".join([tag, *words])
        self.skip = tag not in NEVER_SKIPPED and (
            tag in BOILERPLATE_TAGS or "hidden" in found
            or not BOILERPLATE_WORDS.isdisjoint(words) and any(map(names_boilerplate, names.split()))
        )
        self.parts: list[Node | str] = []

    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


def next_tag(page: str, at: int, last: int) -> tuple[int, int, str, str, str] | None:
    """Start, end, slash, name and attributes of the next tag; comments and declarations have no name.

    ``last`` is the place of the page's last ``>``.  A tag without one is text,
    and a tag with an open quote ends at the next one.
    """
    while match := OPENING.search(page, at):
        at = match.end()
        if match[0] == "<!--":
            stop = page.find("-->", at)
            return match.start(), stop + 3 if stop >= 0 else len(page), "", "", ""
        if at <= last:
            whole = ATTRIBUTES.match(page, at) if match[2] else None
            stop = whole.end() if whole else page.index(">", at) + 1
            return match.start(), stop, match[1] or "", (match[2] or "").lower(), page[at : stop - 1]
    return None


def after_element(page: str, tag: str, at: int) -> int:
    """Where the content after a closing tag begins."""
    closing = re.compile(f"</{tag}\\b", re.I).search(page, at)
    stop = page.find(">", closing.end()) if closing else -1
    return stop + 1 if stop >= 0 else len(page)


def parse(page: str) -> Node:
    """The block elements of a page; inline markup is dissolved into text.

    What holds the page's body, or its only articles, is no boilerplate.
    """
    root = Node("page")
    open_nodes, text = [root], []
    dissolved: Counter[str] = Counter()
    around_main: list[list[Node]] = []

    def end_block() -> None:
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if block:
                open_nodes[-1].parts.append(block)

    at, last = 0, page.rfind(">")
    while found := next_tag(page, at, last):
        start, stop, closing, tag, attributes = found
        text.append(page[at:start])
        at = stop
        if not tag or tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        if closing:
            if dissolved[tag]:
                dissolved[tag] -= 1
                continue
            for depth in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[depth].tag == tag:
                    del open_nodes[depth:]
                    break
            continue
        if open_nodes[-1].tag == "p" or open_nodes[-1].tag == tag and tag in CLOSES_ITSELF:
            open_nodes.pop()
        node = Node(tag, attributes)
        open_nodes[-1].parts.append(node)
        if tag in MAIN_TAGS:
            around_main.append([above for above in open_nodes if above.skip])
        elif tag in ("html", "body"):
            for above in open_nodes:
                above.skip = False
        if tag in RAW:
            at = after_element(page, tag, at)
        elif tag not in VOID and not attributes.endswith("/"):
            if len(open_nodes) < MOST_DEPTH or node.skip and not open_nodes[-1].skip:
                open_nodes.append(node)
            else:
                dissolved[tag] += 1
    text.append(page[at:])
    end_block()
    if all(around_main):
        for above in (node for nodes in around_main for node in nodes):
            above.skip = False
    return root


def own_text(node: Node) -> str:
    """The blocks of text of an element, without those of inner elements."""
    return "\n".join(part for part in node.parts if isinstance(part, str))


def text_digest(root: Node) -> int:
    """A number for the article of a page, or all its text if none is marked; copies share it."""
    found, todo = [root], [root]
    while todo:
        todo = [child for node in todo for child in node.children() if not child.skip]
        marked = [node for node in todo if node.tag in MAIN_TAGS]
        if marked and found[0] is root:
            found, todo = marked[:1], marked[:1]
        else:
            found += todo
    return xxhash.xxh3_64_intdigest("\n".join(map(own_text, found)).encode("utf-8", "surrogatepass"))


def to_wrapper(node: Node, page: int | None = None) -> dict:
    """One page as a wrapper: kind, quantifier, pages, characters, fixed text, children.

    ``pages`` lists digests of different pages that have the element, up to ``TEMPLATE_PAGES``.
    """
    page = text_digest(node) if page is None else page
    fixed = own_text(node)
    return {
        "kind": node.kind, "often": "", "pages": [page], "chars": len(fixed), "fixed": fixed,
        "skip": node.skip, "inner": [] if node.skip else repeat_neighbours([to_wrapper(child, page) for child in node.children()]),
    }


def different_pages(first: list[int], second: list[int]) -> list[int]:
    """Pages of either list, no more than it takes to know a template."""
    if len(first) >= TEMPLATE_PAGES or first == second:
        return first
    return [*first, *(page for page in second if page not in first)][:TEMPLATE_PAGES]


def repeat_neighbours(inner: list[dict]) -> list[dict]:
    """Turn neighbours of one kind into a repeated group."""
    result: list[dict] = []
    for item in inner:
        if result and result[-1]["kind"] == item["kind"]:
            fixed = None if result[-1]["fixed"] is None or item["fixed"] is None else f"{result[-1]['fixed']}\n{item['fixed']}"
            result[-1] = align(result[-1], item) | {"often": "+", "fixed": fixed}
        else:
            result.append(item)
    return result


def align(first: dict, second: dict) -> dict:
    """The wrapper that covers all pages that either one covers."""
    kinds, others = [x["kind"] for x in first["inner"]], [x["kind"] for x in second["inner"]]
    if kinds == others:
        inner = [align(a, b) for a, b in zip(first["inner"], second["inner"])]
    else:
        inner, i, j = [], 0, 0
        for a, b, size in SequenceMatcher(None, kinds, others, autojunk=False).get_matching_blocks():
            extra = first["inner"][i:a] + second["inner"][j:b]
            inner += [x | {"often": "?" if x["often"] in ("", "?") else "*"} for x in extra]
            inner += [align(first["inner"][a + k], second["inner"][b + k]) for k in range(size)]
            i, j = a + size, b + size
        inner = repeat_neighbours(inner)
    return first | {
        "often": max(first["often"], second["often"], key=["", "?", "+", "*"].index),
        "pages": different_pages(first["pages"], second["pages"]), "chars": first["chars"] + second["chars"],
        "fixed": first["fixed"] if first["fixed"] == second["fixed"] else None, "skip": first["skip"] and second["skip"], "inner": inner,
    }


def volume(item: dict) -> int:
    """Characters that are neither boilerplate nor the same on all pages."""
    own = 0 if item["fixed"] is not None and len(item["pages"]) > 1 else item["chars"]
    return 0 if item["skip"] else own + sum(volume(x) for x in item["inner"])


def find_main(item: dict, path: tuple[str, ...] = ()) -> tuple[str, ...] | None:
    """Path to the element marked as the article, or as the main part if there is none."""
    for tags in (("article",), ("main",)):
        todo = [(item, path)]
        while todo:
            node, above = todo.pop(0)
            here = (*above, node["kind"])
            if node["kind"].split(".")[0] in tags and not node["skip"]:
                return here
            todo += [(x, here) for x in node["inner"] if not x["skip"]]
    # Else go down as long as one element holds nearly all of the text.
    node, here = item, (*path, item["kind"])
    while node["inner"]:
        largest = max(node["inner"], key=volume)
        if largest["often"] in ("+", "*") or volume(largest) < 0.8 * volume(node) or not volume(largest):
            break
        node, here = largest, (*here, largest["kind"])
    return here


def digest(text: str) -> str:
    return xxhash.xxh3_128_hexdigest(text.encode("utf-8", "surrogatepass"))


def template_parts(item: dict) -> dict | None:
    """The template parts inside an element of the wrapper, by their places among its inner elements.

    A part is template if many different pages have it with the same text.  A
    heading goes only with what it heads: above text that differs it stays.
    """
    places: dict[str, dict] = {}
    loose_text = item["chars"] > 0 and item["fixed"] is None
    below = 0  # what the next heading up would head: 7 for text, else the level of a heading that stays
    for place, part in reversed(list(enumerate(item["inner"]))):
        if part["skip"]:
            continue
        tag = part["kind"].split(".")[0]
        level = int(tag[1]) if tag in HEADINGS else 7
        fixed = not part["inner"] and len(part["pages"]) >= TEMPLATE_PAGES and (part["fixed"] or "").strip()
        if fixed and not (level < 7 and (loose_text or below > level)):
            places[str(place)] = {"fixed": digest(part["fixed"])}
            continue
        if inner := template_parts(part):
            places[str(place)] = inner
        if level < 7 or volume(part):
            below = level
    return {"kinds": [part["kind"] for part in item["inner"]], "places": places} if places else None


def reading_rules(wrapper: dict) -> dict:
    """Where a host's pages hold their main text, and which parts are template.

    What a marked article holds belongs to it, even if other articles say the same.
    """
    main = find_main(wrapper)
    marked = main[-1].split(".")[0] == "article"
    return {"main": "/".join(main), "template": None if marked else template_parts(wrapper)}


def known_places(node: Node, template: dict | None) -> dict[int, dict]:
    """What ``template`` says of the inner elements of a page's element, by their ``id()``."""
    if not template or "kinds" not in template:
        return {}
    runs = [list(run) for _, run in groupby(node.children(), key=lambda child: child.kind)]
    kinds = [run[0].kind for run in runs]
    found = {}
    for a, b, size in SequenceMatcher(None, kinds, template["kinds"], autojunk=False).get_matching_blocks():
        for k in range(size):
            place = template["places"].get(str(b + k))
            if place and ("fixed" not in place or place["fixed"] == digest("\n".join(map(own_text, runs[a + k])))):
                found |= {id(child): place for child in runs[a + k]}
    return found


def main_text(page: str, rules: dict | None) -> str:
    """Blocks of the main text of a page, one a line."""
    root = parse(page)

    def read(node: Node, path: str, inside: bool, main: str, template: dict | None, blocks: list[str]) -> None:
        inside = inside or path == main
        places = known_places(node, template)
        for part in node.parts:
            if isinstance(part, str):
                if inside:
                    blocks.append(part)
            elif not part.skip and (inside or part.tag != "header"):
                place = places.get(id(part))
                if not place or "fixed" not in place:
                    read(part, f"{path}/{part.kind}", inside, main, place, blocks)

    blocks: list[str] = []
    if rules:
        read(root, root.kind, False, rules["main"], rules["template"], blocks)
    if not blocks:  # the page has none of what its host's wrapper calls main
        read(root, root.kind, False, "/".join(find_main(to_wrapper(root))), None, blocks)
    return "\n".join(blocks)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and the JSON ``rules`` from the wrapper of all its ``pages`` (``host``, ``html``)."""

    def fold(batches: Iterator[pa.RecordBatch], read=lambda text: to_wrapper(parse(text))) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, dict] = {}
        for batch in batches:
            for host, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                found = read(text)
                wrappers[host] = align(wrappers[host], found) if host in wrappers else found
                if len(wrappers) > TASK_HOSTS:
                    yield packed(wrappers)
                    wrappers = {}
        yield packed(wrappers)

    def packed(wrappers: dict[str, dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(wrappers), pa.string()), pa.array(map(json.dumps, wrappers.values()), pa.string())], ["host", "wrapper"]
        )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align the tasks' wrappers; those of a host arrive one after the other."""
        host, wrapper = None, None
        for batch in batches:
            for own, text in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist()):
                if own != host and wrapper:
                    yield pa.RecordBatch.from_pylist([{"host": host, "rules": json.dumps(reading_rules(wrapper))}])
                    wrapper = None
                host, wrapper = own, align(wrapper, json.loads(text)) if wrapper else json.loads(text)
        if wrapper:
            yield pa.RecordBatch.from_pylist([{"host": host, "rules": json.dumps(reading_rules(wrapper))}])

    parts = pages.select("host", "html").mapInArrow(fold, "host string, wrapper string")
    return parts.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(finish, "host string, rules string")


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id``, ``url`` and the main ``text`` of every page.

    A NULL page counts as empty, and a page without main text gives an empty
    one.  Pages whose URL is NULL or names no host share a wrapper.  Repeated
    rows and equal or NULL ids are all kept.
    """
    checkpoint_dir(pages.sparkSession)
    source = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    ).withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit("")))
    rules = infer_wrappers(source).checkpoint()
    size = rules.agg(F.sum(F.length("rules"))).first()[0] or 0
    if size <= BROADCAST_CHARS:  # else Spark splits the pages of a busy host among tasks
        rules = F.broadcast(rules)

    @F.arrow_udf("string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            known = {text: json.loads(text) for text in found.unique().to_pylist() if text}
            yield pa.array([main_text(t, known.get(r)) for t, r in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    return source.join(rules, "host", "left").select("id", "url", read("html", "rules").alias("text"))

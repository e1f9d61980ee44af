"""Main text of web pages, with templates deduced from the pages of a host.

Pages of one host share a template.  Its elements and fixed texts occur
equally often on every page, so those with the same occurrence vector form a
class.  Classes that are on most pages, lie in one slot of another class and
keep their order make up the template; what stands in its slots is the pages'
own text.  Vectors are never built: a sum of page hashes times counts is equal for equal vectors, and sums
are partial aggregates.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from occasio.llm.common import staged, table
from occasio.llm.url_rules import host_of

#: A comment, a declaration, a tag with its attributes, a tag that is broken or cut off, or text.
NODE = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*))>"
                  r"|<[a-zA-Z/][^>]*(?:>|\Z)|([^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content isn't markup: it ends at their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements within a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that a new block, item or row closes if they are still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
#: Elements that never hold the article's text.
ASIDE = {"head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "button", "select",
         "textarea", "svg", "object", "canvas", "audio", "video", "dialog", "menu", "title", "noembed", "noframes", "math"}
#: Words in a class, id or role that mark what surrounds an article.
MARKS = frozenset("""ad ads advert adverts advertisement advertisements sponsor sponsored promo promos banner cookie cookies consent notice alert
popup modal newsletter subscribe signup login nav navigation navbar menu breadcrumb breadcrumbs sidebar widget related recommended share sharing
social comment comments disqus respond replies footer masthead toolbar search contentinfo complementary""".split())
#: Words that only say how an element is laid out, so they don't make another name of a marked one.
LAYOUT = frozenset("""area bar block bottom box button buttons container content footer form group header holder inner item items left link links
list main module outer page panel post posts right row section site slot thread title top unit user wrap wrapper js""".split())
WORDS = re.compile(r"[a-z]+")
ARTICLE = {"article", "main"}


def is_marked(names: str, whole: bool) -> bool:
    """Whether a class, id or role names the surroundings of an article.

    With ``whole``, all words of a name must say so: ``comments-list`` does,
    but ``search-for-truth``, the address of a chapter, doesn't.
    """
    for name in names.lower().split():
        words = set(WORDS.findall(name))
        if words & MARKS and (not whole or words <= MARKS | LAYOUT):
            return True
    return False


class Text:
    """A piece of text and where it stands: its element's path, how many elements begin before it, and what is around it."""

    __slots__ = ("path", "text", "block", "at", "aside", "article", "mark", "link", "title")

    def __init__(self, text: str, block: int, at: int, around: tuple):
        self.text, self.block, self.at = text, block, at
        _, self.path, self.aside, self.article, self.mark, self.link, self.title = around


def read_page(html: str | None) -> tuple[list[int], dict[int, int], list[Text]]:
    """The element paths of a page, one for each element in order, the path around each, and its texts.

    A path is a hash of an element and those around it with their classes.
    Missing end tags are supplied; end tags without a start are ignored.
    """
    html = html or ""
    paths: list[int] = []
    parents: dict[int, int] = {}
    texts: list[Text] = []
    # Marked elements by number, with the one around each; articles by number, with the marked element around each.
    marked, articles = [0], [0]
    # (name, path, aside, article, mark, link, title)
    stack: list[tuple] = [("", 0, False, 0, 0, False, False)]
    block, at = 0, 0
    while found := NODE.match(html, at):
        at = found.end()
        text = found[4]
        if text is not None:
            texts.append(Text(text, block, len(paths), stack[-1]))
            continue
        name = (found[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            block += 1
        elif name == "br":
            texts.append(Text(" ", block, len(paths), stack[-1]))
        if found[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        if name == "p" or name not in INLINE:
            while stack[-1][0] in INLINE and any(s[0] == "p" for s in stack):
                stack.pop()
            if stack[-1][0] == "p":
                stack.pop()
        if stack[-1][0] in CLOSES.get(name, ()):
            stack.pop()
        attributes = [(key.lower(), a or b or c) for key, a, b, c in ATTRIBUTE.findall(found[3])] if found[3] else []
        marks = " ".join(value for _, value in attributes)
        _, parent, aside, article, mark, link, title = stack[-1]
        path = xxh64_intdigest(f"{name}.{marks}", parent) >> 1 & ~1
        paths.append(path)
        parents[path] = parent
        # Ids are often made from headings, and an article's own parts may be named after what they tell.
        if name == "form" or name not in ("html", "body", *ARTICLE) and any(
                is_marked(value, whole=article > 0 or key == "id") for key, value in attributes):
            marked.append(mark)
            mark = len(marked) - 1
        aside = aside or name in ASIDE and name != "form" or name == "header" and not article
        if name in ARTICLE and not article:
            articles.append(mark)
            article = len(articles) - 1
        around = (name, path, aside, article, mark, link or name == "a", title or name in ("h1", "h2"))
        if name in RAW:
            end = re.compile(rf"</{name}\s*/?>", re.I).search(html, at)
            inside = html[at:end.start()] if end else html[at:]
            at = end.end() if end else len(html)
            if name not in ASIDE:
                texts.append(Text(inside, block, len(paths), around))
        elif name not in VOID and not found[3].endswith("/"):
            stack.append(around)
    if len(marked) > 1:
        _hide_marked(texts, marked, articles)
    return paths, parents, texts


def _hide_marked(texts: list[Text], marked: list[int], articles: list[int]) -> None:
    """Set texts in marked elements and forms aside, but for those elements that hold the page's main article.

    The main article is the one with the fewest marked elements around it,
    and of those the longest.  If hardly any text and no title would be left
    of it, or of a page without articles, the marked element with the most
    text of its own is only a wrapper, like those around it.
    """
    depth, wrapper = [0] * len(marked), {0}
    for i in range(1, len(marked)):
        depth[i] = depth[marked[i]] + 1

    def unwrap(mark: int) -> None:
        while mark not in wrapper:
            wrapper.add(mark)
            mark = marked[mark]

    def hidden() -> list[bool]:
        out = [False] * len(marked)
        for i in range(1, len(marked)):
            out[i] = i not in wrapper or out[marked[i]]
        return out

    length: Counter = Counter()
    for t in texts:
        if t.article and not t.aside:
            length[t.article] += len(t.text.strip())
    main = min((a for a in length if length[a]), key=lambda a: (depth[articles[a]], -length[a]), default=0)
    if main:
        unwrap(articles[main])
    if main or len(articles) == 1:
        hides = hidden()
        inside = [t for t in texts if t.article == main and not t.aside and not t.link and t.text.strip()]
        seen = [t for t in inside if not hides[t.mark]]
        own: Counter = Counter()
        for t in inside:
            if hides[t.mark]:
                own[t.mark] += len(t.text.strip())
        if own and not any(t.title for t in seen):
            mark, most = own.most_common(1)[0]
            if 10 * sum(len(t.text.strip()) for t in seen) < most and len({t.path for t in inside if t.mark == mark} | {
                    t.block for t in inside if t.mark == mark}) > 2:
                unwrap(mark)
    hides = hidden()
    for t in texts:
        t.aside = t.aside or hides[t.mark]


def _fixed(text: Text) -> int:
    """The template token of a whole text at its place; odd, while paths are even."""
    return xxh64_intdigest(" ".join(text.text.split()), text.path) >> 1 | 1


def page_tokens(paths: list[int], texts: list[Text]) -> list[tuple[int, int]]:
    """All elements and whole texts of a page in order: (token, path around it, or 0 for elements)."""
    tokens, at = [], 0
    for t in texts:
        if t.text.strip():
            tokens += [(p, 0) for p in paths[at:t.at]]
            at = t.at
            tokens.append((_fixed(t), t.path))
    return tokens + [(p, 0) for p in paths[at:]]


def token_classes(tokens: list[int], parents: list[int], vectors: list, first: list[int]) -> tuple[list[int], list[int]]:
    """Tokens in the order of their classes, and the class number of each.

    A class has one occurrence vector and lies in one slot: the nearest
    element around its tokens that has another vector.  Its tokens are in the
    order of their ``first`` places on a page that has them all.
    """
    parent, vector = dict(zip(tokens, parents)), dict(zip(tokens, vectors))
    slots: dict[int, int] = {}
    for token in tokens:
        way, at = [token], parent[token]
        while at not in slots and vector.get(at) == vector[token]:
            way.append(at)
            at = parent[at]
        slot = slots[at] if at in slots and vector[at] == vector[token] else at
        slots.update(dict.fromkeys(way, slot))
    numbers: dict[tuple, int] = {}
    number = {t: numbers.setdefault((vector[t], slots[t]), len(numbers)) for t in tokens}
    place = dict(zip(tokens, first))
    order = sorted(tokens, key=lambda t: (number[t], place[t]))
    return order, [number[t] for t in order]


def misplaced(places: dict[int, list[int]], members: list[int]) -> set[int]:
    """Tokens of a class that break its order on a page.

    The first occurrences of all ``members`` must come in order, then the
    second ones, and so on.  The longest part in order stands.
    """
    rounds = max((len(places.get(t, ())) for t in members), default=0)
    want = [(places[t][k], t) for k in range(rounds) for t in members if k < len(places.get(t, ()))]
    if all(a[0] < b[0] for a, b in zip(want, want[1:])):
        return set()
    ends: list[int] = []
    last: list[int] = []
    before = []
    for i, (place, _) in enumerate(want):
        k = bisect_left(ends, place)
        before.append(last[k - 1] if k else -1)
        ends[k:k + 1], last[k:k + 1] = [place], [i]
    kept, i = set(), last[-1]
    while i >= 0:
        kept.add(i)
        i = before[i]
    return {t for i, (_, t) in enumerate(want) if i not in kept}


def accepted(tokens: list[int], classes: list[int], once: set[int], loose: set[int]) -> list[int]:
    """The tokens of a template: those of classes that keep their order, and single ones found once a page.

    A single token that is often repeated, such as a usual value in a table,
    is the pages' own.  ``loose`` tokens break the order of their class and
    stand alone.
    """
    size = Counter(c for t, c in zip(tokens, classes) if t not in loose)
    return [t for t, c in zip(tokens, classes) if t in once or t not in loose and size[c] > 1]


def host_templates(pages: DataFrame, share: float = 0.9, least_pages: int = 3) -> DataFrame:
    """Per host: ``slots``, the element paths of its template, and ``fixed``, its fixed texts.

    ``pages`` has ``host`` and ``html``.  Tokens are element paths and whole
    texts, in articles too.  Equal sums over page hashes mean equal
    occurrence vectors; such tokens in one slot are a class.  Tokens count if
    they are on at least ``share`` of the host's different articles, so copies
    of an article don't make it a template.  These numbers are estimates, but
    equal for tokens on all pages.  A second pass over the pages finds tokens
    that break the order of their class on more than 1 - ``share`` of them.
    Fixed texts count from ``least_pages`` different articles on, because one
    page can't tell its own text from its template.

    No host has more such tokens than its mean page has tokens over
    ``share``, so a template is bounded by the size of its pages.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                paths, parents, texts = read_page(html)
                page = xxh64_intdigest(html or "") >> 12
                own = [t.text for t in texts if t.article and not t.aside] or [t.text for t in texts if not t.aside]
                article = xxh64_intdigest("".join(own)) >> 1
                found = page_tokens(paths, texts)
                counts = Counter(t for t, _ in found)
                first = {t: (i, parents.get(t, around)) for i, (t, around) in reversed(list(enumerate(found)))}
                rows.append((host, 0, 0, page, article, 1, 0))
                rows += [(host, t, first[t][1], page, article, n, first[t][0]) for t, n in counts.items()]
            yield pd.DataFrame(rows, columns=["host", "token", "parent", "page", "article", "n", "place"])

    counted = pages.select("host", "html").mapInPandas(
        tokens, "host string, token long, parent long, page long, article long, n long, place long")
    found = staged(counted.groupBy("host", "token").agg(
        F.sum(F.col("page").cast("decimal(38,0)") * F.col("n")).cast("string").alias("vector"), F.min("parent").alias("parent"),
        F.approx_count_distinct("article").alias("articles"), F.max("n").alias("most"), F.count("*").alias("pages"),
        F.min(F.struct("page", "place"))["place"].alias("place")).where(
            (F.col("token") % 2 == 0) | (F.col("articles") >= least_pages)), "page_tokens")
    hosts = found.where("token = 0").select(F.col("host").alias("of_host"), F.col("articles").alias("all_articles"),
                                            F.col("pages").alias("all_pages"))
    valid = found.where("token <> 0").join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).where(
        F.col("articles") >= F.col("all_articles") * share)
    by_host = valid.groupBy("host").agg(F.collect_list(F.struct("token", "parent", "vector", "place", "most")).alias("t"),
                                        F.max("all_pages").alias("all_pages")).select(
        "host", "all_pages", *(F.col(f"t.{c}").alias(c) for c in ("token", "parent", "vector", "place", "most")))

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                order, classes = token_classes(*(list(x) for x in (r.token, r.parent, r.vector, r.place)))
                rows.append((r.host, r.all_pages, order, classes, [t for t, n in zip(r.token, r.most) if n == 1]))
            yield pd.DataFrame(rows, columns=["template_host", "all_pages", "tokens", "classes", "once"])

    classes = staged(by_host.mapInPandas(
        classify, "template_host string, all_pages long, tokens array<long>, classes array<long>, once array<long>"), "token_classes")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        broken: Counter = Counter()
        for batch in batches:
            known: dict[str, list[list[int]]] = {}
            for host, html, order, numbers in zip(batch["host"], batch["html"], batch["tokens"], batch["classes"]):
                if host not in known:
                    members: dict[int, list[int]] = {}
                    for t, c in zip(order.tolist(), numbers.tolist()):
                        members.setdefault(c, []).append(t)
                    known[host] = [m for m in members.values() if len(m) > 1]
                paths, _, texts = read_page(html)
                places: dict[int, list[int]] = {}
                for i, (t, _) in enumerate(page_tokens(paths, texts)):
                    places.setdefault(t, []).append(i)
                for group in known[host]:
                    broken.update((host, t) for t in misplaced(places, group))
        yield pd.DataFrame([(h, t, n) for (h, t), n in broken.items()], columns=["host", "token", "n"])

    checked = pages.join(classes, F.col("host") == F.col("template_host")).select("host", "html", "tokens", "classes")
    broken = checked.mapInPandas(check, "host string, token long, n long").groupBy("host", "token").agg(F.sum("n").alias("n"))
    loose = broken.join(hosts, F.col("host") == F.col("of_host")).where(F.col("n") > F.col("all_pages") * (1 - share)).groupBy(
        F.col("host").alias("loose_host")).agg(F.collect_list("token").alias("loose"))

    def accept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                template = accepted(r.tokens.tolist(), r.classes.tolist(), set(r.once.tolist()), set(r.loose.tolist()))
                rows.append((r.template_host, [t for t in template if t % 2 == 0], [t for t in template if t % 2]))
            yield pd.DataFrame(rows, columns=["template_host", "slots", "fixed"])

    return (classes.join(loose, F.col("template_host") == F.col("loose_host"), "left")
            .select("template_host", "tokens", "classes", "once", F.coalesce("loose", F.array().cast("array<long>")).alias("loose"))
            .mapInPandas(accept, "template_host string, slots array<long>, fixed array<long>"))


def main_text(html: str | None, slots: set[int], fixed: set[int]) -> str:
    """The blocks of a page's own text, joined by empty lines.

    That is what fills the template's slots: all but its fixed texts.  Where
    the page marks its article, only slots in it count; elsewhere, those that
    don't hold mostly links.
    """
    _, parents, texts = read_page(html)
    filled = [t for t in texts if not t.aside and _fixed(t) not in fixed]
    kept = [t for t in filled if t.article]
    if not any(t.text.strip() for t in kept):
        size: Counter = Counter()
        links: Counter = Counter()
        slot_of: dict[int, int] = {}
        for t in filled:
            way, slot = [], t.path
            while slot and slot not in slots and slot not in slot_of:
                way.append(slot)
                slot = parents[slot]
            slot = slot_of.get(slot, slot)
            slot_of.update(dict.fromkeys([*way, t.path], slot))
            size[slot] += len(t.text.strip())
            links[slot] += len(t.text.strip()) if t.link else 0
        kept = [t for t in filled if 2 * links[slot_of[t.path]] <= size[slot_of[t.path]]]
    blocks: dict[int, list[str]] = {}
    for t in kept:
        # Decoded piece by piece: what stands on both sides of a tag is no reference.
        blocks.setdefault(t.block, []).append(entities.unescape(t.text))
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  Character
    references are decoded, white space within a block becomes one blank, and
    blocks are joined by an empty line.  Null and empty pages have empty
    text.  Addresses without a host share one template.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    templates = staged(host_templates(pages), "host_templates")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[str, tuple[set[int], set[int]]] = {}
            texts = []
            for host, html, slots, fixed in zip(batch["host"], batch["html"], batch["slots"], batch["fixed"]):
                if host not in known:
                    known[host] = tuple(set(x.tolist() if x is not None else ()) for x in (slots, fixed))
                texts.append(main_text(html, *known[host]))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.join(templates, F.col("host") == F.col("template_host"), "left").select("page_id", "url", "html", "host", "slots", "fixed")
            .mapInPandas(run, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract(table(spark, base_dir, "pages"))

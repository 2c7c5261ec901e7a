"""Main text of web pages by wrapper induction.

Pages of one host share a template. Every page is turned into a tree of its elements and texts. The
pages of a host fall into kinds by their outer elements, and each page's tree is aligned with that of one
page of its kind by simple tree matching: elements match in order if their labels are equal, so that most
nodes match. How often each text stands at an aligned node is then counted over all pages. Nodes with the
same text on nearly all pages that have them are template and go; nodes whose text varies are content.
Pages of rare kinds are aligned with the host's commonest kind.

Some parts vary without being content: menus, page headers and footers, side bars, notices, adverts,
forms and reader comments. They go by their tags, roles and class names. Where a page marks its article, only
that is read, and more pages must agree before a text in it counts as template.

Every page is parsed whole and gives one row. A null page is empty and has no text. A page
whose url is null or has no host is judged without a template, as are the pages of a host that
has very few. Repeated rows are extracted each for itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.llm import urls
from finpulse.llm.common import join_groups, stored
from finpulse.sources.tables import table_path

#: Pages that must agree before a text counts as the template's; pages with the same text are one.
LEAST_PAGES = 3
#: The same for texts in an article that the page marks as such. Few pages may be copies of one article.
LEAST_PAGES_IN_ARTICLE = 10
#: Their share among the pages that have the node.
LEAST_SHARE = 0.9
#: Pages from which on a kind has a template of its own.
LEAST_OF_KIND = 10
#: Pages that one task aligns before the next may take over.
BLOCK_PAGES = 200
#: Levels of a page's tree; what lies deeper counts as lying side by side on the last one.
LEVELS = 100
#: Longer lists of children, as the product of both lengths, are aligned part by part.
LIST_CELLS = 1_000_000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold readable text.
UNSEEN = set("head script style noscript template iframe object svg canvas audio video map".split())
#: Elements that are page furniture wherever they stand.
FURNITURE = set("nav footer aside form menu dialog button select textarea input".split())
FURNITURE_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup modal overlay "
    "newsletter subscribe signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs footer pagination pager toolbar share sharing social "
    "related recommended recommendations comment comments reply replies disqus respond widget".split())
#: Elements that writers use within a text, so they say nothing about the kind of page.
WRITING = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table blockquote pre figure figcaption hr details summary".split())
#: Closed by the start of the elements named.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class Node:
    """An element: tag, names (classes and id), role, and children (nodes and texts)."""

    __slots__ = ("tag", "names", "role", "hidden", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag = tag
        self.names = frozenset(re.findall(r"[a-z0-9]+", f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()))
        self.role = (attributes.get("role") or "").lower()
        self.hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page as browsers do where tags are missing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#page", {})
        self.open = [self.root]

    def up_to(self, tags: set[str], barriers: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless a barrier stands before it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in barriers:
                return

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in INLINE:
            self.up_to({"p"}, {"td", "th", "li", "button", "object", "table"})
        for closed, by in CLOSED_BY.items():
            if tag in by:
                self.up_to({closed}, {"ul", "ol", "dl", "table", "select"})
        node = Node(tag, dict(attributes))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self.up_to({tag}, set() if tag not in INLINE and tag != "p" else {"td", "th", "li", "article", "table"})

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Unknown declarations such as ``<![foo]>`` are comments up to the next ``>``, as in browsers."""
        try:
            end = super().parse_marked_section(i, report)
        except AssertionError:
            end = -1
        return end if end >= 0 else self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_data(self, text: str) -> None:
        self.open[-1].children.append(text)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def furniture(node: Node, in_article: bool) -> bool:
    """Whether an element is no content by its tag, role or names. An article may have a
    header of its own, which holds its title."""
    names = FURNITURE_NAMES if in_article else FURNITURE_NAMES | {"header", "masthead"}
    return (node.hidden or node.tag in UNSEEN or node.tag in FURNITURE or node.role in FURNITURE_ROLES
            or node.tag == "header" and not in_article or node.tag not in ("html", "body", "#page") and not names.isdisjoint(node.names))


def is_article(node: Node) -> bool:
    return node.tag in ("article", "main") or node.role in ("article", "main")


def checksum(text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1


def articles_of(root: Node) -> list[Node]:
    """The outermost articles."""
    articles, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, Node) and not (node is not root and furniture(node, is_article(node))):
            if is_article(node):
                articles.append(node)
            else:
                todo.extend(reversed(node.children))
    return articles


def label_of(node: Node) -> str:
    return " ".join([node.tag, *sorted(n for n in node.names if not any(c.isdigit() for c in n))])


class Outline:
    """What may be content on a page, in page order: elements and texts with their depths. Elements without text are left out."""

    def __init__(self, html: str):
        root = parse(html)
        articles = articles_of(root)
        self.marked = bool(articles)
        self.depths: list[int] = []
        self.labels: list[str] = []  # empty for texts
        self.texts: list[str] = []
        above: list[str] = []  # labels of the open elements
        noted = 0  # how many of them are in the outline
        now: list[str] = []
        steps: list = list(reversed(articles or [root]))
        while steps:
            step = steps.pop()
            if isinstance(step, str):
                now.append(step)
                continue
            if step is not None:
                if step.tag == "br":
                    now.append(" ")
                    continue
                if step is not root and not is_article(step) and furniture(step, self.marked):
                    continue
                if step.tag in INLINE:
                    steps.extend(reversed(step.children))
                    continue
            # A block begins or ends here, and with it the text before.
            if text := " ".join("".join(now).split()):
                self.depths += range(noted, len(above) + 1)
                self.labels += [*above[noted:], ""]
                self.texts.append(text)
                noted = len(above)
            now.clear()
            if step is None:
                above.pop()
                noted = min(noted, len(above))
            else:
                above.append(label_of(step))
                steps.append(None)
                steps.extend(reversed(step.children))

    def kind(self) -> int:
        """The same for pages that have the same elements on their outer levels, however many of each."""
        outer = {f"{depth} {label}" for depth, label in zip(self.depths, self.labels) if depth < 5 and label and label.split()[0] not in WRITING}
        return checksum("\n".join(sorted(outer)) + str(self.marked))


def main_text(html: str) -> str:
    """The page's content as far as the page alone tells: its blocks in page order, a blank line between them."""
    return "\n\n".join(Outline(html).texts)


class Tree:
    """A node of an outline with what is below it. ``shape`` is equal for trees of the same elements, ``whole`` for
    those that also have the same texts; ``number`` counts the page's texts."""

    __slots__ = ("label", "inner", "shape", "whole", "size", "number")

    def __init__(self, label: int, number: int | None = None):
        self.label, self.number = label, number
        self.inner: list[Tree] = []

    @classmethod
    def build(cls, depths: list[int], labels: list[int], texts: list[int]) -> Tree:
        root = cls(1)
        path, nodes, number = [root], [], 0
        for depth, label in zip(depths, labels):
            node = cls(label, None if label else number)
            number += not label
            del path[min(depth, LEVELS) + 1 :]
            path[-1].inner.append(node)
            path.append(node)
            nodes.append(node)
        for node in [*reversed(nodes), root]:
            node.size = 1 + sum(x.size for x in node.inner)
            node.shape = hash((node.label, *(x.shape for x in node.inner)))
            node.whole = hash((node.label, *(x.whole for x in node.inner))) if node.number is None else texts[node.number]
        return root


class Matcher:
    """Simple tree matching. Scores are remembered by shape, as pages of a kind repeat the same ones."""

    def __init__(self, limit: int = 200_000):
        self.limit = limit
        self.scores: dict[tuple[int, int], int] = {}

    def score(self, a: Tree, b: Tree) -> int:
        """How many nodes match at most when ``a`` is laid on ``b``."""
        if a.label != b.label:
            return 0
        if a.shape == b.shape:
            return a.size
        key = a.shape, b.shape
        if key not in self.scores:
            found = 1 + sum(self.score(x, y) for x, y in self.children(a.inner, b.inner))
            if len(self.scores) >= self.limit:
                self.scores.clear()
            self.scores[key] = found
        return self.scores[key]

    def children(self, a: list[Tree], b: list[Tree]) -> list[tuple[Tree, Tree]]:
        """The pairs, in order, with which most nodes match."""
        start, end = 0, 0
        most = min(len(a), len(b))
        while start < most and a[start].shape == b[start].shape:
            start += 1
        while end < most - start and a[-1 - end].shape == b[-1 - end].shape:
            end += 1
        ends = [*zip(a[:start], b[:start]), *zip(a[len(a) - end :], b[len(b) - end :])]
        a, b = a[start : len(a) - end], b[start : len(b) - end]
        if not a or not b:
            return ends
        if len(a) * len(b) > LIST_CELLS:
            parts = max(len(a), len(b)) // 500
            cut = lambda x, i: x[len(x) * i // parts : len(x) * (i + 1) // parts]
            return ends + [pair for i in range(parts) for pair in self.children(cut(a, i), cut(b, i))]
        gain = np.array([[self.score(x, y) for y in b] for x in a])
        best = np.zeros((len(a) + 1, len(b) + 1), dtype=np.int64)
        for i, row in enumerate(gain):
            best[i + 1, 1:] = np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :-1] + row))
        i, j = len(a), len(b)
        while i and j:
            if best[i, j] == best[i - 1, j]:
                i -= 1
            elif best[i, j] == best[i, j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                ends.append((a[i], b[j]))
        return ends

    def siblings(self, a: list[Tree], b: list[Tree]) -> list[tuple[Tree, Tree]]:
        """Pairs of children. Those with the same text, found once on either side, are paired first, as many as
        keep their order; many alignments match equally many nodes, and this one shows what is constant."""
        once = {whole for whole, n in Counter(x.whole for x in b).items() if n == 1}
        at = {y.whole: j for j, y in enumerate(b) if y.whole in once}
        times = Counter(x.whole for x in a)
        ends: list[int] = []  # least end in b of a rising run of each length
        runs: list[tuple] = []  # that run, last pair first
        for i, x in enumerate(a):
            if times[x.whole] == 1 and x.whole in at:
                j = at[x.whole]
                k = bisect_left(ends, j)
                run = (i, j, runs[k - 1] if k else None)
                ends[k : k + 1], runs[k : k + 1] = [j], [run]
        pairs, i, j = [], len(a), len(b)
        run = runs[-1] if runs else None
        while run:
            pairs += [*self.children(a[run[0] + 1 : i], b[run[1] + 1 : j]), (a[run[0]], b[run[1]])]
            i, j, run = run
        return pairs + self.children(a[:i], b[:j])

    def align(self, model: Tree, page: Tree) -> list[tuple[int, int]]:
        """(number of the page's text, number of the model's) for all texts that match."""
        found, todo = [], [(model, page)]
        while todo:
            a, b = todo.pop()
            if a.number is not None:
                found.append((b.number, a.number))
            else:
                todo += self.siblings(a.inner, b.inner)
        return found


def outlines(pages: DataFrame) -> DataFrame:
    """Every page's texts, outline (with checksums for labels and texts), kind, and ``page``, the same for equal pages."""
    kind = pages.schema["page_id"].dataType.simpleString()
    longs = pa.list_(pa.int64())
    types = {"marked": pa.bool_(), "kind": pa.int64(), "page": pa.int64(), "texts": pa.list_(pa.string()), "depths": pa.list_(pa.int32()), "labels": longs, "sums": longs}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch["html"].to_pylist():
                page = Outline(html or "")
                labels = [checksum(label) | 1 if label else 0 for label in page.labels]
                sums = [checksum(text) for text in page.texts]
                found.append((page.marked, page.kind(), checksum(f"{page.depths}{labels}{sums}"), page.texts, page.depths, labels, sums))
            columns = [pa.array([row[i] for row in found], t) for i, t in enumerate(types.values())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["host"], *columns], names=["page_id", "url", "host", *types])

    rows = pages.select("page_id", "url", urls.host("url").alias("host"), "html")
    rows = rows.mapInArrow(run, f"page_id {kind}, url string, host string, marked boolean, kind long, page long, texts array<string>, depths array<int>, labels array<long>, sums array<long>")
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "pages")


def models(rows: DataFrame) -> DataFrame:
    """host, kind, the row of the page with which pages of that kind are aligned (model), and into how many blocks its pages are dealt."""
    kinds = rows.where("host <> ''").groupBy("host", "kind").agg(F.count("*").alias("n"), F.min(F.struct("page", "row")).alias("first"))
    usual = kinds.groupBy("host").agg(F.max(F.struct("n", "first")).alias("usual"))
    kinds = join_groups(kinds, usual, ["host"]).select(
        "host", "kind", "n", F.when(F.col("n") >= LEAST_OF_KIND, F.col("first.row")).otherwise(F.col("usual.first.row")).alias("model"))
    sizes = kinds.groupBy("model").agg(F.sum("n").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    return stored(join_groups(kinds, sizes, ["model"], "inner").select("host", "kind", "model", F.ceil(F.col("pages") / BLOCK_PAGES).alias("blocks")), "page-kinds")


def aligned(rows: DataFrame) -> DataFrame:
    """row, model, page, marked and nodes (at: number of a text on the page, node: that on the model, text: its checksum)."""
    tree = ["page", "marked", "depths", "labels", "sums"]
    kinds = models(rows)
    pages = join_groups(rows.select("row", "host", "kind", *tree), kinds, ["host", "kind"], "inner")
    pages = pages.select("model", (F.col("row") % F.col("blocks")).alias("block"), "row", *tree)
    # The model comes before the pages of each block.
    first = rows.select(F.col("row").alias("model"), *tree).join(kinds.select("model", "blocks").distinct(), "model")
    first = first.select("model", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(-1).cast("long").alias("row"), *tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, model = Matcher(), None
        nodes = pa.list_(pa.struct([("at", pa.int32()), ("node", pa.int32()), ("text", pa.int64())]))
        for batch in batches:
            found, kept = [], []
            for i, (row, depths, labels, sums) in enumerate(zip(*(batch[c].to_pylist() for c in ("row", "depths", "labels", "sums")))):
                page = Tree.build(depths, labels, sums)
                if row < 0:
                    model = page
                else:
                    kept.append(i)
                    found.append([{"at": at, "node": node, "text": sums[at]} for at, node in matcher.align(model, page)])
            same = batch.select(["row", "model", "page", "marked"]).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*same.columns, pa.array(found, nodes)], names=["row", "model", "page", "marked", "nodes"])

    dealt = first.unionByName(pages).repartition("model", "block").sortWithinPartitions("model", "block", "row")
    return stored(dealt.mapInArrow(run, "row long, model long, page long, marked boolean, nodes array<struct<at: int, node: int, text: long>>"), "aligned-pages")


def template_texts(pages: DataFrame) -> DataFrame:
    """row and template: the numbers of those of its texts that are the host's; needs what ``aligned`` returns."""
    key = ["model", "node", "text"]
    different = pages.dropDuplicates(["model", "page"]).select("model", F.explode("nodes").alias("at")).select("model", "at.node", "at.text")
    times = different.groupBy(*key).agg(F.count("*").alias("pages"))
    most = times.groupBy("model", "node").agg(F.sum("pages").alias("all"), F.max(F.struct("pages", "text")).alias("most"))
    same = most.where((F.col("most.pages") >= LEAST_PAGES) & (F.col("most.pages") >= LEAST_SHARE * F.col("all"))).select("model", "node", "most.*")
    found = join_groups(pages.select("row", "model", "marked", F.explode("nodes").alias("at")).select("row", "model", "marked", "at.*"), same, key, "inner")
    found = found.where(~F.col("marked") | (F.col("pages") >= LEAST_PAGES_IN_ARTICLE))
    return stored(found.groupBy("row").agg(F.collect_list("at").alias("template")), "page-templates")


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page."""
    rows = outlines(pages)
    found = rows.select("row", "page_id", "url", "texts").join(template_texts(aligned(rows)), "row", "left")
    own = F.filter("texts", lambda text, at: ~F.array_contains(F.coalesce("template", F.array().cast("array<int>")), at))
    return found.select("page_id", "url", F.array_join(own, "\n\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readable main text of every crawled page, as raw material for a corpus."""
    found = extracted(spark.read.parquet(table_path(data_dir, "pages")))
    return found.withColumn("n_chars", F.length("text").cast("long"))

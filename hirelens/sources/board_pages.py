"""Postings extracted from stored job-board pages.

Result pages yield one row per card, detail pages one row per page.  Spark
filters the pages by board and kind (pushed to the Parquet scan), and each
task parses its own pages with a small standard-library HTML reader inside
``mapInArrow``, a few pages at a time; assembling cards with their detail pages is a join.

Element text follows what a browser shows: entities decoded, ``script`` and
``style`` skipped, block elements and ``<br>`` separating text, each run of
ASCII whitespace collapsed to one space, then stripped (no-break spaces stay).
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# The page readers run inside Python workers; shipping this module's code with
# the task lets executors run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Link prefix of a posting's view page on the indeed board of these tables.
INDEED_VIEW_PREFIX = "https://in.jobs-i.example/viewjob?jk="

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
BLOCK = {"p", "div", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "section", "main",
         "article", "header", "footer", "nav", "table", "tr", "td", "th", "br", "dl", "dt",
         "dd", "blockquote", "pre", "form"}
SKIPPED = {"script", "style"}
# White space other than a single space, which may stay as it is.
_ASCII_WS = re.compile(r"[\t\n\r\f\v][ \t\n\r\f\v]*| [ \t\n\r\f\v]+")


class Node:
    # Without a link to its parent, a page's tree is freed as soon as the page is read.
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []

    def classes(self) -> set[str]:
        return set(self.attrs.get("class", "").split())

    def has(self, tag: str, *classes: str) -> bool:
        return self.tag == tag and set(classes) <= self.classes()


class _TreeBuilder(HTMLParser):
    """Builds a light tree, closing ``li`` and ``p`` implicitly as HTML does."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.open = [self.root]

    def _close_to(self, tag: str, stop: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i].tag
            if name == tag:
                del self.open[i:]
                return
            if name in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self._close_to("li", {"ul", "ol"})
        if tag in BLOCK and self.open[-1].tag == "p":
            self.open.pop()
        node = Node(tag, {k: (v or "") for k, v in attrs})
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs})
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


# The text up to a piece of ordinary markup, and that piece: an end tag, a start tag with quoted
# values, a script or style, a comment or the document type.  The last group has any other "<".
_ATTRIBUTES = r"""(?:[ \n]+[a-zA-Z][a-zA-Z0-9_:.-]*+(?:="[^"]*+")?+)*+"""
_ORDINARY = re.compile(
    rf"""([^<]*+)(?:</([a-zA-Z][a-zA-Z0-9]*+)>
    |<(?!(?i:script|style)[^a-zA-Z0-9])([a-zA-Z][a-zA-Z0-9]*+)({_ATTRIBUTES})[ ]*+(/?)>
    |<(script|style)({_ATTRIBUTES})>((?:[^<]|<(?![!/]))*+)</\6>
    |<!--(?![>-])(?:[^-]|-(?!-))*+-->
    |<!(?i:doctype)[^>]*+>
    |(<)|\Z)""", re.VERBOSE)
_ATTRIBUTE = re.compile(r"""([a-zA-Z][a-zA-Z0-9_:.-]*)(?:="([^"]*)")?""")


def _attributes(found: str) -> list[tuple[str, str]]:
    return [(name.lower(), unescape(value)) for name, value in _ATTRIBUTE.findall(found)]


def _parse_ordinary(html: str) -> Node | None:
    """The tree of a page that has ordinary markup only, else None.

    One pattern finds all tags, which takes a fraction of the time that HTMLParser takes.
    """
    builder = _TreeBuilder()
    start, end, data = builder.handle_starttag, builder.handle_endtag, builder.handle_data
    for before, closed, opened, attributes, empty, raw, raw_attributes, content, other in _ORDINARY.findall(html):
        if before:
            data(unescape(before))
        if closed:
            end(closed.lower())
        elif opened:
            found = _attributes(attributes) if attributes else ()
            (builder.handle_startendtag if empty else start)(opened.lower(), found)
        elif raw:
            start(raw, _attributes(raw_attributes))
            if content:
                data(content)
            end(raw)
        elif other:
            return None
    return builder.root


def parse(html: str | None) -> Node:
    root = _parse_ordinary(html or "")
    if root is None:
        builder = _TreeBuilder()
        builder.feed(html or "")
        builder.close()
        root = builder.root
    return root


def walk(node: Node) -> Iterator[Node]:
    """Descendant elements in document order."""
    stack = node.children[::-1]
    while stack:
        cur = stack.pop()
        if not isinstance(cur, str):
            yield cur
            stack += cur.children[::-1]


def first(node: Node | None, pred: Callable[[Node], bool]) -> Node | None:
    if node is None:
        return None
    return next((n for n in walk(node) if pred(n)), None)


def text(node: Node | None, apart: bool = False) -> str:
    """Visible text of an element, whitespace collapsed; ``apart`` puts a space around
    what block elements and line breaks hold."""
    if node is None:
        return ""
    parts: list[str] = []
    waiting: list[Node | str] = list(reversed(node.children))
    while waiting:  # a stack: pages with unclosed tags nest deeply
        child = waiting.pop()
        if isinstance(child, str):
            parts.append(child)
        elif child.tag not in SKIPPED:
            around = [" "] if apart and child.tag in BLOCK else []
            waiting += [*around, *reversed(child.children), *around]
    return _ASCII_WS.sub(" ", "".join(parts)).strip(" ")


def attr(node: Node | None, name: str) -> str:
    return "" if node is None else node.attrs.get(name, "")


# ---- per-page extractors ---------------------------------------------------

def _is_list(node: Node) -> bool:
    return node.has("ul", "jobs-search__results-list")


def _linkedin_rows(root: Node) -> list[dict]:
    """Every card of a linkedin result page, untitled ones too."""
    cards = [li for ul in walk(root) if _is_list(ul)
             for li in ul.children if isinstance(li, Node) and li.tag == "li"]
    return [{
        "card_no": card_no,
        "title": text(first(li, lambda n: n.has("h3", "base-search-card__title"))),
        "company": text(first(li, lambda n: n.has("h4", "base-search-card__subtitle"))),
        "location": text(first(li, lambda n: n.has("span", "job-search-card__location"))),
        "date_posted": attr(first(li, lambda n: n.has("time", "job-search-card__listdate")), "datetime"),
        "job_url": attr(first(li, lambda n: n.has("a", "base-card__full-link")), "href"),
    } for card_no, li in enumerate(cards)]


def linkedin_cards(html: str) -> list[dict]:
    """The titled cards of a linkedin result page."""
    return [row for row in _linkedin_rows(parse(html)) if row["title"]]


def _is_card_box(node: Node) -> bool:
    return node.attrs.get("id") == "mosaic-provider-jobcards"


def _indeed_rows(root: Node, view_prefix: str) -> list[dict]:
    """Every card of an indeed result page, untitled ones too."""
    if first(root, _is_card_box) is None:
        return []
    out = []
    cards = [n for n in walk(root) if n.has("div", "job_seen_beacon")]
    for card_no, card in enumerate(cards):
        heading = first(card, lambda n: n.has("h2", "jobTitle"))
        title = text(first(card, lambda n: n.tag == "span" and "title" in n.attrs))
        if not title:
            title = text(first(heading, lambda n: n.tag == "span"))
        anchor = first(heading, lambda n: n.tag == "a")
        salary = first(card, lambda n: n.has("div", "salary-snippet-container")
                       or n.has("div", "metadata", "salary-snippet"))
        out.append({
            "card_no": card_no,
            "title": title,
            "company": text(first(card, lambda n: n.has("span", "companyName"))),
            "location": text(first(card, lambda n: n.has("div", "companyLocation"))),
            "salary_raw": text(salary),
            "date_posted": text(first(card, lambda n: n.has("span", "date"))),
            "job_url": (view_prefix + attr(anchor, "id").replace("job_", "")) if anchor else "",
        })
    return out


def indeed_cards(html: str, view_prefix: str = INDEED_VIEW_PREFIX) -> list[dict]:
    """The titled cards of an indeed result page."""
    return [row for row in _indeed_rows(parse(html), view_prefix) if row["title"]]


def linkedin_detail(html: str) -> dict:
    root = parse(html)
    block = first(root, lambda n: n.has("div", "show-more-less-html__markup"))
    if block is None:
        return {"description": "", "salary_raw": ""}
    salary = first(root, lambda n: n.has("span", "compensation__salary")
                   or n.has("div", "salary-main-rail__salary-info"))
    return {"description": text(block, apart=True), "salary_raw": text(salary, apart=True)}


def indeed_detail(html: str) -> dict:
    root = parse(html)
    block = first(root, lambda n: n.attrs.get("id") == "jobDescriptionText")
    return {"description": text(block, apart=True)}


# ---- Spark jobs ----------------------------------------------------------------

CARD_PASS = ["page_id", "run_id", "page_no", "source", "search_query", "search_location",
             "fetched_at"]
LINKEDIN_CARD_SCHEMA = ("page_id bigint, run_id string, page_no int, source string, "
                        "search_query string, search_location string, fetched_at timestamp, "
                        "card_no int, title string, company string, location string, "
                        "date_posted string, job_url string")
INDEED_CARD_SCHEMA = LINKEDIN_CARD_SCHEMA + ", salary_raw string"


# A batch may hold thousands of pages.  Their texts, cards and descriptions become Python
# objects for so many of them only, whatever the size of a batch.
PAGES_AT_ONCE = 100


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _beside_pages(pages: pa.RecordBatch, of_page: list[int], rows: list[dict], fields: list[str]) -> pa.RecordBatch:
    """``rows`` with the other columns of the page that each is from."""
    kept = [c for c in pages.schema.names if c != "html"]
    at = pa.array(of_page, pa.int64())
    found = [pa.array([row[f] for row in rows], pa.int32() if f == "card_no" else pa.string()) for f in fields]
    return pa.RecordBatch.from_arrays([*(pages[c].take(at) for c in kept), *found], names=[*kept, *fields])


def _cards_job(extract: Callable[[str], list[dict]], fields: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages in _few_pages(batches):
            cards = [(i, card) for i, html in enumerate(pages["html"].to_pylist()) for card in extract(html)]
            yield _beside_pages(pages, [i for i, _ in cards], [card for _, card in cards], fields)
    return run


def _pages(pages: DataFrame, source: str, kind: str, partitions: int | None) -> DataFrame:
    """The pages of one board and kind, dealt over ``partitions`` tasks where given."""
    found = pages.filter((F.col("source") == source) & (F.col("kind") == kind))
    return found.repartition(partitions) if partitions else found


def extract_linkedin_cards(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per titled card of stored linkedin result pages, with page fields."""
    fields = ["card_no", "title", "company", "location", "date_posted", "job_url"]
    return ((_pages(pages, "linkedin", "search", partitions).select(*CARD_PASS, "html"))
            .mapInArrow(_cards_job(linkedin_cards, fields), LINKEDIN_CARD_SCHEMA))


def extract_indeed_cards(pages: DataFrame, view_prefix: str = INDEED_VIEW_PREFIX,
                         partitions: int | None = None) -> DataFrame:
    """One row per titled card of stored indeed result pages, with page fields."""
    fields = ["card_no", "title", "company", "location", "date_posted", "job_url", "salary_raw"]
    return ((_pages(pages, "indeed", "search", partitions).select(*CARD_PASS, "html"))
            .mapInArrow(_cards_job(lambda h: indeed_cards(h, view_prefix), fields),
                         INDEED_CARD_SCHEMA))


def _details_job(extract: Callable[[str], dict], fields: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages in _few_pages(batches):
            found = [extract(html) for html in pages["html"].to_pylist()]
            yield _beside_pages(pages, list(range(len(found))), found, fields)
    return run


def extract_linkedin_details(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Description and salary text of each stored linkedin detail page."""
    return ((_pages(pages, "linkedin", "detail", partitions).select(
                "page_id", "run_id", "url", "fetched_at", "html"))
            .mapInArrow(_details_job(linkedin_detail, ["description", "salary_raw"]),
                         "page_id bigint, run_id string, url string, fetched_at timestamp, "
                         "description string, salary_raw string"))


def extract_indeed_details(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Description text of each stored indeed detail page."""
    return ((_pages(pages, "indeed", "detail", partitions).select(
                "page_id", "run_id", "url", "fetched_at", "html"))
            .mapInArrow(_details_job(indeed_detail, ["description"]),
                         "page_id bigint, run_id string, url string, fetched_at timestamp, "
                         "description string"))


ASSEMBLED = ["page_id", "run_id", "page_no", "card_no", "source", "title", "company", "location",
             "date_posted", "job_url", "description", "salary_raw", "search_query",
             "search_location", "scraped_at"]


def _latest_detail(details: DataFrame) -> DataFrame:
    """One detail page per (run, url): the latest fetch, then the largest page id."""
    w = Window.partitionBy("run_id", "url").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return (details.filter(F.col("url") != "")
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .drop("_r", "page_id", "fetched_at"))


def iso_text(ts: F.Column) -> F.Column:
    """Zone-less ISO text of a UTC timestamp, with microseconds."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def assemble_postings(pages: DataFrame, view_prefix: str = INDEED_VIEW_PREFIX,
                      ordered: bool = True) -> DataFrame:
    """Raw postings from stored pages: each card with its run's detail page for
    the same link, stamped with the board, search terms and fetch time of its
    result page.  Arrival order is (run_id, page_no, card_no)."""
    li_cards = extract_linkedin_cards(pages)
    li_details = _latest_detail(extract_linkedin_details(pages))
    li = (li_cards.join(li_details.withColumnRenamed("url", "job_url"),
                        ["run_id", "job_url"], "left")
          .withColumn("description", F.coalesce("description", F.lit("")))
          .withColumn("salary_raw", F.coalesce("salary_raw", F.lit(""))))
    in_cards = extract_indeed_cards(pages, view_prefix)
    in_details = _latest_detail(extract_indeed_details(pages))
    ind = (in_cards.join(in_details.withColumnRenamed("url", "job_url"),
                         ["run_id", "job_url"], "left")
           .withColumn("description", F.coalesce("description", F.lit(""))))
    both = li.unionByName(ind)
    out = both.withColumn("scraped_at", iso_text(F.col("fetched_at"))).select(*ASSEMBLED)
    return out.orderBy("run_id", "page_no", "card_no") if ordered else out


LOST = ["company", "location", "date_posted", "job_url"]   # what a card may have lost
HEALTH = {"company": "no_company", "location": "no_location", "date_posted": "no_date", "job_url": "no_link"}


def _look_at_results(view_prefix: str):
    """A row for each result page and one for each of its cards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages in _few_pages(batches):
            rows = []
            for source, run_id, html in zip(*(pages[c].to_pylist() for c in ("source", "run_id", "html"))):
                root = parse(html)
                linkedin = source == "linkedin"
                blocked = first(root, _is_list if linkedin else _is_card_box) is None
                rows.append((source, run_id, int(blocked), 0, 0, *[0] * len(LOST), ""))
                for card in _linkedin_rows(root) if linkedin else _indeed_rows(root, view_prefix):
                    titled = bool(card["title"])
                    rows.append((source, run_id, 0, 1, int(not titled),
                                 *[int(titled and not card[c]) for c in LOST], card["job_url"] if titled else ""))
            names = ["source", "run_id", "blocked_pages", "cards", "untitled", *HEALTH.values(), "url"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.string() if name in ("source", "run_id", "url") else pa.int64())
                 for name, column in zip(names, zip(*rows))], names=names)
    return run


def scrape_health(pages: DataFrame, view_prefix: str = INDEED_VIEW_PREFIX) -> DataFrame:
    """What each scrape run lost, per board: blocked result pages, cards without a title
    or other fields, and links whose detail page or description is missing.

    Many blocked pages mean that the board shuts the scraper out; a field that all
    cards lack means that its markup has changed.
    """
    counts = pages.groupBy("source", "run_id").agg(
        F.count_if(F.col("kind") == "search").alias("search_pages"),
        F.count_if(F.col("kind") == "detail").alias("detail_pages"))
    numbers = ["blocked_pages", "cards", "untitled", *HEALTH.values()]
    schema = "source string, run_id string, " + ", ".join(f"{n} long" for n in numbers) + ", url string"
    seen = (pages.where("kind = 'search' AND source IN ('linkedin', 'indeed')").select("source", "run_id", "html")
            .mapInArrow(_look_at_results(view_prefix), schema))
    details = (_latest_detail(extract_linkedin_details(pages)).select("run_id", "url", "description")
               .withColumn("source", F.lit("linkedin"))
               .unionByName(_latest_detail(extract_indeed_details(pages)).select("run_id", "url", "description")
                            .withColumn("source", F.lit("indeed"))))
    linked = F.col("url") != ""
    found = seen.join(details, ["source", "run_id", "url"], "left").groupBy("source", "run_id").agg(
        *[F.sum(n).alias(n) for n in numbers],
        F.count_if(linked & F.col("description").isNull()).alias("no_detail"),
        F.count_if(linked & (F.col("description") == "")).alias("no_description"))
    return counts.join(found, ["source", "run_id"], "left").na.fill(0)

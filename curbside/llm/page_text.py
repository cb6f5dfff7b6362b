"""Main text of web pages, by templates deduced from pages of one host.

Pages of a host share a template. Its pieces are tags and phrases, told apart by
the elements they stand in. Pieces that occur in the same pages, the same number
of times, form a class. A class belongs to the template if it spans enough
pages, its pieces always follow one another in the same order, and each run of
them lies between two pieces of any other class or around its runs. What stands
between the pieces are slots, which hold what differs from page to page. The
article is read from the slots: those inside the page's article element or, on
pages without one, all outside menus, notices and other furniture.

How often a piece occurs in each page is kept as one sum of hashes, so a host
with a third of all pages needs no task of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import read_table, stored

# Pages a class must span, and the share of the host's pages, to belong to a template.
LEAST_PAGES = 3
LEAST_SHARE = 0.5
# An article with a smaller share of text in slots is a copy of others, not a template with other content.
LEAST_OWN = 0.5
# Parts into which the pages of each host are dealt when they meet its template.
SALTS = 64
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>])*)>|<[!?][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
FURNITURE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"}
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookie\w*|consent|notice|newsletter|subscribe|popup|modal"
    r"|sidebar|widget|related|share|social|menu|nav\w*|breadcrumb\w*|footer|comment\w*|repl(?:y|ies)|disqus\w*"
    r"|login|signup|search)(?:$|[\s_-])|(?:^|\s)side(?:$|\s)",
    re.IGNORECASE,
)
HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE_TAGS = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLE_TAGS = ("article", "main")


def blocks(html: str) -> Iterator[tuple[str, bool, bool]]:
    """(text, inside an article, inside furniture) of each block of a page."""
    return (part[1:] for part in parts(html) if part[1])


def parts(html: str) -> Iterator[tuple[int, str, bool, bool]]:
    """(path, text, inside an article, inside furniture) of each element's start and each block of a page.

    The path is a hash of the names of all open elements; the start of an element has no text.

    An element left open ends with its parent. A closing tag without an open
    element is passed over. What follows the last ``>`` can't hold a tag and is text.
    """
    end = html.rfind(">") + 1
    open_tags: list[tuple[str, int, bool, bool]] = []  # name, path, in an article, in furniture
    words: list[str] = []
    unclosed = False  # a comment or script that goes on to the end
    for piece in PIECE.finditer(html, 0, end):
        name = piece[3]
        if not name:
            if piece[0][0] != "<" or piece[0] == "<":
                words.append(piece[0])
            elif piece.end() == end:
                closing = rf"</{piece[1]}\s*>\Z" if piece[1] else r"-->\Z" if piece[0].startswith("<!--") else ">"
                unclosed = not re.search(closing, piece[0], re.IGNORECASE)
            continue
        name = name.lower()
        if name not in INLINE_TAGS and words:
            yield from _block(words, open_tags)
            words = []
        elif name == "br":
            words.append(" ")
        if piece[2]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
        elif name not in VOID_TAGS and name not in INLINE_TAGS:
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            _, path, article, furniture = open_tags[-1] if open_tags else ("", 0, False, False)
            named = " ".join("".join(m) for m in NAMED.findall(piece[4]))
            aside = name in FURNITURE_TAGS - {"header"} or bool(FURNITURE_NAMES.search(named))
            # A header inside an article holds its title.
            aside = aside or not article and (name == "header" or bool(HEADER_NAMES.search(named)))
            path, article = crc32(f"/{name}".encode(), path), article or name in ARTICLE_TAGS
            furniture = furniture or aside and name not in ("html", "body")
            open_tags.append((name, path, article, furniture))
            yield path, "", article, furniture
    if not unclosed:
        words.append(html[end:].partition("<!--")[0])
    yield from _block(words, open_tags)


def _block(words: list[str], open_tags: list[tuple[str, int, bool, bool]]) -> Iterator[tuple[int, str, bool, bool]]:
    text = " ".join(unescape("".join(words)).split())
    if text:
        path, article, furniture = open_tags[-1][1:] if open_tags else (0, False, False)
        yield path, text, article, furniture


def _piece(path: int, text: str) -> int:
    """A number for a tag or phrase and the elements it stands in."""
    return int.from_bytes(blake2b(f"{path} {text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, page, pieces, times): the pieces of each page in order, and how often each has occurred by then."""
    for batch in batches:
        pieces, times = [], []
        for html in batch.column("html"):
            seen: Counter[int] = Counter()
            pieces.append([_piece(path, text) for path, text, _, furniture in parts(html.as_py()) if not furniture])
            times.append([])
            for piece in pieces[-1]:
                seen[piece] += 1
                times[-1].append(seen[piece])
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), batch.column("page"), pa.array(pieces, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))],
            names=["host", "page", "pieces", "times"],
        )


def class_orders(pieces: list[int], classes: dict[int, int]) -> dict[int, tuple[int, ...] | None]:
    """The order in which each class's pieces follow one another on a page.

    ``classes`` gives the class of each piece of a template. The order is ``None``
    if it changes within the page, or if a run of the class is cut by
    pieces of a run around it.
    """
    sizes = Counter(classes.values())
    orders: dict[int, tuple[int, ...] | None] = {}
    runs: list[tuple[int, list[int]]] = []  # unfinished runs, each in a slot of the one before
    unfinished: set[int] = set()
    for piece in pieces:
        name = classes.get(piece)
        if name is None:
            continue
        if name not in unfinished:
            runs.append((name, []))
            unfinished.add(name)
        while runs[-1][0] != name:
            cut = runs.pop()[0]
            unfinished.discard(cut)
            orders[cut] = None
        run = runs[-1][1]
        run.append(piece)
        if len(run) == sizes[name]:
            runs.pop()
            unfinished.discard(name)
            if orders.setdefault(name, tuple(run)) != tuple(run) or len({*run}) < len(run):
                orders[name] = None
    return orders | dict.fromkeys(unfinished)


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, class, order) of each page's classes; the order is a hash, null for classes that don't nest."""
    for batch in batches:
        found = []
        for host, pieces, template in zip(*(batch.column(c).to_pylist() for c in ("host", "pieces", "template")), strict=True):
            orders = class_orders(pieces, {x["piece"]: x["class"] for x in template})
            found += [(host, name, order and _piece(0, str(order))) for name, order in orders.items()]
        hosts, names, orders = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(names, pa.int64()), pa.array(orders, pa.int64())], names=["host", "class", "order"]
        )


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, template in zip(batch.column("html"), batch.column("template").to_pylist(), strict=True):
            known = {x["piece"] for x in template or ()}
            found = [(text, article, bool(known) and _piece(path, text) in known)
                     for path, text, article, furniture in parts(html.as_py()) if text and not furniture]
            inside = [text for text, article, _ in found if article]
            own = [text for text, article, shared in found if not shared and (article or not inside)]
            # What copies of a page share is no template.
            if not own or inside and sum(map(len, own)) < LEAST_OWN * sum(map(len, inside)):
                own = inside or [text for text, *_ in found]
            texts.append("\n".join(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def _with_template(rows: DataFrame, templates: DataFrame, how: str, *key: str) -> DataFrame:
    """``rows`` with their host's template; the rows of each host are dealt over many tasks by ``key``."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*key), F.lit(SALTS)).cast("int"))
    copies = templates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, ["host", "salt"], how)


def host_templates(pages: DataFrame) -> DataFrame:
    """(``host``, ``template``): the pieces of each host's template, each with its class.

    ``pages`` has the columns ``host``, ``page`` (a hash) and ``html``.
    """
    read = stored(pages.mapInArrow(_pieces, "host string, page long, pieces array<long>, times array<int>"), "pieces")
    each = read.select("host", "page", F.explode(F.arrays_zip("pieces", "times")).alias("at")).select("host", "page", "at.*")
    # Signed hashes of 32 bits, whose sum stays small.
    occurrence = F.shiftright(F.xxhash64("page", "times"), 32)
    counts = each.groupBy("host", F.col("pieces").alias("piece")).agg(
        F.count_if(F.col("times") == 1).alias("pages"), F.sum(occurrence).alias("signature")
    )
    hosts = read.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    spanning = counts.where(F.col("pages") >= LEAST_PAGES).join(hosts, "host").where(F.col("pages") >= LEAST_SHARE * F.col("host_pages"))
    classed = stored(spanning.select("host", "piece", F.xxhash64("pages", "signature").alias("class")), "classes")

    def by_host(pieces: DataFrame) -> DataFrame:
        return pieces.groupBy("host").agg(F.collect_list(F.struct("piece", "class")).alias("template"))

    orders = _with_template(read.select("host", "page", "pieces"), by_host(classed), "inner", "page").select("host", "pieces", "template")
    nested = (
        orders.mapInArrow(_orders, "host string, class long, order long").groupBy("host", "class")
        .agg(F.min("order").alias("least"), F.max("order").alias("most"), F.count_if(F.col("order").isNull()).alias("broken"))
        .where("least = most and broken = 0")
    )
    return by_host(classed.join(nested, ["host", "class"], "left_semi"))


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(``page_id``, ``url``, ``text``): the article of each page.

    Blocks stand in page order, one per line, with character references
    decoded and white space inside a block made one space. Text inside menus,
    headers, footers, sidebars, notices, adverts, forms and reader comments is
    left out, and so are the phrases of its host's template. A page without an
    article element gives all its other text. If nothing else is left, or less than
    half of an article, as on copies of one page, the template's phrases stay.

    A null page is empty and has an empty text; a null url is a host of its
    own. Repeated rows give repeated results; an empty table gives an empty
    one. Further columns are ignored.
    """
    rows = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).alias("html")
    ).withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")))
    templates = host_templates(rows.select("host", F.xxhash64("page_id", "html").alias("page"), "html"))
    placed = _with_template(rows, templates, "left", "page_id", "url").select("page_id", "url", "html", "template")
    return placed.mapInArrow(_main_text, rows.select("page_id", "url", F.col("html").alias("text")).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages of the folder, with its length in characters."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))

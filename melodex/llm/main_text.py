"""Extract the main text of web pages by differencing neighbouring pages of a host.

A page is read as lines, one for each block of text. Pages of a host are put in order of their URL's path,
and each page is compared with the neighbour whose path is more like its own: lines in their longest
common subsequence are the site's furniture and go. The markup then has its say: lines in elements that
declare themselves menus, headers, footers, adverts, forms or comments go too, and if a page declares an
article, only lines of that remain. Articles may quote each other, so within one a shared line goes only if it is a
notice of the site: most pages of the host have it in their articles, it stands near an end, and it is no heading.
Where most of the article's text would go like that, it is a copy of other articles, and its lines stay.

Only hashes of lines travel to the comparison. The order of pages is found by a distributed sort, so a host
may have any number of pages.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from html import unescape
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodex.llm.bytes import slices
from melodex.llm.columns import add_columns
from melodex.llm.tables import small_side


_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^"'>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|aria-label|itemprop|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f\v ]+")

RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
"""Elements whose content is no markup."""
SILENT = RAW | frozenset("head nav header footer aside form template noscript button select svg math object canvas audio video dialog menu".split())
"""Elements whose content is no main text."""
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
FURNITURE = frozenset("""ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related
    reply replies respond share sharing shares sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
"""Words of which an element's class or id consists if it marks no main text."""
PLACES = frozenset("area bar block bottom box buttons container icons left links list posts primary right secondary site slot top unit wrapper".split())
"""Words that can stand beside those of FURNITURE."""
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())


def _names_furniture(name: str) -> bool:
    words = set(re.findall("[a-z]+", name))
    return bool(words & FURNITURE) and words <= FURNITURE | PLACES


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in SILENT and not (name == "header" and in_article):
        return True
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "style" and re.search(r"display\s*:\s*none", value) or key == "role" and value in ROLES:
            return True
        if key in ("class", "id") and name not in HEADINGS | {"html", "body", "article", "main"} and any(map(_names_furniture, value.split())):
            return True
    return False


FURNISHING, PLAIN, ARTICLE = range(3)
_HEADING = re.compile(r"<(h[1-6])\b[^>]*>(.*?)</\1\b", re.S | re.I)
END_LINES = 3
"""How many lines at each end of an article can be notices."""


def _declared(lines: list[tuple[str, int]], marks: list[tuple[int, int, bool]], wrappers: set[int]) -> list[tuple[str, int]]:
    """Lines with what holds for them, from the innermost mark of each. A mark comes after those around it."""
    sizes = [0] * len(marks)
    for text, mark in lines:
        sizes[mark] += len(text)
    for mark in range(len(marks) - 1, 0, -1):
        sizes[marks[mark][0]] += sizes[mark]
    believed = {k for k, (_, kind, _) in enumerate(marks) if kind == FURNISHING and not (k in wrappers and 2 * sizes[k] > sizes[0])}

    def states() -> list[int]:
        found = [PLAIN]
        for k, (outer, kind, _) in enumerate(marks[1:], 1):
            found.append(FURNISHING if k in believed or found[outer] == FURNISHING else ARTICLE if kind == ARTICLE else found[outer])
        return found

    found = states()
    articles = [k for k, (_, kind, _) in enumerate(marks) if kind == ARTICLE and sizes[k]]
    if articles and not any(found[k] == ARTICLE for k in articles):
        outer = max(articles, key=lambda k: (sizes[k], -k))
        rest = sizes[0] - sum(sizes[k] for k in believed if found[marks[k][0]] != FURNISHING)
        if 2 * sizes[outer] > rest:  # a shorter one is a teaser beside the page's text
            while outer:
                believed.discard(outer)
                outer = marks[outer][0]
            found = states()
    return [(text, found[mark]) for text, mark in lines]


def page_lines(html: str) -> list[tuple[str, int]]:
    """The page's lines, each with what its elements declare it to be.

    An element that declares itself no main text is believed unless it holds the page's only article, or is a
    form or told by its attributes and holds most of the page's text.
    """
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    marks: list[tuple[int, int, bool]] = [(0, PLAIN, False)]  # elements that declare something: the mark around, what, if in an article
    wrappers: set[int] = set()  # marks of forms and of elements told by their attributes
    opened: list[tuple[str, int]] = []  # elements, each with the mark outside of it
    mark, at = 0, 0

    def end_line() -> None:
        text = _BLANKS.sub(" ", unescape("".join(parts))).strip()
        if text:
            lines.append((text, mark))
        parts.clear()

    while True:
        tag = _MARKUP.search(html, at)
        parts.append(html[at : tag.start() if tag else len(html)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        furniture = not tag[1] and _is_furniture(name, tag[3], marks[mark][2])
        if name == "br":
            parts.append(" ")
        if name in INLINE and not furniture and not (tag[1] and any(name == n for n, _ in opened)):
            continue
        end_line()
        if tag[1]:
            depth = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == name), None)
            if depth is not None:
                mark = opened[depth][1]
                del opened[depth:]
        elif name in RAW:
            close = re.compile(rf"</{re.escape(name)}(?=[\s/>]|\Z)[^>]*(?:>|\Z)", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif name not in VOID:
            if name == "p" and opened and opened[-1][0] == "p":  # a paragraph ends the one before it
                mark = opened.pop()[1]
            opened.append((name, mark))
            if furniture or name in ("article", "main"):
                marks.append((mark, FURNISHING if furniture else ARTICLE, marks[mark][2] or not furniture))
                mark = len(marks) - 1
                if furniture and (name == "form" or name not in SILENT):
                    wrappers.add(mark)
    end_line()
    return _declared(lines, marks, wrappers)


def _common(one: list[int], other: list[int]) -> set[int]:
    """Positions in `one` of a longest common subsequence of the two lists, by rows of bits."""
    places: dict[int, int] = {}
    other = list(filter(set(one).__contains__, other))
    for k, value in enumerate(one):
        places[value] = places.get(value, 0) | 1 << k
    full, row, rows = (1 << len(one)) - 1, (1 << len(one)) - 1, []
    for value in other:
        met = row & places.get(value, 0)
        row = (row + met | row - met) & full
        rows.append(row)
    found, k = set(), len(one) - 1
    for step in range(len(other) - 1, -1, -1):
        before = rows[step - 1] if step else full
        while k >= 0 and rows[step] >> k & 1:
            k -= 1
        if k < 0:
            break
        if before >> k & 1:
            found.add(k)
            k -= 1
    return found


def _site(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit(url or "")
        return parts.netloc.lower(), parts.path + "?" + parts.query
    except ValueError:
        return "", url or ""


def _line_hashes(lines: list[tuple[str, int]]) -> list[int]:
    """Hashes that differ for an article's line and an equal one in the furniture."""
    return [xxhash.xxh3_64_intdigest(text, seed=state) >> 1 for text, state in lines]


def _read(pages: DataFrame) -> DataFrame:
    """Each page's place on the web, and hashes of its lines."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            hosts, paths = zip(*map(_site, batch.column("url").to_pylist()), strict=True)
            hashes = [_line_hashes(page_lines(html or "")) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_key"), pa.array(hosts), pa.array(paths), pa.array(hashes, pa.list_(pa.int64()))], names)

    names = ["page_key", "host", "path", "hashes"]
    return pages.mapInArrow(read, "page_key long, host string, path string, hashes array<long>")


def _notices(read: DataFrame) -> DataFrame:
    """The lines that over half of a host's pages have, and three at least: host, common. Pages have twice as many at most."""
    own = read.where("host != ''").select("host", "page_key", F.array_distinct("hashes").alias("hashes"))
    pages = own.groupBy("host").agg(F.count("*").alias("pages"))
    lines = own.select("host", F.explode("hashes").alias("line")).groupBy("host", "line").agg(F.count("*").alias("found")).where("found >= 3")
    return lines.join(pages, "host").where("2 * found > pages").groupBy("host").agg(F.collect_list("line").alias("common"))


def _shared_lines(read: DataFrame) -> DataFrame:
    """For each page, the lines that the nearest page of its host has too, and those that most have: page_key, shared, common."""
    order = (read.where("host != ''").orderBy("host", "path", "page_key")
             .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    # places count on within a partition; how many pages lie before each partition makes them consecutive
    order = order.withColumn("part", F.shiftright("place", 33))
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = order.groupBy("part").count().select("part", before.alias("before"))
    order = order.join(sizes, "part").withColumn("place", F.expr("before + (place & 8589934591)"))
    common = (order.join(small_side(_notices(order).checkpoint(), F.size("common") * 8 + 64), "host")
              .select("page_key", F.array_intersect("hashes", "common").alias("common")).where("size(common) > 0").dropDuplicates(["page_key"]))
    sides = order.select("page_key", "host", "path", "hashes", F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"))
    others = order.select("place", "host", F.col("path").alias("other_path"), F.col("hashes").alias("other"))
    pairs = sides.join(others, ["place", "host"]).select("page_key", "place", "path", "hashes", "other_path", "other")

    def differ(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            shared = [[r["hashes"][k] for k in sorted(_common(r["hashes"], r["other"]))] for r in rows]
            alike = [len(os.path.commonprefix([r["path"], r["other_path"]])) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("page_key"), pa.array(alike, pa.int64()), batch.column("place"), pa.array(shared, pa.list_(pa.int64()))], ["page_key", "alike", "place", "shared"])

    return (pairs.mapInArrow(differ, "page_key long, alike long, place long, shared array<long>")
            .groupBy("page_key").agg(F.max(F.struct("alike", "place", "shared"))["shared"].alias("shared")).where("size(shared) > 0")
            .join(common, "page_key", "left"))


def main_text(pages: DataFrame, *, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Add main_text to each page: its main lines in order, joined by line breaks, empty if it has none.

    White space within a line counts as one space, and character references are decoded. A page without a
    usable URL, or the only one of its host, loses declared furniture only. Null pages are empty. Of repeated
    pages, which are each other's neighbours, only declared articles remain.
    """
    keyed = pages.withColumn("__page", F.xxhash64(url_column, html_column))
    read = _read(keyed.select(F.col("__page").alias("page_key"), F.col(url_column).alias("url"), F.col(html_column).alias("html")))
    shared = _shared_lines(read).select(F.col("page_key").alias("__page"), F.col("shared").alias("__shared"), F.col("common").alias("__common")).checkpoint()
    keyed = keyed.join(small_side(shared, F.size("__shared") * 16 + 32), "__page", "left")

    def notices(html: str, main: list[tuple[str, bool]]) -> list[bool]:
        """Which shared lines of an article are notices of the site."""
        headings = {text for _, inner in _HEADING.findall(html) for text, _ in page_lines(inner)} if any(both for _, both in main) else ()
        return [both and text not in headings and min(k, len(main) - 1 - k) < END_LINES for k, (text, both) in enumerate(main)]

    def extract(rows: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for html, shared, common in zip(*(rows.column(c).to_pylist() for c in (html_column, "__shared", "__common")), strict=True):
            lines, gone = page_lines(html or ""), set(shared or ())
            wanted = max((state for _, state in lines), default=PLAIN)
            main = [(text, line in gone) for (text, state), line in zip(lines, _line_hashes(lines), strict=True) if state == wanted != FURNISHING]
            if wanted == ARTICLE and gone:
                main = [(text, line in gone & set(common or ())) for (text, state), line in zip(lines, _line_hashes(lines), strict=True) if state == ARTICLE]
                main = [(text, notice) for (text, _), notice in zip(main, notices(html, main), strict=True)]
            copied = wanted == ARTICLE and 2 * sum(len(text) for text, both in main if both) > sum(len(text) for text, _ in main)
            texts.append("\n".join(text for text, both in main if copied or not both))
        return [pa.array(texts, pa.string())]

    return add_columns(keyed, html_column, "main_text string", extract).drop("__page", "__shared", "__common")


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))

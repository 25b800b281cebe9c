"""Main text of web pages: stated roles of elements, and a style tree of each site for the rest."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.session import keep, table_path

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
                       |<(script|style|template|noscript|textarea|select|iframe|svg)\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</\1\s*>|\Z)
                       |<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.I | re.S | re.X)
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
# Elements, and whole names in class, id or role, that say what isn't main text.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "head", "title", "button", "dialog", "menu"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
               "cookies", "disclaimer", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
               "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar"}
MAIN_TAGS = {"article", "main"}
# Names alone never make these side matter.
WHOLE_TAGS = MAIN_TAGS | {"html", "body"}
# What a start tag ends without a closing tag: an open paragraph, or the item, term or cell before.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "dialog", "dd", "div", "dl", "dt", "fieldset", "figcaption",
                  "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol",
                  "p", "pre", "search", "section", "summary", "table", "ul"}
ITEM_PARTS = INLINE | {"address", "div", "p"}
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
MAX_BROADCAST_PATHS = 100_000
HEADING = r"(^|/)h[1-6](\.[^/]*)?$"


def text_blocks(page: str | None) -> list[tuple[str, str, bool]]:
    """(path, text, in the article) of each block outside elements with a stated side role.

    The path names the open elements with their classes and ids. A closing tag
    ends the nearest open element of its name and all that stand open inside; one
    without an open element is ignored. Paragraphs, list items, terms and cells
    may also end without one, as HTML allows. Character references are decoded.
    A class, id or role never drops the page's body, an article, or what holds one.
    """
    found, pieces, stack = [], [], []
    # Elements with a side name, by number: those open now, and those that turned out to hold an article.
    named, cleared = [], set()
    aside = main = done = count = 0

    def end_block():
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((("/".join(s[1] for s in stack if s[0] not in INLINE), text, main > 0), tuple(named)))
        pieces.clear()

    def end_elements(first: int):
        nonlocal aside, main
        if any(s[4] for s in stack[first:]):
            end_block()
        for _, _, side, own, by_name in stack[first:]:
            aside, main = aside - side, main - own
            if by_name:
                named.pop()
        del stack[first:]

    def end_open(names: set[str], through: set[str] | None):
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in names:
                return end_elements(k)
            if stack[k][0] == "table" or through is not None and stack[k][0] not in through:
                return None
    for token in TOKEN.finditer(page or ""):
        if not aside:
            pieces.append(page[done:token.start()])
        done = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            last = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if last is not None:
                end_elements(last)
            continue
        if tag in ENDS_BEFORE:
            end_open(ENDS_BEFORE[tag], None if tag[0] == "t" else ITEM_PARTS)
        if tag in ENDS_PARAGRAPH:
            end_open({"p"}, INLINE)
        if tag not in VOID and not attributes.endswith("/"):
            roles = " ".join("".join(filter(None, m)) for m in ROLE.findall(attributes)).lower()
            side = tag in ASIDE_TAGS
            by_name = not side and tag not in WHOLE_TAGS and not ASIDE_NAMES.isdisjoint(roles.split())
            if (side or by_name) and pieces:
                end_block()
            # Articles inside an article are its comments and the like.
            if tag in MAIN_TAGS and not any(s[0] == "article" for s in stack):
                cleared.update(named)
            stack.append((tag, f"{tag}.{roles}" if roles else tag, side, tag in MAIN_TAGS, by_name))
            aside, main = aside + side, main + (tag in MAIN_TAGS)
            if by_name:
                count += 1
                named.append(count)
    if not aside:
        pieces.append((page or "")[done:])
    end_block()
    return [block for block, inside in found if cleared.issuperset(inside)]


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              least_importance: float = 0.3, least_pages: int = 5) -> DataFrame:
    """The main text of each page, without what its site repeats around it.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments go by
    the role that tag, class or id states by its whole name. If a page has an article, its text is
    the article's. The pages of a host are merged into a tree of element paths.
    The importance of a path is the entropy of what stands there over the host's
    pages, divided by the largest possible one. Pages with the same blocks count
    as one, and so do equal blocks at one path of a page. Paths where something
    stands on at least `least_pages` pages and whose importance is below
    `least_importance` go, inside articles too. A heading belongs to what follows:
    it stays if the next block does, or the one after a second heading.

    Returns one row per input row: the id, the url and text: blocks in page
    order with one space between, empty for a null or empty page. Rows without a
    url form one site. Other columns are ignored.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for page in frame["html"]:
                blocks = text_blocks(page)
                article = [b for b in blocks if b[2]]
                out.append([{"path": path, "text": text} for path, text, _ in article or blocks])
            yield frame[["id", "url", "site"]].assign(blocks=out)

    key = pages.schema[id_col].dataType.simpleString()
    parsed = keep(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                               F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
                               .alias("site"))
                  .mapInPandas(parse, f"id {key}, url string, site string, blocks array<struct<path string, text string>>"),
                  "main_text")
    # On how many different pages each content of a path stands, then the entropy of the path.
    contents = (parsed.select("site", F.xxhash64("blocks").alias("page"), F.explode(F.array_distinct("blocks")).alias("b"))
                .select("site", "b.path", F.xxhash64("b.text").alias("content"), "page").distinct()
                .groupBy("site", "path", "content").agg(F.count(F.lit(1)).alias("n")))
    low = (contents.groupBy("site", "path").agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.sum(F.expr("n * ln(n)")).alias("same"))
           .where((F.col("most") >= least_pages) & (1 - F.col("same") / F.col("all") / F.log("all") < least_importance))
           .groupBy("site").agg(F.collect_list("path").alias("low")))
    low = keep(low, "main_text")
    if (low.select(F.sum(F.size("low"))).first()[0] or 0) <= MAX_BROADCAST_PATHS:
        low = F.broadcast(low)

    def matters(block):
        return block.isNotNull() & ~F.coalesce(F.array_contains("low", block["path"]), F.lit(False))

    def heads(block, i):
        following = F.get("blocks", i + 1)
        return F.rlike(block["path"], F.lit(HEADING)) & (
            matters(following) | F.coalesce(F.rlike(following["path"], F.lit(HEADING)), F.lit(False)) & matters(F.get("blocks", i + 2)))

    kept = F.filter("blocks", lambda block, i: matters(block) | heads(block, i))
    return parsed.join(low, "site", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col),
        F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"))


def page_main_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of all `pages` and its length in characters."""
    return main_text(spark.read.parquet(table_path(table_dir, "pages"))).withColumn(
        "n_chars", F.length("text").cast("long"))

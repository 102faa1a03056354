"""The main text of web pages.

Markup settles most of a page: scripts, styles, menus, forms and the like are never main
text, and where a page names its article, the article is. For pages that do not name one,
the site's own repetition decides. The remaining words of all such pages of a host form one
token stream with page ends, whose suffixes are compared by their first eight words: a
suffix found on at least three different pages starts a repeated substring, longer repeats
are chains of such suffixes, and the words they cover are boilerplate. The runs of words
that stay are unique to the page.

The suffixes are ordered by a shuffle on host and leading words, so a host of any size is
spread over all tasks, and pages that are copies of each other count as one page.

Defined results: a null, empty or purely decorative page has an empty text. Repeated rows
give repeated results. A null url is a host of its own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shared import read_table, save_table

REPEAT_WORDS = 8
REPEAT_PAGES = 3
NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
# the rest of a tag, where a quoted value may hold ">"; nothing is tried twice
REST = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
NEVER = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "svg", "object", "menu"}
# Words in class, id or role that mark a part as something other than main text.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies",
         "consent", "notice", "alert", "popup", "modal", "nav", "navbar", "navigation", "menu", "breadcrumb",
         "breadcrumbs", "sidebar", "footer", "header", "comment", "comments", "disqus", "reply", "replies",
         "share", "social", "related", "newsletter", "subscribe", "signup", "login", "search", "complementary",
         "contentinfo"}
# Words that may stand beside these in one name, such as site-footer. Other names, such as
# has-sidebar or related-work, say something about the text and not what it is.
LAYOUT = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "icons",
          "inner", "item", "items", "left", "link", "links", "list", "main", "outer", "page", "posts", "primary", "right",
          "secondary", "section", "site", "top", "widget", "wrap", "wrapper"}
ARTICLE = {"article", "main"}


def _is_marked(names: str) -> bool:
    """Whether one of the names in a class, id or role is made of marks."""
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if words & MARKS and words <= MARKS | LAYOUT:
            return True
    return False


def _role(name: str, attributes: str) -> str:
    """'' for an ordinary element, 'never' or 'marked' for one without main text, 'article' for the article."""
    if name in NEVER:
        return "never"
    marked = False
    if "=" in attributes:
        for key, *values in ATTRIBUTE.findall(attributes):
            words = "".join(values).lower()
            if key.lower() == "role" and words == "main":
                return "article"
            marked = marked or _is_marked(words)
    if name in ARTICLE:
        return "article"
    return "marked" if marked and name != "body" else ""


def page_text(page: str) -> tuple[str, str]:
    """Text of the page's articles, and all text outside unwanted parts if it names none.

    Where all articles lie within marked parts, the longest counts if it says more than the rest of
    the page. Time grows with the length of the page, however broken it is.
    """
    inside: list[str] = []
    hidden: list[list[str]] = [[]]
    other: list[str] = []
    named, quotes = False, True
    open_tags: list[tuple[str, str]] = []
    of_name: Counter = Counter()
    of_role: Counter = Counter()
    at = 0

    def take(text: str) -> None:
        if text and not of_role["never"]:
            if of_role["article"]:
                (hidden[-1] if of_role["marked"] else inside).append(text)
            elif not of_role["marked"]:
                other.append(text)

    def close(keep: int) -> None:
        while len(open_tags) > keep:
            name, role = open_tags.pop()
            of_name[name] -= 1
            of_role[role] -= 1

    while at < len(page):
        start = page.find("<", at)
        take(html.unescape(page[at:start] if start >= 0 else page[at:]))
        if start < 0:
            break
        if page.startswith(("<!", "<?"), start):
            mark = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(mark, start + 2)
            at = end + len(mark) if end >= 0 else len(page)
            continue
        tag = NAME.match(page, start)
        if tag is None:
            take("<")
            at = start + 1
            continue
        rest = REST.match(page, tag.end()) if quotes else None
        if rest is None:  # a quote stays open: from here on quotes are not trusted
            quotes = False
        at = rest.end() if rest else page.find(">", tag.end()) + 1
        if not at:  # no tag ends any more
            take(html.unescape(page[start:].partition("<!--")[0]))
            break
        name = tag[2].lower()
        if name not in INLINE:
            take(" ")
        if tag[1]:
            if of_name[name]:
                close(max(i for i, (n, _) in enumerate(open_tags) if n == name) if open_tags[-1][0] != name
                      else len(open_tags) - 1)
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b", re.I).search(page, at)
            at = page.find(">", end.end()) + 1 or len(page) if end else len(page)
        elif name not in VOID:
            if name not in INLINE and of_name["p"]:  # a block ends an open paragraph
                for i in range(len(open_tags) - 1, -1, -1):
                    if open_tags[i][0] == "p":
                        close(i)
                        break
                    if open_tags[i][0] not in INLINE:
                        break
            role = _role(name, page[tag.end():at - 1])
            if of_role["article"]:
                role = "never" if role == "marked" else role
            elif role == "article":
                hidden.append([])
            open_tags.append((name, role))
            of_name[name] += 1
            of_role[role] += 1
            named |= role == "article" and not of_role["never"] and not of_role["marked"]
    found, rest, *within = (" ".join("".join(part).split()) for part in (inside, other, *hidden))
    longest = max(within, key=len)
    if not named and len(longest) > len(rest):
        return longest, ""
    return found, "" if named else rest


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [page_text(page.as_py() or "") for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array([t for t, _ in texts], pa.string()),
             pa.array([o for _, o in texts], pa.string())], ["page_id", "url", "text", "other"])


def without_repeats(pages: DataFrame) -> DataFrame:
    """page (a key of the text), and text: the words of column other that are unique to it.

    pages has host and other. A text that occurs on several pages of a host is one page.
    """
    texts = pages.select("host", "other", F.md5("other").alias("page")).distinct()
    words = F.split("other", " ")
    suffix = texts.select("host", "page", F.posexplode(words).alias("place", "word"), words.alias("words")).select(
        "host", "page", "place", "word", F.xxhash64(F.slice("words", F.col("place") + 1, REPEAT_WORDS)).alias("start"),
        (F.size("words") - F.col("place") >= REPEAT_WORDS).alias("whole"))
    suffix = save_table(suffix, "suffixes")
    repeated = (suffix.where("whole").groupBy("host", "start", "page").agg(F.min("place").alias("first"))
                .groupBy("host", "start").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= REPEAT_PAGES))
    covered = (suffix.where("whole").join(repeated, ["host", "start"], "left_semi")
               .select("host", "page", F.explode(F.sequence(F.col("place"), F.col("place") + REPEAT_WORDS - 1))
                       .alias("place")).distinct())
    unique = suffix.join(covered, ["host", "page", "place"], "left_anti")
    return unique.groupBy("host", "page").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("unique"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of pages (page_id, url, html)."""
    parsed = save_table(pages.select(pages["page_id"], pages["url"], pages["html"]).mapInArrow(
        _parse, "page_id long, url string, text string, other string"), "page-texts")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    parsed = parsed.withColumn("host", host)
    own = save_table(without_repeats(parsed.where("other <> ''")), "unique-texts")
    rest = (parsed.where("other <> ''").withColumn("page", F.md5("other")).join(own, ["host", "page"], "left")
            .select("page_id", "url", F.coalesce("unique", F.lit("")).alias("text")))
    return parsed.where("other = ''").select("page_id", "url", "text").unionAll(rest)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every stored page."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))

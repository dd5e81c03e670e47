"""Main text of web pages, found by consensus among the pages of a host.

Each page is read into blocks of text with the path of containers around them. A page votes for
the container of its article: the one that holds most of its text, or one around it that adds a title,
a lead or further sections; paths keep no numbers, and each vote also counts
for the path without ids and without any names, so pages of one template vote alike. The votes are
counted per host, and a second reading takes from each page what lies under the most voted path that it has.

Menus, adverts and the like are known by their elements and by words in class names. Such a word can
also stand on a layout or a topic ("has-sidebar", "social-science"), so an element isn't left out for its names
while it holds the page's main element or most of its prose.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.llm.tables import written
from offerflow.operators.joins import hot_keys
from offerflow.session import ship_package

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup.
RAW = set("script style textarea title noscript template iframe svg math".split())
#: Elements that stay inside a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var".split())
#: Blocks of text; any other element is a container.
TEXT = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption summary".split())
#: Elements and words of class, id or role names whose content is not the page's main text.
OTHER = set("head nav footer aside button select dialog menu object canvas audio video".split())
OTHER_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                  "contentinfo cookie cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice "
                  "notices popup promo promoted related replies respond share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget widgets".split())
#: Of these, the names of what readers wrote; it may be longer than the article.
COMMENTS = set("comment comments disqus replies respond".split())
#: Words before a name that speak of the layout: "has-sidebar" is no sidebar.
ABOUT = set("has no with without".split())
#: An element named like other content is main text from this many paragraphs and headings on, if it holds most of them.
MAIN_BLOCKS = 3
#: Elements that hold an article's text, beside any text that ends like a sentence.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
ARTICLE = re.compile(r"/(?:article|main)\b")
#: A page's vote starts from the innermost container with more than this share of its text.
MOST = 0.6

#: A host with this many pages has its votes copied, so that its pages can look them up in many tasks.
MANY_PAGES, COPIES = 1000, 64

VOTES = "paths array<string>, own string"


def words_of(names: list[str]) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(names)).lower()) if names else []


def names_of(attributes: str) -> tuple[list[str], list[str], set[str]]:
    """The words of an element's class and role, those of its id, and which of them name other content."""
    if not attributes or not (found := NAMES.findall(attributes)):
        return [], [], set()
    classes, ids = ([a or b or c for name, a, b, c in found if (name.lower() == "id") == is_id] for is_id in (False, True))
    other = {w for name in " ".join(classes + ids).split() if (words := words_of([name])) and words[0] not in ABOUT for w in words}
    return words_of(classes), words_of(ids), other & OTHER_NAMES


def main_text(blocks: list[tuple[str, str, bool, tuple[int, ...]]], doubted: list[str]) -> list[tuple[str, str, bool]]:
    """The blocks that lie in no element of other content, once it is known how much each of these elements holds.

    ``doubted`` says of each such element whether it holds the page's main element (main), comments, or neither.
    """
    prose = Counter()
    for _, text, article, inside in blocks:
        if article and not any(doubted[i] == "comments" for i in inside):
            prose.update((*inside, -1))
    out = {i for i, kind in enumerate(doubted)
           if kind != "main" and (kind == "comments" or prose[i] < MAIN_BLOCKS or 2 * prose[i] <= prose[-1])}
    return [(path, text, article) for path, text, article, inside in blocks if out.isdisjoint(inside)]


def text_blocks(page: str) -> list[tuple[str, str, bool]]:
    """Blocks of text in page order, each with the path of its containers and whether it reads like an article's text.

    Known other content is left out. Lists of links and loose words do not read like an article.
    """
    blocks: list[tuple[str, str, bool, tuple[int, ...]]] = []
    doubted: list[str] = []
    # element, path of its container, content left out, elements around it that may be other content
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                holder = next((e for e, *_ in reversed(stack) if e not in INLINE), "")
                blocks.append((stack[-1][1], text, 2 * linked < len(text) and (holder in PROSE or text[-1] in ".!?…。"), stack[-1][3]))
            parts.clear()
            linked = 0

    def close(depth: int) -> None:
        end_block()
        del stack[depth:]

    at = 0
    while at < len(page):
        tag = MARKUP.search(page, at)
        if not stack[-1][2]:
            parts.append(page[at:tag.start() if tag else len(page)])
            if any(e == "a" for e, *_ in stack[-2:]):
                linked += len(parts[-1])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth and name in INLINE:
                if not any(e not in INLINE for e, *_ in stack[depth:]):
                    del stack[depth:]
            elif depth:
                close(depth)
        elif name in ("svg", "math") and tag[3].endswith("/"):
            continue
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in VOID:
            if name == "hr":
                end_block()
            elif name == "br" and not stack[-1][2]:
                parts.append(" ")
        else:
            if name not in INLINE:
                end_block()
                # A block of text ends where the next block begins; lists and quotes may hold blocks.
                ends = {"p", "h1", "h2", "h3", "h4", "h5", "h6"} | ({name} if name in TEXT - {"blockquote"} else set())
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in ends:
                        close(i)
                        break
                    if stack[i][0] not in INLINE:
                        break
                if name == "body":
                    close(next((i for i, (e, *_) in enumerate(stack) if e == "head"), len(stack)))
            _, path, out, inside = stack[-1]
            words, ids, other = names_of(tag[3])
            in_article = "/article" in path or "/main" in path
            out = out or name in OTHER or name == "header" and not in_article
            if name == "main" and not out:
                for i in inside:
                    doubted[i] = "main"
            if name == "form" or other and name not in ("html", "body", "article", "main"):
                inside = (*inside, len(doubted))
                doubted.append("comments" if other & COMMENTS else "")
            if name not in INLINE and name not in TEXT:
                path += "/" + ".".join([name, *words]) + "".join(f"#{w}" for w in ids)
            stack.append((name, path, out, inside))
    end_block()
    return main_text(blocks, doubted) if doubted else [block[:3] for block in blocks]


def own_vote(blocks: list[tuple[str, str, bool]]) -> str:
    """The container of a page's article.

    It is the innermost one with most of the text, or the outermost one around it that adds text of an
    article, such as a title or a lead. Text outside of the page's article or main element adds nothing.
    """
    held: Counter[str] = Counter()
    prose: Counter[str] = Counter()
    for path, text, article in blocks:
        while path:
            held[path] += len(text)
            prose[path] += article
            path = path.rpartition("/")[0]
    total = sum(len(text) for _, text, _ in blocks)
    best = at = max((p for p, n in held.items() if n > MOST * total), key=lambda p: (p.count("/"), p), default="")
    while at := at.rpartition("/")[0]:
        if ARTICLE.search(best) and not ARTICLE.search(at):
            break
        if prose[at] > prose[best]:
            best = at
    return best


def containers(blocks: list[tuple[str, str, bool]]) -> list[str]:
    """The distinct containers around a page's blocks."""
    found = set()
    for path in {path for path, _, _ in blocks}:
        while path and path not in found:
            found.add(path)
            path = path.rpartition("/")[0]
    return sorted(found)


def read_votes(pages: DataFrame) -> DataFrame:
    """page key, host, and every page's containers and vote."""
    @F.pandas_udf(VOTES)
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_blocks(page or "") for page in batch]
            yield pd.DataFrame({"paths": list(map(containers, found)), "own": list(map(own_vote, found))})

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    return pages.select("row", host.alias("host"), read("html").alias("read")).select("row", "host", "read.*")


def general_paths(path: Column) -> Column:
    """A path as it is, without ids, and with elements only: names that differ from page to page still agree in the last."""
    return F.array_distinct(F.array(path, F.regexp_replace(path, "#[^/]*", ""), F.regexp_replace(path, "[.#][^/]*", "")))


def chosen_containers(pages: DataFrame) -> DataFrame:
    """row and ``path``: of each page's own containers, the one with most votes of its host."""
    hot = F.coalesce(F.col("host").isin(hot_keys(pages, "host", min_rows=MANY_PAGES)), F.lit(False))
    votes = pages.where("own != ''").select("host", F.explode(general_paths(F.col("own"))).alias("general")).groupBy("host", "general").agg(
        F.count("*").alias("n"))
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(COPIES - 1))).otherwise(F.array(F.lit(0)))
    own = pages.dropDuplicates(["row"]).select("row", "host", "own", F.when(hot, F.pmod(F.xxhash64("row"), F.lit(COPIES)).cast("int")).otherwise(0).alias("copy"),
                       F.explode("paths").alias("path"))
    own = own.select("row", "host", "copy", "path", (F.col("path") == F.col("own")).alias("is_own"), F.explode(general_paths(F.col("path"))).alias("general"))
    counted = own.join(votes.withColumn("copy", F.explode(copies)), ["host", "general", "copy"]).groupBy("row", "path", "is_own").agg(F.sum("n").alias("n"))
    return counted.groupBy("row").agg(F.max_by("path", F.struct("n", "is_own", F.length("path"), "path")).alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of every page: its blocks, one a line.

    A page without any of its host's voted paths keeps all text that isn't known to be something
    else. Null or empty pages, and pages without text, get an empty text. Pages without a host vote
    together. Repeated rows stay, and each has its vote; ties go to the page's own vote, then to the longer path.
    Other columns are not read.
    """
    ship_package(pages.sparkSession)
    # Equal pages share a key, which is the same whenever and wherever the table is read.
    key = F.struct(F.xxhash64("page_id", "url", "html").alias("a"), F.xxhash64("html", F.lit("key"), "url", "page_id").alias("b"))
    pages = pages.select("page_id", "url", "html", key.alias("row"))
    chosen = chosen_containers(written(read_votes(pages), "page-votes"))

    @F.pandas_udf("string")
    def under(pages: pd.Series, paths: pd.Series) -> pd.Series:
        def read(page: str | None, path: str | None) -> str:
            return "\n".join(text for own, text, _ in text_blocks(page or "") if not path or own == path or own.startswith(f"{path}/"))

        return pd.Series([read(page, path) for page, path in zip(pages, paths)], dtype=object)

    return pages.join(chosen, "row", "left").select("page_id", "url", under("html", "path").alias("text"))

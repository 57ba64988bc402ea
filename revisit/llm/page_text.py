"""Main text of web pages, by deducing the template that a host's pages share.

The template's tokens are container elements, named by their path from the root.
Tokens that occur equally often on every page of a host have the same occurrence
vector and form an equivalence class.  A class is valid when its tokens occur at
most once on a page, so that they nest into one template; the spaces between
them are the slots that pages fill.  The innermost slot with most of the host's
text is the main one, and the article around it, or what else the pages do not
share, belongs to it.  Menus, adverts, comments and other parts that their element
or class gives away never count as text, unless they enclose the page's own.  Where
a name inside an article may as well be its subject, as in ``market-share``, the classes
decide: a text in one class with a container is template, any other is the page's own.

Vectors are compared by sums of hashes, so no host's pages are gathered anywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from xxhash import xxh3_64_digest

from revisit.llm.url_rules import url_host
from revisit.llm.vectors import each_of
from revisit.sources.storage import RunFolder
from revisit.sources.tables import read_table

# Share of a host's text that the main slot holds at least.
MAIN_SHARE = 0.5
# Share of a host's pages that have a text of the template at least.
REPEATED_SHARE = 0.5
# And an optional part of the template, which keeps the list of their texts short on hosts of any size.
OPTIONAL_SHARE = 0.01
# Parts that the pages of a host are joined in.
PARTS = 64
_CONTAINERS = frozenset(
    "html head body div section article main nav header footer aside form dialog template svg select button".split()
)
# Elements inside a line of text; every other tag starts a new block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_ASIDE = frozenset("head nav header footer aside dialog template svg select button".split())
# Elements that are never beside the text, whatever their names say.
_PAGE = frozenset("html body main article".split())
# A name like has-sidebar or no-comments tells what is around a container, not what it is.
_ASIDE_WORD = re.compile(
    r"(?<![^\W_])(?<!\bhas[-_])(?<!\bno[-_])(?<!\bwith[-_])(?<!\bwithout[-_])(?P<word>ads?|advert\w*|banners?|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|modal|nav\w*|newsletter|"
    r"notices?|popup|promo\w*|related|replies|share|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?![^\W_])",
    re.IGNORECASE,
)
# Words that say no more about a side part than where or how it is shown.
_PLACE_WORDS = frozenset(
    "area articles bar block bottom box buttons container floating icons inline inner item items left links list middle mobile outer "
    "panel posts right row section site slot sticky stories text top unit wrap wrapper".split()
)
# Names of parts that can be longer than the text they follow.
_FOLLOWING = re.compile(r"(?<![^\W_])(?:comments?|replies|related)(?![^\W_])", re.IGNORECASE)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|textarea|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass(slots=True)
class _Container:
    """An open or closed container of a page."""

    tag: str
    path: str
    parent: int
    # The outermost article or main element around it, by number; 0 if there is none.
    article: int
    # Beside the text for certain, and beside it unless the page's text is inside.
    beside: bool = False
    doubtful: bool = False
    # Named like comments or related pages.
    following: bool = False
    # In an article, with a name that may mean a side part or the text's subject.
    unclear: bool = False
    # Holds the page's heading, an article or the main element.
    telling: bool = False
    chars: int = 0


def _names_a_side_part(value: str) -> bool:
    """Whether some name in a class, id or role holds nothing but side words: ``related-posts``, not ``related-work``."""
    for name in value.split():
        rest = [word for word in re.split(r"[\W_]+", _ASIDE_WORD.sub(" ", name).lower()) if word and not word.isdigit()]
        if _ASIDE_WORD.search(name) and all(word in _PLACE_WORDS for word in rest):
            return True
    return False


def _container(tag: str, rest: str, number: int, parent: int, around: _Container) -> _Container:
    """The container that a start tag opens; headers inside an article are text."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _CLASS.finditer(rest)}
    classes = ".".join(found.get("class", "").split())
    article = around.article or (number if tag in ("article", "main") else 0)
    words = {m["word"].lower() for value in found.values() for m in _ASIDE_WORD.finditer(value)} if tag not in _PAGE else set()
    if article:
        words -= {"header"}
    certain = not article or any(map(_names_a_side_part, found.values()))
    return _Container(
        tag,
        f"{around.path}>{tag}.{classes}" if classes else f"{around.path}>{tag}",
        parent,
        article,
        beside=around.beside or (tag in _ASIDE and not (tag == "header" and article)),
        doubtful=tag == "form" or bool(words) and certain,
        following=any(map(_FOLLOWING.search, found.values())),
        unclear=around.unclear or bool(words) and not certain,
    )


def _shown(containers: list[_Container]) -> list[bool]:
    """Whether each container's text counts.

    A form or a container named like a side part is one, unless the page's main
    element is inside.  On a page that then shows no text of an article, the one
    with more text than is shown holds the page's text, if it has a heading or an
    article, is a form, or nothing else has text.
    """
    for inner in containers:
        if inner.tag == "main" and not inner.beside:
            at = inner.parent
            while at:
                containers[at].doubtful = False
                at = containers[at].parent
    while True:
        shown = [True]
        for c in containers[1:]:
            shown.append(shown[c.parent] and not c.beside and not c.doubtful)
        if not any(c.doubtful for c in containers) or any(s and c.article and c.chars for s, c in zip(shown, containers)):
            return shown
        visible = sum(c.chars for s, c in zip(shown, containers) if s)
        inside, telling = [c.chars for c in containers], [c.telling for c in containers]
        for i in range(len(containers) - 1, 0, -1):
            c = containers[i]
            inside[c.parent] += inside[i]
            telling[c.parent] |= telling[i] or (c.tag == "article" and not c.following)
        wrappers = [
            i
            for i, c in enumerate(containers)
            if c.doubtful and shown[c.parent] and inside[i] > visible
            and (telling[i] or not c.following and (c.tag == "form" or not visible))
        ]
        if not wrappers:
            return shown
        containers[max(wrappers, key=inside.__getitem__)].doubtful = False


def page_blocks(html: str | None) -> tuple[list[tuple[str, int]], list[tuple[str, str, int, bool]]]:
    """Containers outside side parts, and the text blocks in them.

    Containers are given as (path, article) and blocks as (path, text, article, unclear),
    where article numbers the outermost article or main element around them, or is 0.
    An unclear block is in a part of an article that the host's template has to judge.
    """
    blocks, words = [], []
    containers = [_Container("", "", 0, 0)]
    # Numbers of the open containers.
    stack = [0]

    def close() -> None:
        if text := " ".join(unescape("".join(words)).split()):
            blocks.append((stack[-1], text))
            containers[stack[-1]].chars += len(text)
        words.clear()

    at, html = 0, html or ""
    for markup in _MARKUP.finditer(html):
        around = containers[stack[-1]]
        if not around.beside:
            words.append(html[at : markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _INLINE:
            if tag == "br":
                words.append(" ")
            continue
        close()
        if tag == "h1":
            around.telling = True
        if tag not in _CONTAINERS:
            continue
        if markup["end"]:
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if containers[stack[i]].tag == tag), None)
            if open_at:
                del stack[open_at:]
        elif not markup["rest"].endswith("/"):
            containers.append(_container(tag, markup["rest"], len(containers), stack[-1], around))
            stack.append(len(containers) - 1)
    if not containers[stack[-1]].beside:
        words.append(html[at:])
    close()
    shown = _shown(containers)
    paths = [(c.path, c.article) for s, c in zip(shown[1:], containers[1:]) if s]
    return paths, [(containers[i].path, text, containers[i].article, containers[i].unclear) for i, text in blocks if shown[i]]


def _text_hash(text: str) -> int:
    return int.from_bytes(xxh3_64_digest(text), "big", signed=True)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and container path: how often it occurs and the characters of text inside it.

    The whole page has an empty path.  Texts outside articles and in unclear parts come
    as rows of their own, with a hash and no path.
    """
    for batch in batches:
        rows = []
        for host, html, page in zip(*(batch[c].to_pylist() for c in ("host", "html", "page"))):
            paths, blocks = page_blocks(html)
            inside: Counter = Counter()
            for path, text, *_ in blocks:
                inside[""] += len(text)
                while path:
                    inside[path] += len(text)
                    path = path.rpartition(">")[0]
            seen = Counter(["", *(path for path, _ in paths)])
            rows += [(host, path, None, page, times, inside[path]) for path, times in seen.items()]
            texts = Counter(_text_hash(text) for _, text, article, unclear in blocks if not article or unclear)
            rows += [(host, None, text, page, times, 0) for text, times in texts.items()]
        if rows:
            kinds = (pa.string(), pa.string(), *[pa.int64()] * 4)
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "text", "page", "seen", "chars"])


def main_slots(pages: DataFrame, run: RunFolder) -> DataFrame:
    """``host, slot, repeated, framed`` for the pages of each host (``host, html``).

    ``slot`` is the container path that holds most of the text, and ``repeated`` has the
    hashes of texts that half of the host's pages share.  ``framed`` texts belong to the
    template: they are in one valid class with a container, so that they come and go
    with it, be it on every page or on one in a hundred.
    """
    seen = pages.withColumn("page", F.xxhash64("html")).mapInArrow(
        _occurrences, "host string, path string, text long, page long, seen long, chars long"
    )
    tokens = seen.groupBy("host", "path", "text").agg(
        F.sum(F.xxhash64("page", "seen").cast("decimal(38,0)")).alias("vector"),
        F.max("seen").alias("most"),
        F.sum("chars").alias("chars"),
        F.count("page").alias("pages"),
        (F.min("page") != F.max("page")).alias("shared"),
    )
    # Read several times below, so the pages are parsed once.
    tokens = run.keep(tokens.where("path IS NOT NULL OR shared"), "tokens")
    containers = tokens.where("path IS NOT NULL")
    # A class with a token that repeats on a page has no single place in the template.
    repeats = F.max("most").over(Window.partitionBy("host", "vector"))
    valid = containers.withColumn("repeats", repeats).where("repeats = 1")
    totals = containers.where("path = ''").select("host", F.col("chars").alias("total"), F.col("pages").alias("all_pages"))
    slots = valid.join(totals, "host").where(F.col("chars") >= F.col("total") * MAIN_SHARE)
    depth = F.size(F.split("path", ">"))
    slots = slots.groupBy("host").agg(F.max_by("path", F.struct(depth, "chars", "path")).alias("slot"))
    common = tokens.where("path IS NULL").join(totals, "host").where(F.col("pages") >= F.col("all_pages") * REPEATED_SHARE)
    common = common.groupBy("host").agg(F.collect_list("text").alias("repeated"))
    framed = tokens.where("path IS NULL AND most = 1").join(valid.select("host", "vector").distinct(), ["host", "vector"])
    framed = framed.join(totals, "host").where(F.col("pages") >= F.col("all_pages") * OPTIONAL_SHARE)
    framed = framed.groupBy("host").agg(F.collect_list("text").alias("framed"))
    return slots.join(common, "host", "left").join(framed, "host", "left")


def _part(path: str, slot: str) -> str:
    """The outermost container around ``path`` that does not hold ``slot``, or ``path`` itself if it does."""
    names, others = path.split(">"), slot.split(">")
    same = next((i for i, (a, b) in enumerate(zip(names, others)) if a != b), min(len(names), len(others)))
    return ">".join(names[: same + 1])


def _main_text(html: str | None, slot: str | None, repeated: set[int], framed: set[int]) -> str:
    """The text of a page's main slot and of all that belongs to it.

    That is the article or main element around the slot.  Without any, it is every
    part of the page with a text that the host's pages do not share.
    """
    paths, blocks = page_blocks(html)
    blocks = [(path, text, article) for path, text, article, unclear in blocks if not (unclear and _text_hash(text) in framed)]
    articles = dict(paths)
    # A page without its host's main slot is laid out differently: all its text counts.
    if slot in articles:
        within = [f"{path}>".startswith(f"{slot}>") for path, _, _ in blocks]
        if articles[slot]:
            within = [article == articles[slot] for _, _, article in blocks]
        elif not any(inside and article for inside, (_, _, article) in zip(within, blocks)):
            own = {_part(path, slot) for path, text, _ in blocks if _text_hash(text) not in repeated}
            within = [inside or _part(path, slot) in own for inside, (path, _, _) in zip(within, blocks)]
        blocks = [block for inside, block in zip(within, blocks) if inside]
    return "\n\n".join(text for _, text, _ in blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(*(batch[c].to_pylist() for c in ("html", "slot", "repeated", "framed")))
        texts = [_main_text(html, slot, set(repeated or ()), set(framed or ())) for html, slot, repeated, framed in pages]
        kept = [i for i, name in enumerate(batch.schema.names) if name not in ("html", "slot", "repeated", "framed")]
        names = [batch.schema.names[i] for i in kept]
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(texts, pa.string())], names=[*names, "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined in page order by an empty line.  A null or empty page has
    an empty text.  Pages without a host are treated as pages of one host.
    """
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    slots = main_slots(hosted.select("host", "html"), RunFolder(pages.sparkSession, "page-text"))
    # A host may hold a large share of all pages, so its pages meet its slot in several tasks.
    parts = hosted.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)))
    placed = parts.join(slots.withColumn("part", each_of(PARTS)), ["host", "part"], "left")
    placed = placed.select("page_id", "url", "html", "slot", "repeated", "framed")
    schema = StructType([placed.schema["page_id"], placed.schema["url"], StructField("text", StringType())])
    return placed.mapInArrow(_extract, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return main_texts(read_table(spark, data_dir, "pages"))

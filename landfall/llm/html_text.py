"""The main text of web pages, without the templates that their sites repeat."""

from __future__ import annotations

import html
import json
import re
import zlib

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.text import kept_table, map_slices, table

#: An element is a template of a site or folder if so many of its pages with different main text have it, and so large a share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.02
#: A box on so many pages is a template however large the site. Words, cells and paragraphs recur by chance on large ones.
MANY_PAGES = 20

MAIN = {"article", "main"}
#: Elements that are never text to read.
DROPPED = set("head nav footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu title".split())
#: Words in a class, id or role that mark what isn't the article: adverts, menus, footers, sidebars, notices and reader comments.
MARKS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs"
    " footer sidebar notice cookie cookies consent comment comments disqus".split()
)
#: Words that turn a mark in the same name into a property of the page, as in no-sidebar, ad-free or comments-enabled.
TURNED = set("no not non without with has free enabled disabled enable disable open closed allow".split())
#: What heads a site, but inside the article is its own heading.
SITE_HEADS = {"header", "masthead"}
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr"
    " html li main ol p pre section summary table tbody tfoot thead tr ul".split()
) | DROPPED
#: What can be a site's template inside a marked article too.
BOXES = set("div section aside ul ol dl table figure details fieldset".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea noscript template iframe svg".split())
IN_HEAD = set("title meta link style script base noscript template".split())
#: An opening tag of the key ends an open element of these kinds, up to the nearest of the second.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)
_RAW_ENDS = {t: re.compile(rf"</{t}\b[^>]*>?|\Z", re.I) for t in RAW}


def _marks(attributes: str) -> set[str]:
    """The words of an element's class, id and role that say what it is; ``ad`` for what no reader sees."""
    marks = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in {"class", "id", "role"}:
            for words in (set(re.split("[^a-z]+", x)) for x in value.lower().split()):
                if not words & TURNED:
                    marks |= words
        elif name == "hidden" or name == "style" and _UNSEEN.search(value):
            marks.add("ad")
    return marks


class Pieces:
    """Text in reading order. Each piece names the innermost box around it, and each box the one around itself."""

    def __init__(self):
        self.texts: list[str | None] = []  # None ends a block
        self.boxes: list[int] = []
        self.hashes: list[int] = []
        self.kinds: list[bool] = []
        self.around: list[int] = []

    def add(self, text: str, box: int) -> None:
        if self.texts and self.texts[-1] is not None and self.boxes[-1] == box:
            self.texts[-1] += text
        else:
            self.texts.append(text)
            self.boxes.append(box)

    def end(self) -> None:
        if self.texts and self.texts[-1] is not None:
            self.texts.append(None)
            self.boxes.append(-1)

    def enter(self, element: int, is_box: bool, around: int) -> int:
        self.hashes.append(element)
        self.kinds.append(is_box)
        self.around.append(around)
        return len(self.hashes) - 1

    def packed(self) -> bytes:
        return zlib.compress(json.dumps([self.texts, self.boxes, self.around], ensure_ascii=False, separators=(",", ":")).encode())

    @classmethod
    def unpacked(cls, packed: bytes, hashes: list[int]) -> Pieces:
        found = cls()
        found.texts, found.boxes, found.around = json.loads(zlib.decompress(packed))
        found.hashes = hashes
        return found

    def text(self, templates: set[int] = frozenset()) -> str:
        """The blocks, parted by an empty line, without what lies in a template."""
        gone: list[bool] = []
        for element, around in zip(self.hashes, self.around, strict=True):
            gone.append(element in templates or around >= 0 and gone[around])
        blocks, line = [], []
        for text, box in [*zip(self.texts, self.boxes, strict=True), (None, -1)]:
            if text is None:
                if words := " ".join("".join(line).split()):
                    blocks.append(words)
                line.clear()
            elif box < 0 or not gone[box]:
                line.append(text)
        return "\n\n".join(blocks)


class Page:
    """A page's elements in order: their tag, parent and content (texts and numbers of elements)."""

    def __init__(self, source: str):
        self.tags, self.parents, self.content, self.marks = ["html"], [0], [[]], [set()]
        stack, at, size = [0], 0, len(source)
        while at < size:
            found = _TAG.search(source, at)
            text = source[at : found.start() if found else size]
            if text:
                self.content[stack[-1]].append(html.unescape(text))
            if not found:
                break
            at, tag = found.end(), (found[2] or "").lower()
            if not tag or tag == "html":
                continue
            if found[1]:
                self._close(stack, {tag}, set() if tag in MAIN | {"body"} else MAIN)
                continue
            if tag not in IN_HEAD and self.tags[stack[-1]] == "head":
                stack.pop()
            if tag in BLOCKS:
                self._close(stack, {"p"}, BLOCKS - {"p"})
            if tag in ENDS:
                self._close(stack, *ENDS[tag])
            number = len(self.tags)
            self.tags.append(tag)
            self.parents.append(stack[-1])
            self.content.append([])
            self.marks.append(_marks(found[3]) if len(found[3]) > 1 else set())
            self.content[stack[-1]].append(number)
            if tag in RAW:
                at = _RAW_ENDS[tag].search(source, at).end()
            elif tag not in VOID:
                stack.append(number)

    def _close(self, stack: list[int], tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` holds the place."""
        for depth in range(len(stack) - 1, 0, -1):
            if self.tags[stack[depth]] in tags:
                del stack[depth:]
                return
            if self.tags[stack[depth]] in within:
                return

    def hashes(self) -> list[int]:
        """A hash of each element with all that it holds."""
        own = [0] * len(self.tags)
        for i in range(len(own) - 1, -1, -1):
            inner = "\x00".join(" ".join(x.split()) if isinstance(x, str) else f"\x01{own[x]:x}" for x in self.content[i])
            own[i] = xxhash.xxh3_64_intdigest(f"{self.tags[i]}\x00{inner}") >> 1
        return own

    def main(self) -> tuple[list[bool], list[bool]]:
        """Whether each element lies in the main text, and whether it holds all of it."""
        inside, holds = [t in MAIN for t in self.tags], [False] * len(self.tags)
        for i in range(1, len(inside)):
            inside[i] |= inside[self.parents[i]]
        for i in range(len(inside) - 1, 0, -1):
            holds[self.parents[i]] |= holds[i] or inside[i] and not inside[self.parents[i]]
        holds[0] = True
        return inside, holds

    def pieces(self, hashes: list[int] | None = None) -> Pieces:
        """The main text, or that of the whole page if it marks none, in pieces that know the boxes around them.

        With ``hashes``, elements that can be a site's template are noted.
        """
        inside, holds = self.main()
        marked, found = any(inside), Pieces()
        wrappers = self._wrappers() if "form" in self.tags else set()
        todo: list = [(0, -1)]
        while todo:
            x, box = todo.pop()
            if isinstance(x, str):
                found.add(x, box)
            elif x is None:
                found.end()
            elif holds[x] or self.tags[x] == "body" or x in wrappers or self._stays(x, inside[x]):
                if hashes and not holds[x] and self.content[x] and (not inside[x] or self.tags[x] in BOXES):
                    box = found.enter(hashes[x], self.tags[x] in BOXES, box)
                if self.tags[x] in BLOCKS:
                    found.end()
                    todo.append((None, box))
                elif self.tags[x] in {"br", "td", "th"}:
                    found.add(" ", box)
                todo.extend((y, box) for y in reversed(self.content[x]) if not (marked and isinstance(y, str) and not inside[x]))
            elif self.tags[x] in BLOCKS:
                found.end()
        return found

    def text(self) -> str:
        return self.pieces().text()

    def _wrappers(self) -> set[int]:
        """Forms around most of the page's text: some sites put whole pages into one."""
        sizes = [sum(len(x) for x in c if isinstance(x, str) and not x.isspace()) for c in self.content]
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
        return {i for i, tag in enumerate(self.tags) if tag == "form" and 2 * sizes[i] > sizes[0]}

    def _stays(self, x: int, inside: bool) -> bool:
        kinds = self.marks[x] | {self.tags[x]}
        return not (self.tags[x] in DROPPED or self.marks[x] & MARKS or not inside and kinds & SITE_HEADS)


def _host(url: str) -> Column:
    """The host of an address, in lower case; empty for a null or relative one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _parts(url: str) -> Column:
    """The site of an address and every folder that leads to its page, as numbers."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)/", 1)
    folders = F.filter(F.split(F.coalesce(path, F.lit("")), "/"), lambda x: x != "")
    return F.transform(F.sequence(F.lit(0), F.size(folders)), lambda n: F.xxhash64(_host(url), F.array_join(F.slice(folders, 1, n), "/")))


def _parsed(pages: DataFrame) -> DataFrame:
    """Every page, parsed once: its main text in packed pieces, and its elements that can be templates."""

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, pieces, elements, boxes = [], [], [], []
            for source in batch.column(3).to_pylist():
                page = Page(source or "")
                found = page.pieces(page.hashes())
                texts.append(xxhash.xxh3_64_intdigest(found.text().encode()) >> 1)
                pieces.append(found.packed())
                elements.append(found.hashes)
                boxes.append(found.kinds)
            types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.bool_())]
            made = [pa.array(x, t) for x, t in zip((texts, pieces, elements, boxes), types, strict=True)]
            return pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), *made], ["page_id", "url", "parts", "text", "pieces", "elements", "boxes"])

        return apply

    id_type = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {id_type}, url string, parts array<bigint>, text bigint, pieces binary, elements array<bigint>, boxes array<boolean>"
    parsed = map_slices(pages.select("page_id", "url", _parts("url").alias("parts"), "html"), schema, make)
    return kept_table(parsed.withColumn("row", F.monotonically_increasing_id()), "parsed")


def page_templates(parsed: DataFrame) -> DataFrame:
    """The elements of each page that recur on its site: ``row`` and ``templates``, their hashes.

    They recur on the whole site or in a folder that leads to the page, such as
    a section or a blog. Paragraphs and headings inside a marked article are
    text that sites quote again, never templates. Pages with the same main text
    count once, so that copies of an article don't make a template of it. An
    element counts by itself also where it is all that its parent holds, as
    other pages may have it in another place.
    """
    each = F.explode(F.array_distinct(F.arrays_zip(F.col("elements").alias("element"), F.col("boxes").alias("box")))).alias("e")
    elements = parsed.select("row", F.col("parts")[0].alias("site"), each).select("row", "site", "e.*")
    sizes = parsed.select("parts", "text").distinct().select(F.explode("parts").alias("part"), "text").distinct().groupBy("part").agg(F.count("*").alias("texts"))
    # Most elements are on a single page; they go before the others are counted by text.
    often = elements.groupBy("site", "element").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    recurring = elements.join(often.drop("n"), ["site", "element"], "left_semi").groupBy("row").agg(F.collect_list(F.struct("element", "box")).alias("found"))
    recurring = kept_table(recurring.join(parsed.select("row", "parts", "text"), "row"), "recurring")
    recurring = recurring.select("row", "parts", "text", F.explode("found").alias("e")).select("row", F.explode("parts").alias("part"), "text", "e.*")
    counts = recurring.select("part", "element", "box", "text").distinct().groupBy("part", "element", "box").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    enough = (F.col("n") >= F.col("texts") * LEAST_SHARE) | F.col("box") & (F.col("n") >= MANY_PAGES)
    templates = counts.join(sizes, "part").where(enough).select("part", "element")
    return recurring.join(templates, ["part", "element"]).groupBy("row").agg(F.collect_set("element").alias("templates"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``: the article's blocks in page
    order, parted by an empty line, with character references decoded and
    white space inside a block as single spaces. Left out are templates of the
    site (see page_templates) and what its tag or class names as menu, header,
    footer, sidebar, notice, advert, form, script, style or reader comment.
    A form around most of a page is no form to fill in, and stays. Null and
    empty pages have empty text; repeated rows are read each for itself; other
    columns may have any name.
    """

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True)
            texts = [Pieces.unpacked(pieces, elements).text(set(templates or ())) for pieces, elements, templates in rows]
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

        return apply

    parsed = _parsed(pages)
    rows = parsed.select("row", "page_id", "url", "pieces", "elements").join(page_templates(parsed), "row", "left").drop("row")
    return map_slices(rows, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string", make)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each of ``pages`` and its length."""
    return extract_text(table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))

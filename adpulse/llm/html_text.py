"""Main text of web pages.

A page is read as a stream of parser events into lines, one for each block of
text. Menus, forms, notices and the like are left out by tag and name. Of the
rest, lines with much text for their tags are content: the ratio is smoothed
along the page and lines above a threshold are clustered. The main text is the
smallest article or section that holds these clusters, with all its lines, short
ones too, and the page's heading. Inside an article, a name that its own parts
may have as well leaves a part out only if the ratio does so too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.tables import table_path

# Elements that begin a new block of text.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot
th thead title tr ul""".split())
# Elements whose text is never part of an article.
UNWANTED = set("""annotation annotation-xml aside button canvas dialog footer form head iframe input label menu nav
noscript object option script select style svg template textarea title""".split())
# Formulas have a tag for each symbol, which says nothing about the text around them.
MATH = set("""annotation math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt
mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
SECTIONS = set("article body center div html main section table td".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark what surrounds an article.
UNWANTED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay"
    r"|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side-?bar|widget|footer|masthead|site-?header|header|toolbar"
    r"|comments?|comment-?list|discussion|disqus|replies|respond|related|recommended|share|sharing|social|subscribe"
    r"|newsletter|signup|login|search|pagination|pager|complementary|contentinfo|search)(?:$|[\s_-])", re.IGNORECASE)
# Those of them that parts of an article have too, often as an id made from a heading.
AMBIGUOUS_NAMES = re.compile(
    r"(?:^|(?<=[\s_-]))(?:alert|discussion|header|menu|navigation|notices?|recommended|related|search|share|sharing|social)"
    r"(?=$|[\s_-])", re.IGNORECASE)
# Elements that an opening tag ends, as browsers read unclosed ones.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
SMOOTHING = 1.0  # standard deviation of the smoothing, in lines
CONTENT_SHARE = 0.9
_WHITE = re.compile(r"\s+")


class _Lines(HTMLParser):
    """Collects (text, tags, path of open elements) of each wanted line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, bool]] = []  # tag, number, whether its text is unwanted
        self.parts: list[str] = []
        self.tags = self.elements = 0
        self.articles: set[int] = set()
        self.headings: set[int] = set()
        self.doubtful: set[int] = set()  # parts of an article with an ambiguous name

    def end_line(self) -> None:
        text = _WHITE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append((text, self.tags, tuple(
                number for tag, number, _ in self.open if tag in SECTIONS or tag == "h1" or number in self.doubtful)))
            self.tags = 0
        self.parts = []

    def unwanted(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        inside = {name for name, _, _ in self.open} & {"article", "main"}
        if tag == "header" and not inside:
            return True
        if tag == "article" and inside:  # reader comments are often articles inside the article
            return any(name in ("class", "id") and value and UNWANTED_NAMES.search(AMBIGUOUS_NAMES.sub("", value)) for name, value in attributes)
        if tag in ("article", "main", "body", "html"):
            return False
        if tag in UNWANTED or any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attributes):
            return True
        names = [(name, value) for name, value in attributes if name in ("class", "id", "role") and value]
        if inside:
            certain = [(name, value if name == "role" else AMBIGUOUS_NAMES.sub("", value)) for name, value in names]
            if certain != names and tag != "header" and tag not in HEADINGS:
                self.doubtful.add(self.elements)
            names = certain
        return any(UNWANTED_NAMES.search(value) for _, value in names)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.tags += tag not in MATH
        if tag in BLOCKS:
            self.end_line()
            if tag in ENDS or self.open and self.open[-1][0] == "p":
                ended = ENDS.get(tag, {"p"})
                for at in range(len(self.open) - 1, -1, -1):
                    name = self.open[at][0]
                    if name in ended:
                        del self.open[at:]
                    elif name in BLOCKS:
                        break
        elif tag == "br":
            self.parts.append(" ")
        if tag not in EMPTY:
            self.elements += 1
            if tag in ("article", "main"):
                self.articles.add(self.elements)
            elif tag == "h1":
                self.headings.add(self.elements)
            above = bool(self.open) and self.open[-1][2]
            if above and tag in ("article", "main"):  # some sites put the whole page into one form
                above = any(name != "form" and name in UNWANTED for name, _, _ in self.open)
            self.open.append((tag, self.elements, above or self.unwanted(tag, attributes)))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self.tags += tag not in MATH
        if tag in BLOCKS:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)


def _content(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Lines whose smoothed ratio of text to tags stands out."""
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    ratio = lengths / np.maximum(1, tags)
    smooth = np.convolve(ratio, kernel / kernel.sum())[reach:len(ratio) + reach]
    return smooth >= min(smooth.std(), smooth.max())


def _without_doubtful(parser: _Lines) -> list[tuple[str, int, tuple[int, ...]]]:
    """The lines but for those in doubtful parts that have no main heading and are mostly not content."""
    content = _content(np.array([len(text) for text, _, _ in parser.lines]), np.array([tags for _, tags, _ in parser.lines]))
    balance = dict.fromkeys(parser.doubtful, 0.0)
    for (text, _, path), good in zip(parser.lines, content, strict=True):
        for number in parser.doubtful.intersection(path):
            balance[number] += math.inf if parser.headings.intersection(path) else len(text) if good else -len(text)
    dropped = {number for number, more in balance.items() if more < 0}
    return [line for line in parser.lines if not dropped.intersection(line[2])]


def main_text(html: str | None) -> str:
    """The article of one page: blocks in page order, joined by an empty line.
    A null, empty or textless page has an empty text."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _without_doubtful(parser) if parser.doubtful and parser.lines else parser.lines
    if not lines:
        return ""
    texts, tags, paths = zip(*lines, strict=True)
    lengths = np.array([len(t) for t in texts])
    content = _content(lengths, np.array(tags))
    held: dict[int, int] = {}
    for path, length in ((p, n) for p, n, good in zip(paths, lengths, content, strict=True) if good):
        for number in path:
            held[number] = held.get(number, 0) + int(length)
    total = lengths[content].sum()
    articles = {number for number in parser.articles if held.get(number, 0) >= CONTENT_SHARE * total}
    # Without an article, only what holds all content is sure to hold its beginning and end.
    around = {number for number, length in held.items() if length == total} - parser.headings - parser.doubtful
    region = max(articles or around, default=None)
    wanted = parser.headings | {region}
    return "\n\n".join(t for t, path in zip(texts, paths, strict=True) if region is None or wanted & set(path))


def _extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([main_text(html.as_py()) for html in column], pa.string())


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    extract = F.arrow_udf(_extract, "string")
    return (spark.read.parquet(table_path(root, "pages")).select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))

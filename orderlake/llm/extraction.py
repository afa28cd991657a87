"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks at its block-level tags. Each block is described by its word count and
link density, those of its neighbours, and whether it stands in an article or in a part that its tag
or class marks as something else. A decision tree trained on the blocks of a few labelled pages
tells main text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

# Tags that do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# Tags without content of their own, and tags whose text is never shown as text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style title template noscript svg math iframe object textarea select button".split())
ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset("nav header footer aside form dialog menu".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|sidebar|footer|header|masthead|cookies?|consent|"
    r"notice|alert|comments?|disqus|replies|respond|share|sharing|social|related|recommended|breadcrumbs?|newsletter|"
    r"subscribe|signup|login|popup|modal|widget|copyright)(?=$|[\s_-])", re.I)

# Invented pages: a block whose text begins with "+" is main text.
LABELLED_PAGES = (
    """<body><nav><ul><li><a href=/>Home</a><li><a href=/n>News from here and there</a><li><a href=/s>Sport</a></ul></nav>
    <div class="ad">Buy two lamps and get the third one free until the end of this week in every shop.</div>
    <article><h1>+River crossing opens</h1><p>+The new bridge opened on Monday after three years of work and a long delay.</p>
    <p>+Yes.</p><p>+Traffic moved over it within the hour, and the ferry made its last trip <a href=/f>that evening</a>.</p>
    <div class="related"><a href=/1>More on bridges</a></div><p>+Boats pass below.</p>
    <section class="comments"><p>I crossed it on the first day and it was well worth waiting for all these years.</p><p>Same.</p></section></article>
    <footer>Copyright of the town paper. All rights reserved by the people who write it.</footer></body>""",
    """<body><div id="header"><p>The valley gazette, every day since the railway came</p></div>
    <ul><li><a href=/a>Front page</a></li><li><a href=/b>Weather</a></li><li><a href=/c>Letters</a></li></ul>
    <div><h2>+Late frost in the orchards</h2><p>+Growers lit fires between the rows on three nights to keep the blossom from freezing.</p>
    <p>+Most of the apple trees came through, though the early plums on the lower slopes did not fare so well.</p>
    <p>+The next weeks will tell how much fruit there is to pick when the summer is over.</p></div>
    <p><a href=/x>Previous story</a></p><p><a href=/y>Next story</a></p>
    <form><p>Leave your address and we will write to you about the news of the valley each morning.</p></form></body>""",
    """<body><header><a href=/>Logo</a> Notes on repair</header><div class="cookie-notice">We keep small files on your machine so that
    this page remembers you the next time you come by.</div><main><p>+Take the back off first.</p><ul><li>+Two screws</li><li>+One spring</li></ul>
    <p>+Then lift the wheel out and clean the axle with a dry cloth before you put any oil on it.</p></main>
    <aside><p>About the author, who has mended clocks for most of a long and rather quiet life.</p></aside></body>""",
    """<body><p><a href=/>Start</a> <a href=/k>Contact</a></p><p>Short line</p><p>Menu</p><p><a href=/l>Log in here</a></p></body>""",
    """<body><div><a href=/>Home</a> <a href=/all>All tales</a></div><div><p>+Title here</p><p>+A long time ago a fox lived under the old wall behind the mill.</p>
    <p>+Yes.</p><p>+It came out at dusk and went round the yard twice before it went off to the fields.</p><p>+No one minded.</p>
    <p>+<a href=/fox>Read how the fox was found</a></p><p>+The miller put out a bowl of milk for it on every cold night of that winter.</p><p>+The end.</p></div>
    <p><a href=/1>Older</a></p><p><a href=/2>Newer</a></p><p>Page 4</p></body>""",
    """<body><p>Est. 1901</p><p><a href=/>Front</a></p><p><a href=/t>Trains</a></p><h1>+Night trains return</h1><h2>+Two lines open</h2>
    <p>+Sleepers will run again between the coast and the hills from the first week of May.</p><h2>+Fares</h2>
    <p>+A berth costs about as much as a room, and children travel free with their parents.</p><p>+Book early.</p><p><a href=/m>More about trains</a></p>
    <p><a href=/c>Contact</a></p><p>Open daily</p></body>""",
    """<body><p><a href=/>Index</a></p><p>+Soup for six</p><p>+Cut three onions and let them soften in butter over a low flame for half an hour.</p>
    <p>+Stir often</p><p>+Add the stock and a glass of wine, and let it all simmer until the rest of the meal is ready.</p><p>+Serve hot</p>
    <p><a href=/a>Salads</a></p><p><a href=/b>Bread</a></p><p>Top</p></body>""",
    """<body><article><h1>+Lists of the week</h1><p>+<a href=/1>Ten gardens to see before the summer ends</a></p><p>+<a href=/2>Where to swim</a></p>
    <p>+Short.</p></article><p>Ten people from the valley have told us which of their neighbours they would like to thank this year.</p>
    <p>Sign up</p><p>Our shop has new lamps, and all of them are made by hand in a small town on the river.</p></body>""",
    """<article><p>+We set out early.</p><p>+<a href=/m>The whole way is on this map</a></p><p>+Bring water.</p></article>""",
    """<main><p>+Now.</p><p>+<a href=/r>Rain</a></p><p>+It fell.</p><p>+<a href=/s>Sun came later in the day</a></p><p>+Dry.</p></main>""",
    """<body><div class="content-sidebar-wrap"><main><h1>+Salt from the marsh</h1><p>+The pans are filled in spring and left to the sun until autumn.</p></main>
    <div class="sidebar"><p>Write to us if you have seen the marsh in winter and want to tell others.</p></div></div></body>""",
)


class _Blocks(HTMLParser):
    """Collects ``[text, words, linked words, aside, article]`` per block in page order.

    A name such as "sidebar" marks an element as an aside, unless it wraps the page's main element,
    its first article or most of its words.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, bool]] = []
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.named: list[tuple[int, int]] = []  # place in ``open`` and number of each open element with such a name
        self.inside: list[tuple[int, ...]] = []  # those numbers, per block
        self.wrappers: set[int] = set()
        self.names = 0
        self.articles = 0
        self.text: list[str] = []
        self.linked = 0
        self.link: int | None = None  # how many elements were open where the current link began

    def _here(self) -> tuple[bool, bool, bool]:
        return self.open[-1][1:] if self.open else (False, False, False)

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            aside, article, _ = self._here()
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), aside, article))
            self.inside.append(tuple(number for _, number in self.named))
        self.text, self.linked = [], 0

    def finish(self) -> None:
        """End the page and settle which named elements are asides."""
        self.close()
        self.end_block()
        words = Counter()
        for block, numbers in zip(self.blocks, self.inside):
            words.update(dict.fromkeys(numbers, block[1]))
        total = sum(b[1] for b in self.blocks)
        asides = {number for number, n in words.items() if number not in self.wrappers and 2 * n <= total}
        self.blocks = [(*b[:3], b[3] or not asides.isdisjoint(numbers), b[4]) for b, numbers in zip(self.blocks, self.inside)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_block()
            if self.open and self.open[-1][0] == "p":
                self._close(len(self.open) - 1)
        if tag in VOID:
            return
        if tag == "a":
            self.link = len(self.open)
        elif tag not in INLINE or attrs:
            aside, article, silent = self._here()
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            hidden = any(k == "hidden" for k, _ in attrs)
            if names and tag != "body" and ASIDE_NAMES.search(names):
                self.named.append((len(self.open), self.names))
                self.names += 1
            if tag == "main" or tag == "article" and not self.articles:
                self.wrappers.update(number for _, number in self.named)
            self.articles += tag == "article"
            self.open.append((tag, aside or tag in ASIDE or hidden, article or tag in ARTICLE, silent or tag in SILENT))

    def _close(self, at: int) -> None:
        """Close all elements from a place in ``open`` on; a link that was never closed ends with the element it stands in."""
        del self.open[at:]
        while self.named and self.named[-1][0] >= at:
            self.named.pop()
        if self.link is not None and self.link > at:
            self.link = None

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
            return
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break
            if tag in INLINE or tag == "p" and self.open[at][0] != "p" and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self._here()[2]:
            self.text.append(data)
            if self.link is not None:
                self.linked += len(data.split())


def text_blocks(html: str | None) -> tuple[list[str], np.ndarray]:
    """Texts of a page's blocks, and their features: words, link density, both of the neighbours, aside, article.

    The last is 1 inside an article, 0 on a page without one and -1 outside the article of a page.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.finish()
    own = np.array([(n, linked / n) for _, n, linked, _, _ in parser.blocks]).reshape(-1, 2)
    edge = np.zeros((1, 2))
    places = np.array([b[3:] for b in parser.blocks], float).reshape(-1, 2)
    if places[:, 1].any():
        places[places[:, 1] == 0, 1] = -1
    return [b[0] for b in parser.blocks], np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], places])


def grow(features: np.ndarray, main: np.ndarray, depth: int = 8):
    """A decision tree: a share of main text, or ``(feature, threshold, below, above)`` by least Gini impurity."""
    if depth == 0 or main.all() or not main.any():
        return float(main.mean())
    best = (np.inf, 0, 0.0)
    # The marks come first, so that among equally good splits the plainest reason wins.
    for f in (6, 7, 0, 1, 2, 3, 4, 5):
        values = np.unique(features[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            below = features[:, f] < cut
            impurity = sum(len(m) * m.mean() * (1 - m.mean()) for m in (main[below], main[~below]))
            best = min(best, (impurity, f, cut), key=lambda b: b[0])
    if best[0] == np.inf:
        return float(main.mean())
    below = features[:, best[1]] < best[2]
    return best[1], best[2], grow(features[below], main[below], depth - 1), grow(features[~below], main[~below], depth - 1)


def is_main(tree, block: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if block[tree[0]] < tree[1] else tree[3]
    return tree >= 0.5


def trained_tree(pages: tuple[str, ...] = LABELLED_PAGES):
    """Train on pages whose main blocks begin with a plus sign."""
    found = [text_blocks(p) for p in pages]
    # Each page's main text counts once more on a page of its own, plain and as an article.
    for texts, _ in found[:]:
        own = "".join(f"<p>{t}</p>" for t in texts if t.startswith("+"))
        found += [text_blocks(own), text_blocks(f"<article>{own}</article>")]
    return grow(np.vstack([f for _, f in found]), np.array([t.startswith("+") for texts, _ in found for t in texts]))


def main_text(html: str | None, tree) -> str:
    """Main blocks in page order, one per line; empty if there are none."""
    texts, features = text_blocks(html)
    return "\n".join(t for t, f in zip(texts, features) if is_main(tree, f))


def extracted(pages: DataFrame) -> DataFrame:
    """Append ``text`` and ``n_chars`` to the rows of ``pages``; a null page has no text."""
    tree = trained_tree()
    extract = F.pandas_udf(lambda html: html.map(lambda h: main_text(h, tree)).astype("object"), "string")
    return pages.withColumn("text", extract(F.coalesce("html", F.lit("")))).withColumn("n_chars", F.length("text").cast("long"))


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extracted(spark.read.parquet(f"{tables_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")

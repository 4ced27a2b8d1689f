"""Extracting the main text of web pages.

Menus, headers, footers, sidebars, notices, adverts, forms and comments that the markup names are
dropped first. The blocks left on all pages go through a suffix array per host:

1. Every run of ``RUN_TOKENS`` tokens has a seed, the least hash of the short runs inside it. Equal
   runs have equal seeds, so a suffix whose seed stands beside fewer than ``MIN_CONTENTS`` different
   contents is no boilerplate and is left out.
2. The other suffixes of all pages are sorted, and neighbours with a common prefix of ``RUN_TOKENS``
   tokens form a repeated run. A longer one starts with such a prefix at each of its places.
3. Runs that stand beside ``MIN_CONTENTS`` different contents are boilerplate. Near-copies of a page
   count as one content.

The markup has the last word: what stands in an article element is kept, as quotations and copied
articles belong to the text. On pages without one, all that no boilerplate run covers is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.tables import keep, read, small_side
from tillsight.llm.text_duplicates import link_texts

#: Tokens that a repeated run has at least; a shorter block counts as one run.
RUN_TOKENS = 20
#: Tokens of the short runs from which the seed of a run is chosen.
SEED_TOKENS = 5
#: Different contents beside which a run stands before it counts as boilerplate.
MIN_CONTENTS = 4
#: Share of a page's tokens that its own text has at least to stand for the page's content.
OWN_SHARE = 0.25

#: Elements whose content is no text of the page.
_RAW = frozenset("script style noscript template textarea title iframe svg math select object canvas".split())
_START = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
_ATTRIBUTES = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_ATTRIBUTES_WITH_STRAY_QUOTES = re.compile(r"([^>]*+)>")
_END = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in _RAW}
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_JUNK = frozenset("head nav footer aside form button menu dialog".split())
_MAIN = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LABEL = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
#: Words in class, id and role that mark what is no part of an article.
_JUNK_LABELS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                         "disqus footer menu modal nav navbar navigation navigations newsletter notice notices popup promo related share sharing "
                         "sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split())
_HEADER_LABELS = frozenset("header masthead".split())


def _is_junk(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in _JUNK or tag == "header" and not in_main:
        return True
    if "=" not in attributes and "hidden" not in attributes:
        return False
    labels = set()
    for m in _LABEL.finditer(attributes):
        words = set(re.split(r"[\s_-]+", (m[2] or m[3] or m[4] or "").lower()))
        # Ids are often made from the text of a heading, so a word of an id tells little there and inside an article.
        if m[1].lower() != "id" or tag not in _HEADINGS and (not in_main or tag == "div" and words <= _JUNK_LABELS):
            labels |= words
    if tag in _MAIN or tag in ("html", "body"):
        return False
    return bool(labels & _JUNK_LABELS or not in_main and labels & _HEADER_LABELS or _HIDDEN.search(attributes))


def _markup(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """(first character, end, name, whether an end tag, attributes) of all markup; comments and raw elements have no name.

    The page is gone through once, however broken it is. Where a quotation mark is left open, quotation
    marks have no meaning from there on. A raw element without an end tag reaches to the end of the
    page if it is a script or style; of others only the tag is markup.
    """
    at, attributes, endless = 0, _ATTRIBUTES, set()
    while m := _START.search(html, at):
        begin, tag = m.start(), (m[3] or "").lower()
        if m[1]:
            at = html.find("-->", m.end())
            at = len(html) if at < 0 else at + 3
            yield begin, at, "", False, ""
            continue
        rest = attributes.match(html, m.end())
        if not rest and attributes is _ATTRIBUTES:
            attributes = _ATTRIBUTES_WITH_STRAY_QUOTES
            rest = attributes.match(html, m.end())
        if not rest:
            return  # no tag ends any more
        at = rest.end()
        if tag in _RAW and not m[2]:
            end = None if tag in endless or rest[1].endswith("/") else _END[tag].search(html, at)
            if end:
                at = end.end()
            elif not rest[1].endswith("/"):
                endless.add(tag)
                at = len(html) if tag in ("script", "style") else at
            tag = ""
        yield begin, at, tag, bool(m[2]), rest[1]


def blocks(html: str | None) -> list[tuple[bool, str]]:
    """Text blocks outside junk, in page order, and whether each stands in the article."""
    out: list[tuple[bool, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # tag, in junk, in the article
    opened: Counter[str] = Counter()
    junk = main = False

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((main, text))

    def pop(to: int) -> None:
        nonlocal junk, main
        if any(tag not in _INLINE for tag, _, _ in stack[to:]):
            close()
        opened.subtract(tag for tag, _, _ in stack[to:])
        del stack[to:]
        junk, main = stack[-1][1:] if stack else (False, False)

    at = 0
    html = html or ""
    for begin, end, tag, closes, attributes in _markup(html):
        if not junk and begin > at:
            parts.append(html[at:begin])
        at = end
        if not tag:
            continue
        if closes:
            for i in range(len(stack) - 1, -1, -1) if opened[tag] else ():
                if stack[i][0] == tag:
                    pop(i)
                    break
                if stack[i][0] in _MAIN and tag not in ("body", "html", "main"):
                    break  # a stray end tag does not close the article
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in _INLINE:
            for i in range(len(stack) - 1, -1, -1):  # a new block ends an open paragraph or list item
                if stack[i][0] == "p" or stack[i][0] == tag == "li":
                    pop(i)
                    break
                if stack[i][0] not in _INLINE:
                    break
            close()
        if tag not in _VOID:
            if not junk and _is_junk(tag, attributes, main):
                if tag in _INLINE:
                    parts.append(" ")
                junk = True
            main = main or tag in _MAIN
            stack.append((tag, junk, main))
            opened[tag] += 1
    if not junk:
        parts.append(html[at:])
    close()
    return out


def _run_keys(host: str, text: str) -> tuple[list[str], np.ndarray]:
    """Tokens of a block, and the hash of the run that starts at each place where a whole one fits."""
    tokens = text.split(" ")
    n = min(RUN_TOKENS, len(tokens))
    runs = (" ".join([host, *tokens[i: i + n]]) for i in range(len(tokens) - n + 1))
    return tokens, np.array([xxhash.xxh3_64_intdigest(r) for r in runs], np.uint64).view(np.int64)


def unique_runs(host: str, texts: list[str], repeated: set[int]) -> list[str]:
    """The texts without the runs in ``repeated``; all of them if nothing else is left."""
    out = []
    for text in texts:
        tokens, keys = _run_keys(host, text)
        covered = np.zeros(len(tokens), bool)
        for i, key in enumerate(keys.tolist()):
            if key in repeated:
                covered[i: i + RUN_TOKENS] = True
        left = " ".join(t for t, gone in zip(tokens, covered) if not gone)
        out.append(left)
    return out if any(out) else texts


def own_content(host: str, texts: list[str], recurring: set[int]) -> str:
    """What tells the page's content: its text without recurring runs or, if that is little, its whole text."""
    whole, own = " ".join(texts), " ".join(t for t in unique_runs(host, texts, recurring) if t)
    return own if len(own.split(" ")) >= OWN_SHARE * len(whole.split(" ")) else whole


def _key(run: str) -> int:
    """The hash of a run as a signed number."""
    return (xxhash.xxh3_64_intdigest(run) ^ 1 << 63) - (1 << 63)


def _suffixes(host: str, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a page; where a run starts, where it ends, and its seed. A shorter block is one run."""
    blocks_of = [text.split(" ") for text in texts]
    tokens = [token for block in blocks_of for token in block]
    sizes = np.array([len(block) for block in blocks_of])
    ends = np.cumsum(sizes)
    codes = np.zeros(len(tokens) + SEED_TOKENS, np.uint64)
    codes[:len(tokens)] = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    hashes = np.full(len(tokens), xxhash.xxh3_64_intdigest(host), np.uint64)
    for k in range(SEED_TOKENS):
        hashes = (hashes + codes[k: k + len(tokens)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    seeds, width = hashes, 1
    while width < RUN_TOKENS - SEED_TOKENS + 1:  # least hash of the next ``width`` places
        step = min(width, RUN_TOKENS - SEED_TOKENS + 1 - width)
        seeds = np.minimum(seeds, np.append(seeds[step:], seeds[-1:].repeat(min(step, len(seeds)))))
        width += step
    starts = np.flatnonzero(np.repeat(ends, sizes) - np.arange(len(tokens)) >= RUN_TOKENS)
    short = np.flatnonzero(sizes < RUN_TOKENS)
    whole = np.array([xxhash.xxh3_64_intdigest(f"{host} {texts[i]}") for i in short], np.uint64)
    return (tokens, np.append(starts, ends[short] - sizes[short]), np.append(starts + RUN_TOKENS, ends[short]),
            np.append(seeds[starts], whole).view(np.int64))


def _texts(open_blocks: np.ndarray, text: str) -> list[str]:
    return list(open_blocks) if len(open_blocks) else text.split("\n\n")


def _repeated_suffixes(parsed: DataFrame) -> DataFrame:
    """(row, decided, content, run, key) of the suffixes whose seed stands beside enough different contents; cut to a run."""
    seeds = parsed.select("row", "content", F.explode("seeds").alias("seed"))
    twice = keep(seeds.groupBy("seed").agg(F.min("content").alias("a"), F.max("content").alias("b")).filter("a <> b").select("seed"), "repeated-seeds")
    again = seeds.join(small_side(twice, twice.count()), "seed")
    shared = keep(again.groupBy("seed").agg(F.count_distinct("content").alias("n")).filter(F.col("n") >= MIN_CONTENTS).select("seed"), "shared-seeds")
    asked = keep(seeds.join(small_side(shared, shared.count()), "seed").groupBy("row").agg(F.collect_list("seed").alias("shared")), "pages-to-sort")
    places = asked.agg(F.sum(F.size("shared") + 4)).first()[0] or 0

    def suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row, host, text, found, content, known in frame.itertuples(index=False):
                texts, known = _texts(found, text), set(known.tolist())
                short = {t: _key(f"{host} {t}") for t in texts if t.count(" ") < RUN_TOKENS - 1}
                out += [(row, not len(found), content, f"{host} {t}", key) for t, key in short.items() if key in known]
                if known.issubset(short.values()):
                    continue
                tokens, starts, ends, seeds_of = _suffixes(host, [t for t in texts if t not in short])
                held = [seed in known for seed in seeds_of.tolist()]
                runs = [" ".join([host, *tokens[a:b]]) for a, b in zip(starts[held].tolist(), ends[held].tolist())]
                out += [(row, not len(found), content, run, _key(run)) for run in runs]
            yield pd.DataFrame(out, columns=["row", "decided", "content", "run", "key"])

    pages = parsed.select("row", "host", "text", "open", "content").join(small_side(asked, places, 8), "row")
    return keep(pages.mapInPandas(suffixes, "row long, decided boolean, content long, run string, key long"), "suffixes")


def _common_prefixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs that neighbours in the suffix array have in common, and how many contents they stand beside."""
    for frame in frames:
        first = np.flatnonzero(frame["run"] != frame["run"].shift())
        yield pd.DataFrame({"key": frame["key"].to_numpy()[first], "n": np.diff(np.append(first, len(frame)))})


def _recurring(suffixes: DataFrame) -> DataFrame:
    """Stored keys of the runs that stand beside enough different contents.

    Contents take part in the order, so suffixes that very many pages share are dealt to several tasks.
    """
    order = ["run", "content"]
    array = suffixes.select(*order, "key").distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    found = array.mapInPandas(_common_prefixes, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return keep(found.filter(F.col("n") >= MIN_CONTENTS).select("key"), "recurring-runs")


def _boilerplate(parsed: DataFrame) -> DataFrame:
    """(row, repeated): the keys of the boilerplate runs on each page without an article that has any."""
    suffixes = _repeated_suffixes(parsed)
    undecided = suffixes.filter("not decided")
    found = keep(undecided.join(_recurring(suffixes), "key").select("key").distinct(), "open-runs")
    if not found.isEmpty():
        def contents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield pd.DataFrame({"row": frame["row"], "text": [own_content(host, _texts(texts, text), set() if known is None else set(known))
                                                                  for host, text, texts, known in zip(frame["host"], frame["text"], frame["open"], frame["repeated"])]})

        pages = parsed.select("row", "host", "text", "open").join(_runs_by_page(suffixes, found), "row", "left").filter("size(open) > 0 or repeated is not null")
        linked = link_texts(keep(pages.mapInPandas(contents, "row long, text string"), "page-contents"), "row")
        # Near-copies of a page have one component.
        found = _recurring(suffixes.join(found, "key").select("row", "run", "key").join(linked.select(F.col("doc_id").alias("row"), F.col("component_id").alias("content")), "row"))
    return _runs_by_page(undecided, found)


def _runs_by_page(suffixes: DataFrame, keys: DataFrame) -> DataFrame:
    return suffixes.join(keys, "key").groupBy("row").agg(F.collect_set("key").alias("repeated"))


_PARSED = "row long, page_id long, url string, host string, text string, open array<string>, content long, seeds array<long>"


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per page: page_id, url, text (blocks joined by two line feeds; empty if none), n_chars.

    Null and empty pages have an empty text. Rows with equal ids or urls are pages of their own;
    pages without a url count as one host.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for frame in frames:
            out = []
            for url, html in zip(frame["url"], frame["html"]):
                found = blocks(html)
                host = re.sub(r"^[a-z][a-z0-9+.-]*://([^/?#]*).*$", r"\1", url or "", flags=re.I | re.S).lower()
                own = [t for main, t in found if main]
                rest = [] if own else [t for _, t in found]
                texts = own or rest
                seeds = np.unique(_suffixes(host, texts)[3]) if texts else np.zeros(0, np.int64)
                out.append((row, host, "\n\n".join(own), rest, xxhash.xxh3_64_intdigest("\n".join(texts)) >> 1, seeds))
                row += 1
            made = pd.DataFrame(out, columns=["row", "host", "text", "open", "content", "seeds"])
            yield made.assign(page_id=frame["page_id"].astype("Int64").array, url=frame["url"].array)[[c.split()[0] for c in _PARSED.split(", ")]]

    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    parsed = keep(rows.mapInPandas(parse, _PARSED), "page-blocks")
    undecided = parsed.filter(F.size("open") > 0)

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = ["\n\n".join(t for t in unique_runs(host, list(found), set() if known is None else set(known)) if t)
                     for host, found, known in zip(frame["host"], frame["open"], frame["repeated"])]
            yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": texts})

    decided = undecided.select("row", "page_id", "url", "host", "open").join(_boilerplate(parsed), "row", "left").drop("row").mapInPandas(finish, "page_id long, url string, text string")
    out = parsed.filter(F.size("open") == 0).select("page_id", "url", "text").unionByName(decided)
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    return extract_main_text(read(spark, folder, "pages"))

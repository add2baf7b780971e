"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from operator import itemgetter
from xml.etree.ElementTree import Element, SubElement

import numpy as np

from lotwise.functions.html import VOID_TAGS
from lotwise.plans.pages import FIELD_LABELS
from lotwise.sources.schemas import RAW_FIELDS


def group_rows(rows: Iterable, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def trimmed(values: list[float]) -> tuple:
    """Iteratively remove outliers using Tukey's fences.

    Returns the counts before and after trimming, the number of passes that removed values,
    and the min, median and max of the remaining values.
    """
    stages = [np.array(values)]
    while len(stages) < 2 or len(stages[-1]) < len(stages[-2]):
        current = stages[-1]
        q1, q3 = np.quantile(current, [0.25, 0.75])
        stages.append(
            current[
                (current >= q1 - 1.5 * (q3 - q1)) & (current <= q3 + 1.5 * (q3 - q1))
            ]
        )
    quantiles = np.quantile(stages[-1], [0, 0.5, 1]).tolist()
    return len(values), len(stages[-1]), len(stages) - 2, *quantiles


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node: dict = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


class HtmlTree(HTMLParser):
    """An element tree built with the standard library's HTML parser."""

    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("#page")]
        self.feed(html)
        self.close()
        self.root = self.path[0]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data

    def find(
        self, tag: str | None, *classes: str, under: list | None = None
    ) -> list[Element]:
        descendants = {
            e for parent in under or [] for child in parent for e in child.iter()
        }
        return [
            element
            for element in self.root.iter(tag)
            if set(classes) <= set(element.get("class", "").split())
            and (under is None or element in descendants)
        ]


def squeezed(element: Element) -> str:
    return "".join(fragment.strip() for fragment in element.itertext())


def is_fetched(page: dict) -> bool:
    return (page["http_status"] or 400) < 400 and page["html"] is not None


def extract_ad_links(html: str) -> list[str]:
    tree = HtmlTree(html)
    anchors = tree.find("a", "lc-data", under=tree.find("div", "listingCard"))
    return [
        f"https://portal-a.example{a.get('href')}" for a in anchors if a.get("href")
    ]


class AdPage:
    """All fields that the jobs extract from a single ad page."""

    def __init__(self, page: dict):
        tree = HtmlTree(page["html"])
        rows = [
            list(r.iter("span"))
            for r in tree.find("div", "ant-row", "ant-row-space-between")
        ]
        self.labelled = {
            field: squeezed(row[1])
            for row in reversed(rows)
            for field, labels in FIELD_LABELS.items()
            if len(row) == 2
            and squeezed(row[1])
            and "".join(row[0].itertext()).strip().lower() in labels
        }
        page_text = " ".join(filter(None, map(str.strip, tree.root.itertext()))).lower()
        self.flags = (
            "ascensor" in page_text,
            "vista exterior" in page_text.replace("vista: ", "vista "),
            "vista panoramica" in page_text.replace("panorámica", "panoramica"),
        )
        price_nodes = {
            "price_tag": tree.find(None, "property-price-tag"),
            "price": tree.find(None, "price"),
            "typography": tree.find(
                "strong", under=tree.find("span", "ant-typography")
            ),
        }
        prices = [
            (source, squeezed(nodes[0]))
            for source, nodes in price_nodes.items()
            if nodes
        ]
        prices.append(("label", self.labelled.get("precio")))
        self.price_source = next((source for source, price in prices if price), "none")

        spans = tree.find(
            "span", under=tree.find(None, "property-typology-tag-desktop")
        )
        candidates = [
            ("link", page["url"]),
            *(("title", squeezed(h)) for h in tree.find("h1")[:1]),
        ]
        candidates += [("precio", price) for _, price in prices]
        candidates += zip(
            ("habitaciones", "banos", "area"), map(squeezed, spans if spans[2:] else [])
        )
        candidates += self.labelled.items()
        candidates += zip(
            ("ascensor", "exterior", "vista"), ("si" * flag for flag in self.flags)
        )
        self.record = tuple(
            next((value for name, value in candidates if name == field and value), "")
            for field in RAW_FIELDS
        )


def simulate_crawl(pages: list[dict], max_pages: int = 50) -> tuple[dict, int | None]:
    """Return each link's first (page number, position) and the page that stops the crawl."""
    first_seen: dict[str, tuple[int, int]] = {}
    valid_pages = {
        p["page_no"]: p
        for p in pages
        if is_fetched(p) and 1 <= p["page_no"] <= max_pages
    }
    for page_no in sorted(valid_pages):
        previous_count = len(first_seen)
        for position, link in enumerate(
            extract_ad_links(valid_pages[page_no]["html"]), 1
        ):
            first_seen.setdefault(link, (page_no, position))
        if len(first_seen) == previous_count:
            return first_seen, page_no
    return first_seen, None

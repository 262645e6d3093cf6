"""Reading feed documents: XML with namespaces, and the entries of RSS, Atom and JSON Feed.

Spark's XML reader matches element names in any case, by prefix instead of namespace, so the
documents are parsed with Python's expat inside Arrow batches. These functions read one document.
"""

from __future__ import annotations

import datetime as dt
import email.utils
import json
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.parsers import expat

from feedloom.functions.workers import ship_by_value

# Namespaces of the formats' elements.
ATOM = "{http://www.w3.org/2005/Atom}"
ITUNES = "{http://www.itunes.com/dtds/podcast-1.0.dtd}"
JSON_FEED = "https://jsonfeed.org/version/"

_SPACE = "".join(map(chr, range(33)))


class NotAFeed(ValueError):
    """A document that can't be read as the feed it should be."""


def parse_xml(text: str) -> ET.Element:
    """The root element of a well-formed document, names in the form '{namespace}name'.

    A prefix that is never declared counts as the namespace that usually has it, if it is
    'itunes'; other such names keep their prefix.
    """
    builder, scopes = ET.TreeBuilder(), [{"itunes": ITUNES}]
    parser = expat.ParserCreate("utf-8")  # the text is decoded already, whatever it declares
    parser.buffer_text = True

    def start(name: str, attributes: dict) -> None:
        declared = {k[6:]: f"{{{uri}}}" if uri else "" for k, uri in attributes.items() if k == "xmlns" or k.startswith("xmlns:")}
        scopes.append(scopes[-1] | declared if declared else scopes[-1])
        prefix, _, local = name.rpartition(":")
        space = scopes[-1].get(prefix, f"{prefix}:" if prefix else "")
        builder.start(space + local, {})

    def end(name: str) -> None:
        builder.end(name)
        scopes.pop()

    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, builder.data
    try:
        parser.Parse(text.removeprefix("﻿").encode(), True)
    except (expat.ExpatError, UnicodeEncodeError) as exc:
        raise NotAFeed(f"not well-formed XML: {exc}") from None
    return builder.close()


def text_of(parent: ET.Element | None, name: str) -> str:
    """Trimmed text of the first child of that name; '' without one."""
    child = None if parent is None else parent.find(name)
    return "" if child is None else "".join(child.itertext()).strip(_SPACE)


def rss_channel(root: ET.Element) -> ET.Element:
    """The channel of an RSS document."""
    if root.tag != "rss":
        raise NotAFeed("root element is not rss")
    channel = root.find("channel")
    if channel is None:
        raise NotAFeed("rss document without a channel")
    return channel


def epoch_of(text: str, internet_date: bool) -> int | None:
    """Epoch seconds of an RFC 3339 or, with ``internet_date``, an RFC 2822 time; null if unreadable. Without an offset it is UTC."""
    try:
        time = email.utils.parsedate_to_datetime(text) if internet_date else dt.datetime.fromisoformat(text)
        return int((time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)).timestamp() // 1)
    except (ValueError, TypeError, IndexError, OverflowError):
        return None


def _unique_keys(pairs: list[tuple]) -> dict:
    out = dict(pairs)
    if len(out) < len(pairs):
        raise ValueError("a key appears twice")
    return out


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def _plain(value: object) -> str:
    """Text of a JSON value that should be text."""
    if value is None or isinstance(value, (dict, list)):
        return ""
    return (value if isinstance(value, str) else json.dumps(value)).strip(_SPACE)


def _json_entries(text: str) -> Iterator[tuple]:
    try:
        feed = json.loads(text.removeprefix("﻿"), object_pairs_hook=_unique_keys, parse_constant=_no_constant)
    except (ValueError, RecursionError) as exc:
        raise NotAFeed(f"neither XML nor JSON: {exc}") from None
    if not isinstance(feed, dict) or not str(feed.get("version") or "").startswith(JSON_FEED):
        raise NotAFeed("JSON without the version of a JSON Feed")
    items = feed.get("items")
    for item in items if isinstance(items, list) else []:
        item = item if isinstance(item, dict) else {}
        authors = item.get("authors")
        first = authors[0] if isinstance(authors, list) and authors and isinstance(authors[0], dict) else {}
        yield (_plain(item.get("id")), _plain(item.get("title")), _plain(item.get("summary")),
               epoch_of(_plain(item.get("date_published")), False), _plain(first.get("name")), None)


def feed_entries(text: str) -> tuple[str, list[tuple]]:
    """(format, entries) of an RSS, Atom or JSON Feed document, entries in document order.

    An entry is (id, title, description, published, author, author's address); RSS and JSON
    name both in ``author``, Atom has the address apart.
    """
    if text.removeprefix("﻿").lstrip(_SPACE)[:1] in ("{", "["):
        return "json", list(_json_entries(text))
    root = parse_xml(text)
    if root.tag == ATOM + "feed":
        return "atom", [(text_of(e, ATOM + "id"), text_of(e, ATOM + "title"), text_of(e, ATOM + "summary"),
                         epoch_of(text_of(e, ATOM + "published"), False), None,
                         text_of(e.find(ATOM + "author"), ATOM + "email")) for e in root.findall(ATOM + "entry")]
    return "rss", [(text_of(i, "guid"), text_of(i, "title"), text_of(i, "description"), epoch_of(text_of(i, "pubDate"), True),
                    text_of(i, "author"), None) for i in rss_channel(root).findall("item")]


ship_by_value(__name__)

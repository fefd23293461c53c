"""Parse rendered reports and build their expected names, independently of the library under test."""

import unicodedata
from html.parser import HTMLParser
from itertools import groupby


def slugify(title):
    decomposed = unicodedata.normalize("NFKD", title)
    allowed_chars = [
        c
        for c in decomposed
        if c.isascii() and (c.isalnum() or c.isspace() or c in "_-")
    ]
    runs = groupby(
        "".join(allowed_chars).strip().lower(), key=lambda c: c.isspace() or c == "-"
    )
    return "".join("-" if is_separator else "".join(run) for is_separator, run in runs)


def build_report_name(timestamp, set_id, title, report_id):
    return f"{timestamp:%y%m%d-%H%M%S}-{set_id}-{slugify(title)}-{report_id + 1}"


class ParsedPage(HTMLParser):
    """Parse an HTML document into tables (rows of cell text), links and the text of other elements by tag."""

    def __init__(self, html):
        super().__init__()
        self.tables = []
        self.links = []
        self.ids = set()
        self.tags = set()
        self.texts = {}
        self._text, self._target = "", None
        self.feed(html)

    def handle_starttag(self, tag, attributes):
        self._text, self._target = "", dict(attributes).get("href")
        self.tags.add(tag)
        self.ids.add(dict(attributes).get("id"))
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])

    def handle_data(self, data):
        self._text += data

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self.tables[-1][-1].append(self._text)
        elif tag == "a":
            self.links.append((self._text, self._target))
        else:
            self.texts.setdefault(tag, []).append(self._text)

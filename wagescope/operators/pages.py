"""Parsing stored job-board pages on the executors.

Result pages and detail pages are HTML kept as strings. The fields needed are
fixed (a handful of classes and one regular expression), so a small state
machine over the standard library's ``html.parser`` reads them; no selector
engine is needed. Pages are handed to Python in Arrow batches by
``mapInArrow``, and everything after the parse stays in Spark.

This module uses only the standard library and pyarrow, and ships to the
executors by value, so workers need no copy of the package.
"""

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}

CARD_FIELDS = ["offer_id", "title", "company", "location", "salary_text", "posted_relative", "href"]

# Arrow type of the per-page parse result: page-level flags plus the cards.
CARD_STRUCT = pa.struct(
    [pa.field("card_pos", pa.int32())] + [pa.field(f, pa.string()) for f in CARD_FIELDS]
)

# The recruiter's name follows this label on a detail page; what follows the
# name (phone, e-mail, the reply button) is cut at the second pattern.
CONTACT_PATTERN = re.compile(r"Kontaktn[áa]\s+osoba\s*:\s*([^\n<]{2,60})")
CONTACT_TAIL = re.compile(r"\s+(Tel\.|E-mail:|Reagovať)")


def _classes(attrs):
    for k, v in attrs:
        if k == "class" and v:
            return set(v.split())
    return set()


def _attr(attrs, name):
    for k, v in attrs:
        if k == name:
            return v
    return None


class _ResultPage(HTMLParser):
    """Collects job cards (``li.list-row``) and the next-page flag of one result page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.text = ""
        self.stack = []  # open elements: [tag, classes]
        self.cards = []
        self.card = None
        self.card_depth = None
        self.captures = []  # [field, depth, pieces, joiner]
        self.has_next = False
        self.in_pagination = None
        self.after_active = None  # depth of the li right after li.active, while open
        self.prev_li_active = False

    # -- cards ------------------------------------------------------------
    def _open_card(self):
        self.card = {f: None for f in CARD_FIELDS}
        self.card["_title_seen"] = False
        self.card["_link_seen"] = False
        self.card["card_pos"] = len(self.cards) + 1
        self.cards.append(self.card)
        self.card_depth = len(self.stack) - 1  # index of the card's li

    def _close_card(self):
        self.card = None
        self.card_depth = None

    def _start_capture(self, field, joiner):
        self.captures.append([field, len(self.stack), [], joiner])

    def handle_starttag(self, tag, attrs):
        self._end_text()
        classes = _classes(attrs)
        if tag == "li" and "list-row" in classes:
            if self.card is not None:
                # An unclosed card ends where the next one starts.
                self._pop_to(self.card_depth)
            self.stack.append([tag, classes])
            self._open_card()
            return
        parent = self.stack[-1][0] if self.stack else None
        if self.card is not None:
            card = self.card
            if tag == "span":
                if "title" in classes and not card["_title_seen"]:
                    card["_title_seen"] = True
                    self._start_capture("title", "")
                elif "employer" in classes and card["company"] is None:
                    self._start_capture("company", "")
                elif "job-location" in classes and card["location"] is None:
                    self._start_capture("location", "")
                elif {"label", "label-bordered", "green"} <= classes and card["salary_text"] is None:
                    self._start_capture("salary_text", " ")
                elif "info" in classes and card.get("_info_depth") is None:
                    card["_info_depth"] = len(self.stack)
            elif tag == "strong" and card.get("_info_depth") is not None and card["posted_relative"] is None \
                    and not card.get("_strong_seen") and len(self.stack) > card["_info_depth"]:
                card["_strong_seen"] = True
                self._start_capture("posted_relative", "")
            elif tag == "a":
                if parent == "h2" and not card["_link_seen"]:
                    card["_link_seen"] = True
                    card["href"] = _attr(attrs, "href") or ""
                if "star" in classes and card["offer_id"] is None:
                    oid = _attr(attrs, "data-offer-id")
                    if oid is not None:
                        card["offer_id"] = oid
        # pagination: ul.pagination li.active + li a
        if tag == "ul" and "pagination" in classes and self.in_pagination is None:
            self.in_pagination = len(self.stack)
        if self.in_pagination is not None and tag == "li" and len(self.stack) == self.in_pagination + 1:
            if self.prev_li_active:
                self.after_active = len(self.stack)
            self.prev_li_active = "active" in classes
        if tag == "a" and self.after_active is not None and len(self.stack) > self.after_active:
            self.has_next = True
        if tag not in VOID_TAGS:
            self.stack.append([tag, classes])

    def handle_startendtag(self, tag, attrs):
        self._end_text()
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1][0] == tag:
            self._pop_to(len(self.stack) - 1)

    def _pop_to(self, depth):
        """Close every element from ``depth`` upwards."""
        del self.stack[depth:]
        still = []
        for cap in self.captures:
            if cap[1] >= depth:
                field, _, pieces, joiner = cap
                if self.card is not None:
                    self.card[field] = joiner.join(pieces)
            else:
                still.append(cap)
        self.captures = still
        if self.card is not None:
            info = self.card.get("_info_depth")
            if info is not None and info >= depth:
                self.card["_info_depth"] = None
            if self.card_depth is not None and self.card_depth >= depth:
                self._close_card()
        if self.after_active is not None and self.after_active >= depth:
            self.after_active = None
        if self.in_pagination is not None and self.in_pagination >= depth:
            self.in_pagination = None
            self.prev_li_active = False

    def handle_endtag(self, tag):
        self._end_text()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        self.text += data

    def _end_text(self):
        """Take the text since the last tag as one piece; the parser hands a bare `<` over on its own."""
        piece, self.text = self.text.strip(), ""
        if piece:
            for cap in self.captures:
                cap[2].append(piece)

    def result(self):
        self._end_text()
        self._pop_to(0)
        return [c for c in self.cards if c["_title_seen"] and c["_link_seen"]]


def parse_result_page(html):
    """``(cards, has_next)`` of one result page; cards without a title or link are skipped."""
    parser = _ResultPage()
    parser.feed(html or "")
    parser.close()
    cards = parser.result()
    return [{k: c.get(k) for k in ["card_pos"] + CARD_FIELDS} for c in cards], parser.has_next


class _PageText(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pieces = []

    def handle_data(self, data):
        self.pieces.append(data)


def page_text(html):
    """All text pieces of a page joined with single spaces, entities decoded."""
    parser = _PageText()
    parser.feed(html or "")
    parser.close()
    return " ".join(parser.pieces)


def contact_name(html):
    """The recruiter's name on a detail page, or None when the page names nobody."""
    m = CONTACT_PATTERN.search(page_text(html))
    if not m:
        return None
    name = m.group(1)
    tail = CONTACT_TAIL.search(name)
    if tail:
        name = name[: tail.start()]
    return name.strip()


# Pages whose texts and cards exist as Python objects at once; an Arrow batch can hold thousands of pages.
PAGES_AT_ONCE = 64


def _few_pages(batches):
    """The same rows in batches of at most ``PAGES_AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def parse_result_batches(batches):
    """``mapInArrow`` body: one output row per page with its cards, count and next flag.

    The ``page_hash`` input column passes through, so stored copies of a page
    can be told apart after the parse without moving the HTML again.
    """
    for batch in _few_pages(batches):
        stamps = batch.column("_scraped_at")
        page_nums = batch.column("page_num")
        hashes = batch.column("page_hash")
        htmls = batch.column("html").to_pylist()
        all_cards, counts, nexts = [], [], []
        for html in htmls:
            cards, has_next = parse_result_page(html)
            all_cards.append(cards)
            counts.append(len(cards))
            nexts.append(has_next)
        yield pa.RecordBatch.from_arrays(
            [
                stamps,
                page_nums,
                hashes,
                pa.array(counts, pa.int32()),
                pa.array(nexts, pa.bool_()),
                pa.array(all_cards, pa.list_(CARD_STRUCT)),
            ],
            names=["_scraped_at", "page_num", "page_hash", "n_cards", "has_next", "cards"],
        )


def parse_detail_batches(batches):
    """``mapInArrow`` body: the contact name of every detail page."""
    for batch in _few_pages(batches):
        names = [contact_name(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("_scraped_at"), batch.column("url"), pa.array(names, pa.string())],
            names=["_scraped_at", "url", "contact_name"],
        )

"""Page parsing, link canonicalisation, page-chain trimming and contact names."""

import datetime
import html as htmllib

import pyarrow as pa

from wagescope.operators.pages import PAGES_AT_ONCE, contact_name, parse_detail_batches, parse_result_batches, parse_result_page
from wagescope.plans import scrape

STAMP = datetime.datetime(2026, 3, 1, 6, 0, tzinfo=datetime.timezone.utc)

EXAMPLE = """<ul>
  <li class="list-row">
    <h2><a href="/o/7?search_id=x"><span class="title">Data <b>Engineer</b></span></a></h2>
    <span class="employer">Example s.r.o.</span><span class="job-location">Bratislava</span><br>
    <span class="label label-bordered green">2 500 <i>EUR/mesiac</i></span>
    <span class="info"><strong>dnes</strong></span><a class="star" data-offer-id="7"></a>
  </li>
  <li class="list-row"><span class="title">Advert without a link</span></li>
</ul>
<ul class="pagination"><li class="active">1</li><li><a href="?page_num=2">2</a></li></ul>"""


def render(cards, has_next):
    """A result page in the board's markup for made-up cards."""
    out = ["<html><body><ul>"]
    for c in cards:
        e = {k: htmllib.escape(v) if isinstance(v, str) else v for k, v in c.items()}
        out.append('<li class="list-row">')
        if e.get("href") is not None:
            out.append(f'<h2><a href="{e["href"]}"><span class="title">{e["title"]}</span></a></h2>')
        else:
            out.append(f'<span class="title">{e["title"]}</span>')
        if e.get("company") is not None:
            out.append(f'<span class="employer">{e["company"]}</span>')
        out.append(f'<span class="job-location">{e["location"]}</span><br>')
        if e.get("pay") is not None:
            amount, unit = e["pay"].rsplit(" ", 1)
            out.append(f'<span class="label label-bordered green">{amount} <i>{unit}</i></span>')
        out.append(f'<span class="info"><strong>{e["age"]}</strong> | Ponuka</span>')
        if e.get("id") is not None:
            out.append(f'<a class="star" data-offer-id="{e["id"]}"></a>')
        out.append("</li>")
    out.append('</ul><ul class="pagination"><li><a href="?p=0">0</a></li><li class="active">1</li>')
    out.append('<li><a href="?p=2">2</a></li>' if has_next else "<li>2</li>")
    out.append("</ul></body></html>")
    return "\n".join(out)


def test_documented_example():
    cards, has_next = parse_result_page(EXAMPLE)
    assert has_next
    assert cards == [{"card_pos": 1, "offer_id": "7", "title": "DataEngineer", "company": "Example s.r.o.",
                      "location": "Bratislava", "salary_text": "2 500 EUR/mesiac", "posted_relative": "dnes",
                      "href": "/o/7?search_id=x"}]


def test_rendered_cards_round_trip(spark):
    # Made-up cards, including entities, a missing id, pay and employer, and a card without a link.
    cards = [
        {"title": "Dáta & BI <analytik>", "href": "/o/1?a=1&b=2", "company": "A & B s.r.o.", "location": "Košice",
         "pay": "1 500 EUR/mesiac", "age": "dnes", "id": "1"},
        {"title": "Tester", "href": "/o/2", "company": None, "location": "Remote", "pay": None, "age": "včera",
         "id": None},
        {"title": "No link", "href": None, "company": "C", "location": "X", "pay": None, "age": "dnes", "id": "3"},
        {"title": "", "href": "/o/4?x", "company": "D", "location": "Y", "pay": "7,50 EUR/hod.", "age": "dnes",
         "id": "4"},
    ]
    pages = spark.createDataFrame([(STAMP, 1, render(cards, True)), (STAMP, 2, render(cards[:1], False))],
                                  "_scraped_at timestamp, page_num int, html string")
    out = scrape.extract_listing_cards(pages).orderBy("page_num", "card_pos").collect()
    got = [(r.page_num, r.card_pos, r.offer_id, r.title, r.company, r.salary_text, r.href, r.has_next) for r in out]
    assert got == [
        (1, 1, "1", "Dáta & BI <analytik>", "A & B s.r.o.", "1 500 EUR/mesiac", "/o/1?a=1&b=2", True),
        (1, 2, None, "Tester", None, None, "/o/2", True),
        (1, 4, "4", "", "D", "7,50 EUR/hod.", "/o/4?x", True),
        (2, 1, "1", "Dáta & BI <analytik>", "A & B s.r.o.", "1 500 EUR/mesiac", "/o/1?a=1&b=2", False),
    ]
    urls = {r.href: r.url for r in scrape.canonical_listing_url(scrape.extract_listing_cards(pages), "https://jobs.example").collect()}
    assert urls == {"/o/1?a=1&b=2": "https://jobs.example/o/1", "/o/2": "https://jobs.example/o/2",
                    "/o/4?x": "https://jobs.example/o/4"}


def test_empty_href_has_no_url(spark):
    df = spark.createDataFrame([("",), ("/o/9",)], "href string")
    got = {r.href: r.url for r in scrape.canonical_listing_url(df, "https://b").collect()}
    assert got == {"": None, "/o/9": "https://b/o/9"}


def _card(i):
    return {"title": f"T{i}", "href": f"/o/{i}", "company": "C", "location": "L", "pay": None, "age": "dnes", "id": str(i)}


def test_page_chain(spark):
    s1, s2, s3, s4, s5 = (STAMP + datetime.timedelta(days=d) for d in range(5))
    rows = [
        # batch 1: pages 1-3, page 3 has no next link; page 4 is stored but never reached
        (s1, 1, render([_card(1)], True)), (s1, 2, render([_card(2)], True)), (s1, 3, render([_card(3)], False)),
        (s1, 4, render([_card(4)], True)),
        # batch 2: an empty page 2 stops the walk although page 3 exists; page 1 stored twice
        (s2, 1, render([_card(1)], True)), (s2, 1, render([_card(1)], True)), (s2, 2, render([], True)),
        (s2, 3, render([_card(3)], True)),
        # batch 3: page 2 missing
        (s3, 1, render([_card(1)], True)), (s3, 3, render([_card(3)], True)),
        # batch 4: every page has a next link; the cap stops at 2
        (s4, 1, render([_card(1)], True)), (s4, 2, render([_card(2)], True)), (s4, 3, render([_card(3)], True)),
        # batch 5: starts at page 2
        (s5, 2, render([_card(2)], True)),
    ]
    pages = spark.createDataFrame(rows, "_scraped_at timestamp, page_num int, html string")
    kept = sorted((r._scraped_at.day, r.page_num, r.n_cards, r.has_next)
                  for r in scrape.trim_page_chain(pages, max_pages=2).collect())
    d = lambda s: s.astimezone(datetime.timezone.utc).day
    assert kept == [(d(s1), 1, 1, True), (d(s1), 2, 1, True), (d(s2), 1, 1, True), (d(s3), 1, 1, True),
                    (d(s4), 1, 1, True), (d(s4), 2, 1, True)]
    kept3 = {(r._scraped_at.day, r.page_num) for r in scrape.trim_page_chain(pages, max_pages=10).collect()}
    assert (d(s1), 3) in kept3 and (d(s1), 4) not in kept3


def test_contact_names():
    # Made-up recruiter names.
    assert contact_name("<p>Kontaktná osoba: <b>Test Person</b> Tel.: 000</p>") == "Test Person"
    assert contact_name("<p>Kontaktna osoba:<br>\nJana Nová\nE-mail: x@example.com</p>") == "Jana Nová"
    assert contact_name("<p>Kontaktná   osoba :  Peter   Reagovať</p>") == "Peter"
    # The optional white space gives back one character, so a one-letter name still matches.
    assert contact_name("<p>Kontaktná osoba: A</p>") == "A"
    assert contact_name("<p>Kontaktná osoba:A</p>") is None
    assert contact_name("<p>Životopis pošlite cez formulár.</p>") is None


def test_contacts_join_never_multiplies(spark):
    details = spark.createDataFrame(
        [(STAMP, "u1", "<p>Kontaktná osoba: <b>Zed Z</b> Tel.: 1</p>"),
         (STAMP, "u1", "<p>Kontaktná osoba: <b>Ann A</b> Tel.: 1</p>"),
         (STAMP, "u2", "<p>nothing</p>")],
        "_scraped_at timestamp, url string, html string")
    contacts = scrape.extract_contact_names(details)
    assert sorted((r.url, r.contact_name) for r in contacts.collect()) == [("u1", "Ann A"), ("u2", None)]
    cards = spark.createDataFrame([(STAMP, "u1"), (STAMP, "u3"), (STAMP, None)], "_scraped_at timestamp, url string")
    out = scrape.attach_contacts(cards, contacts).collect()
    assert sorted((r.url or "", r.contact_name or "") for r in out) == [("", ""), ("u1", "Ann A"), ("u3", "")]


def test_parser_survives_tag_soup():
    import random

    rnd = random.Random(1)
    # Made-up fragments of broken markup.
    pieces = ['<li class="list-row">', '</li>', '<h2>', '</h2>', '<a href="/o/1?x=&amp;y">', '</a>',
              '<span class="title">', '<span class="employer">', '<span class="label label-bordered green">',
              '<span class="info">', '<strong>', '</strong>', '</span>', '<a class="star" data-offer-id="9">', '<br>',
              '<b>', '</b>', 'text', ' &amp; ', '&nbsp;', '<ul class="pagination">', '<li class="active">', '<li>',
              '</ul>', '<p>', '<!-- c -->', '<script>x<y</script>', '<', '>', '"', '<a/>', '\n', 'Kontaktná osoba: ',
              '&bogus;', '<![CDATA[x]]>']
    for _ in range(2000):
        html = "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 60)))
        cards, _ = parse_result_page(html)
        assert all(c["title"] is not None and c["href"] is not None for c in cards)
        contact_name(html)


def test_a_bare_angle_bracket_stays_inside_its_text():
    card = {"title": "Analytik, prax < 3 roky", "href": "/o/1?q=1", "company": "C", "location": "L", "pay": None, "age": "dnes", "id": "1"}
    cards, _ = parse_result_page(render([card], False))
    assert cards[0]["title"] == "Analytik, prax < 3 roky"


def test_large_batches_are_parsed_a_few_pages_at_a_time():
    n = 3 * PAGES_AT_ONCE + 1
    pages = {"_scraped_at": [STAMP] * n, "page_num": list(range(n)), "page_hash": list(range(n)), "url": ["/o/7"] * n, "html": [EXAMPLE] * n}
    for parse in (parse_result_batches, parse_detail_batches):
        parsed = list(parse([pa.RecordBatch.from_pydict(pages)]))
        assert max(batch.num_rows for batch in parsed) <= PAGES_AT_ONCE
        assert sum(batch.num_rows for batch in parsed) == n

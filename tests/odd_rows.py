"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the intentionally malformed text and markup.
Values are sampled from short lists with a fixed seed, so duplicate keys and ties are common.
"""

import csv
import io
import random
from datetime import datetime, timedelta, timezone

from shelfline.schemas import EXPORT, EXPORT_HEADERS, PRODUCT
from tests.support import may_date

NBSP = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NAN, INFINITY = float("nan"), float("inf")
MIDNIGHT = datetime(2026, 5, 6, tzinfo=timezone.utc)

ISBNS = [
    None,
    "",
    " ",
    "0000000000",
    "0-00-000000-0",
    "0306406152",
    "0-306-40615-2",
    "306406152",
    "9780306406157",
    "9780306406158",
    "9770306406157",
    "080442957x",
    "080442957X",
    "0306406153",
    "0306406160",
    "0306406179\n",
    "٠٣٠٦٤٠٦١٥٢",
    "007",
    "7",
    "9791090636071",
]
TITLES = [
    None,
    "",
    "...",
    "Salt Road",
    "salt road!",
    "SALT  ROAD",
    "Salt Roads",
    " Salt Road II ",
    'The "Last", Tide',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\rend",
    "#hash",
    "N/A",
    "\\N",
    "Café",
    "CafÃ©",
    "Â£5",
    "Ã",
    "霧灯書",
    "📘 blue",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "ab",
]
AUTHORS = [None, "", "Ada Quill", "ada quill", "Quill, Ada", "Bo Reed", "?", "Ψυχή"]
YEARS = [
    None,
    "",
    " ",
    "0",
    "-0",
    "-5",
    "1",
    "1999",
    " 1999 ",
    f"{NBSP}2001\t",
    "+2001",
    "2027",
    "2028",
    "01987",
    "2000.0",
    "1e3",
    "2_000",
    "٢٠٠٠",
    "9" * 30,
    "0" * 30 + "7",
    "1999\nx",
]
PUBLISHERS = [
    None,
    "",
    "Unknown",
    "N/A",
    "NA",
    "007",
    "7",
    "...",
    "x .",
    "A/B",
    "A|?B",
    f"{NBSP}A_B.",
    "Pine Press",
    "Pine Press",
    "Pine Press",
    "pine press",
    "Pine  Press ",
    "Éditions",
    "50%=½",
]
LINKS = [None, "", "http://covers.example/a.jpg", "http://covers.example/b.jpg"]
COUNTRIES = [None, "", "Unknown", "FR", "NA", "GB"]
LANGUAGES = [None, "", "EN", "FR"]
AMOUNTS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    -3.0,
    2.0,
    10.0,
    12.0,
    12.004,
    12.5,
    1250.0,
]
COUNTS = [None, -2, 0, 0, 1, 5, 9, 2**40]
STOCK_LABELS = [
    None,
    "",
    "In stock",
    "In stock (3 available)",
    " In stock",
    "out of stock",
]
CATEGORIES = [
    None,
    "",
    "Unknown",
    "Crime",
    "Crime.",
    "A/B",
    "A|B",
    "007",
    "7",
    "x .",
    "é=%2F",
]

HREFS = [
    "item-{n}.html",
    "./item-{n}.html",
    "../shop/item-{n}.html",
    "/shop/item-{n}.html",
    "../../../shop/item-{n}.html",
    "//a.example/shop/item-{n}.html",
    "item-{n}.html#top",
    "https://b.example/shop/item-{n}.html",
    "?page={n}&amp;x=1",
    "",
    "#top",
    "mailto:a@b.example",
]
CARDS = [
    '<article class="product_pod"><h3><a href="{href}" title=" T &amp; {n}&nbsp;">t</a></h3>'
    '<p class="price_color">{price}</p><p class="instock availability">\n In <b>stock</b> </p>'
    '<p class="star-rating {rating}"></p></article>',
    "<li><ARTICLE CLASS='new product_pod'><P class='star-rating {rating}'/><H3><span>"
    "<A TITLE='' HREF='{href}'></A></H3><p class='price_color'><sup>&pound;</sup>{price}</p>"
    "<p class='availability instock'>In stock ({n}&nbsp;available)<br></ARTICLE>",
    '<article class="product_pod"><h3><a title="No link">t</a></h3><p class="price_color">1</p>'
    '<p class="instock availability"></p><p class="star-rating"></p></article>',
    '<article class="product_pod"><a href="{href}" title="Outside the heading"></a></article>',
    '<article class="product_pod"><h3><a href="{href}">No title</a></h3></article>',
    '<!-- <article class="product_pod"></article> --><article class="product_pod_x"></article>',
    '<script>let a = \'<article class="product_pod"><a href="no.html">\';</script></b></div>',
]
DETAILS = [
    '<ul class="breadcrumb"><li><a href="/">Home</a><li><a href="{href}"> Crime <i> </i></a></ul>',
    '<ul class="breadcrumb"><li><a></a></li><li>Unlinked</li></ul>',
    '<div><div id="product_description"><p>Inner</p></div><div><p>Nested</p></div>'
    "<p> a <b>b</b> 1 < 2 <!-- c --> &lt;d&gt; </p><p>Second</p></div>",
    '<div><p>Before</p><hr id="product_description"></div><p>Not a sibling</p>',
    '<a href="http://[broken/x">x</a><a name="end"></a><a href="https://c.example/unfetched">y</a>',
]
ATTRIBUTE_ROWS = [
    "<tr><th>UPC</th><td>u{n}</td></tr>",
    "<tr><th>upc</th><td>low</td></tr>",
    "<tr><th> UPC </th><td></td><td>second</td></tr>",
    "<tr><td>Book</td><th>Product Type</tr>",
    "<tr><th>Tax</th><td>{price}</td></tr>",
    "<tr><th>Price (excl. tax)</th><td>£1,5</td></tr>",
    "<tr><th>Price (incl. tax)</th><td>£<b>2</b>.50</td></tr>",
    "<tr><th>Number of reviews</th><td>{reviews}</td></tr>",
    "<tr><th>Availability</th><td>{stock}</td></tr>",
]
JSON_VALUES = [
    "null",
    "true",
    "[1]",
    '{"title": "inner", "title": 2}',
    "3",
    "-0",
    "3.0",
    "-2.6",
    "1e3",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808.9",
    "1E400",
    "1e-400",
    '""',
    '"3"',
    '" 7.9 "',
    '"\\t7"',
    '"5d"',
    '"1,200"',
    '"+.5e1"',
    '"0.99999999999999999999"',
    '"2026-05-01"',
    '"2026-02-30"',
    '"2026-5-1"',
    '"0000-01-01"',
    '"a\\"b\\n"',
    '"0e999999999999"',
]
MALFORMED_JSON_LINES = [
    "",
    " ",
    "[]",
    "null",
    "7",
    "busy",
    '{"title": "cut',
    '{"title": "a"} x',
    "{}{}",
    "{'title': 'a'}",
    '{"tax_gbp": NaN}',
    '{"num_reviews": 07}',
    '{"title": "a",}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_publisher() -> dict:
        return {
            "publisher": choice(PUBLISHERS),
            "publisher_country": choice(COUNTRIES),
            "language": choice(LANGUAGES),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 5)

    unchanged_books = [
        _generate_book(rng) | {"isbn": f"steady-{n}", "book_title": f"Steady {n}"}
        for n in range(6)
    ]
    ingestion_dates = [may_date(1), may_date(2), may_date(4), may_date(5), may_date(6)]
    return {
        "source_books": add_duplicates(
            [_generate_book(rng) for _ in range(25)] + unchanged_books[:4]
        ),
        "books_metadata": add_duplicates(
            [
                {"isbn": choice(ISBNS), "publisher": choice(PUBLISHERS)}
                for _ in range(30)
            ]
        ),
        "publisher_metadata": add_duplicates([generate_publisher() for _ in range(15)]),
        "bronze_books": add_duplicates(
            [
                _generate_book(rng) | {"ingestion_date": choice(ingestion_dates)}
                for _ in range(70)
            ]
            + [
                book | {"ingestion_date": d}
                for book in unchanged_books
                for d in rng.sample(ingestion_dates, 3)
            ]
        ),
        "bronze_lookup": add_duplicates(
            [
                {
                    "isbn": choice(ISBNS),
                    **generate_publisher(),
                    "ingestion_date": may_date(choice([2, 3, 5, 7])),
                }
                for _ in range(60)
            ]
        ),
        "bronze_web": add_duplicates([_generate_product(rng) for _ in range(250)]),
        "catalog_sites": _generate_sites(rng),
        "web_pages": _pages(rng),
        "http_responses": [
            _generate_response(rng, response_id) for response_id in range(150)
        ],
        "archive_csv_files": [
            _generate_csv_file(rng, file_index) for file_index in range(40)
        ],
        "archive_web_lines": [
            _generate_json_line(rng, line_id) for line_id in range(300)
        ],
    }


def _generate_book(rng: random.Random) -> dict:
    choices = [ISBNS, TITLES, AUTHORS, YEARS, PUBLISHERS, LINKS, LINKS, LINKS]
    return dict(zip(EXPORT.names, map(rng.choice, choices)))


def _generate_product(rng: random.Random) -> dict:
    product_id = rng.randrange(24)
    choices = {
        "title": TITLES,
        "rating": [None, "", "Unknown", "One", "Five", "Five", "five"],
        "availability": [*STOCK_LABELS, *["Out of stock (0 available)"] * 5],
        "availability_count": COUNTS,
        "category": [*CATEGORIES, "__HIVE_DEFAULT_PARTITION__", "long%" * 50],
        "upc": [
            None,
            "",
            f"{product_id // 2}c",
            f"{product_id // 2}c",
            f"{product_id // 3}d" * (product_id < 12),
        ],
        "product_type": [None, "", "Unknown", "Paperback", "Audio"],
        "num_reviews": COUNTS,
        "description": TITLES,
        "product_page_url": [None, "", *[f"https://shop.example/{product_id}"] * 12],
        "source_page": LINKS,
        "ingestion_date": [
            may_date(1),
            may_date(2),
            may_date(3),
            may_date(5),
            may_date(6),
        ],
    }
    return {name: rng.choice(choices.get(name, AMOUNTS)) for name in PRODUCT.names}


def _generate_sites(rng: random.Random) -> list[dict]:
    urls = [
        f"https://{host}.example/shop/page-{n}.html"
        for host in "abd"
        for n in (1, 1, 1, 2, 5)
    ]
    urls += [
        "https://a.example/shop/item-1.html",
        "https://page-1.html/page-1.html",
        "no-scheme",
    ]
    return [
        {
            "site_id": site_id,
            "base_url": url,
            "max_pages": rng.choice([None, -1, 0, 1, 4, 9]),
        }
        for site_id, url in enumerate(urls)
    ]


def _pages(rng: random.Random) -> list[dict]:
    def render_template(template: str) -> str:
        product_id = rng.randrange(14)
        return template.format(
            n=product_id,
            href=rng.choice(HREFS).format(n=product_id),
            price=rng.choice(
                ["£5.25", "Â£7", "12,50", "-5", ".5", "3.", "£5.25", "1.2.3", "N/A"]
            ),
            rating=rng.choice(["Three", "three", "Five One", ""]),
            reviews=rng.choice(["7", "+7", "-1", "007", "7", "3.0", "9" * 20]),
            stock=rng.choice(
                [
                    "",
                    "In (2 Available)",
                    "(1 available) (2 available)",
                    "(3\tavailable)",
                ]
            ),
        )

    def generate_listing_page() -> str:
        cards = rng.choices(CARDS, weights=[6, 4, 1, 1, 1, 1, 1], k=rng.randrange(7))
        next_link_attr = rng.choice(
            [*[f'href="page-{rng.randint(1, 9)}.html"'] * 8, 'href=""', "name=x"]
        )
        return (
            "".join(map(render_template, cards))
            + f'<ul><li class="next"><a {next_link_attr}>on</a></ul>'
        )

    def generate_product_page() -> str:
        rows = rng.sample(ATTRIBUTE_ROWS, 4) + ["<tr><th>Lonely</th></tr>"] * (
            rng.random() < 0.1
        )
        classes = rng.choice(["table table-striped", "table-striped x table", "table"])
        table_end = rng.choice(["</table>", "", "<tr><th>Cut</th><td>off"])
        parts = [
            *rng.sample(DETAILS, 2),
            f'<table class="{classes}">',
            *rows,
            table_end,
        ]
        return "".join(map(render_template, parts))

    pages = {"no-scheme": "plain text"}
    for host in "ab":
        pages |= {
            f"https://{host}.example/shop/page-{n}.html": generate_listing_page()
            for n in range(1, 9)
        }
        pages |= {
            f"https://{host}.example/shop/item-{n}.html": generate_product_page()
            for n in range(12)
        }
    return [
        {
            "url": url,
            "fetched_at": MIDNIGHT
            + timedelta(minutes=rng.choice([0, 30, 60, 60.001, 120])),
            "status": rng.choice([*[200] * 12, 404, 301]),
            "html": None if rng.random() < 0.06 else html,
        }
        for url, html in pages.items()
    ]


def _generate_response(rng: random.Random, response_id: int) -> dict:
    content_types = [
        None,
        "text/html",
        "text/html; charset=UTF-8",
        'text/html;Charset="iso-8859-1"',
        "text/html; charset=windows-1251; x=y",
        "text/html; charset=nonsense",
        "a/b; charset=hex",
    ]
    bodies = [
        None,
        b"",
        "£é".encode(),
        b"\xa3\xe9",
        b"\xed\xa0\x80",
        b"a\xf0\x9f\x93",
        b"\xc0\xaf",
    ]
    return {
        "response_id": response_id,
        "url": rng.choice(
            [f"https://h{response_id % 3}.example/{rng.randrange(20)}"] * 9
            + ["no-scheme"]
        ),
        "requested_at": MIDNIGHT
        + timedelta(minutes=rng.choice([-10, -0.001, 0, 9.999, 10, 25])),
        "elapsed_ms": rng.choice([0, 50, 50, 20_000, 20_001]),
        "status": rng.choice([None, 200, 200, 200, 304, 399, 400, 599, 600]),
        "content_type": rng.choice(content_types),
        "body": rng.choice(bodies),
    }


def _generate_csv_file(rng: random.Random, file_index: int) -> dict:
    expected_header = list(EXPORT_HEADERS)
    header = rng.choice(
        [
            expected_header,
            rng.sample(expected_header, 8),
            rng.sample([*expected_header, "Shelf-Mark", "isbn", "a,b"], 3),
        ]
    )
    line_ending = rng.choice(["\n", "\r\n"])
    records = [header]
    for _ in range(rng.randrange(6)):
        book = _generate_book(rng)
        fields = [book.get(EXPORT_HEADERS.get(name), "other") for name in header]
        records.append(
            rng.choice([fields, fields, fields, fields[:1], [*fields, ""], []])
        )
    lines = []
    for record in records if file_index else []:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    prefix = rng.choice(["", "", BYTE_ORDER_MARK, BYTE_ORDER_MARK + line_ending])
    return {
        "file_name": f"books_{file_index}.csv",
        "ingestion_date": may_date(rng.choice([1, 5, 9])),
        "content": prefix + line_ending.join(lines) + rng.choice(["", line_ending]),
    }


def _generate_json_line(rng: random.Random, line_id: int) -> dict:
    file_index = rng.randrange(4)
    candidate_keys = [*PRODUCT.names[: 1 + 5 * file_index], "Title", "extra"]
    keys = rng.choices(candidate_keys, k=rng.randrange(14))
    members = ", ".join(f'"{key}": {rng.choice(JSON_VALUES)}' for key in keys)
    text = (
        rng.choice(MALFORMED_JSON_LINES) if rng.random() < 0.15 else f" {{{members}}}\r"
    )
    return {
        "line_id": line_id,
        "file_name": f"web_{may_date(file_index + 1)}.jsonl",
        "line_text": text,
    }

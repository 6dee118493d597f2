"""Synthetic categories, pages and items for tests, many of them deliberately malformed."""

import json
from datetime import datetime, timedelta

from sparklane.operators.listing.items import REQUIRED_VALUES

START = datetime(2024, 4, 1, 12)
CATEGORY_LINES = [
    "1\ta\tb\tc\td",
    "\t 2\ta\tb\t茶 */~\t&+%_.-\textra \x0b",
    "3\ta\tb\tc\td",
    "4\ta\t\tc\tnever fetched\r",
    "5\ta\tb\tc\t",
    "6\ta\tb\tc\talways fails",
    "",
]


def item(nid="g1", store="s1", price="9.90", credit=5, without=None, **overrides):
    card = {
        "isTmall": store == "s1",
        "sellerCredit": credit,
        "description": [480, 1],
        "service": [7],
        "delivery": [8],
    }
    record = {
        "nid": nid,
        "raw_title": f"title {nid}",
        "user_id": store,
        "nick": f"name {store}",
        "item_loc": "city",
        "shopLink": "//store",
        "detail_url": f"//goods/{nid}",
        "view_price": price,
        "view_fee": "0",
        "shopcard": card,
    }
    for name, value in overrides.items():
        (card if name in card else record)[name] = value
    (card if without in card else record).pop(without, None)
    return record


def make_payload(*items):
    return json.dumps(
        {"mods": {"itemlist": {"data": {"auctions": items}}}}, ensure_ascii=False
    )


def html(payload):
    return f"<html>\n    g_page_config = {payload};\n</html>"


def page(page_id, text, day=0, class_two="b", class_four="d", page_no=0):
    return (
        page_id,
        "a",
        class_two,
        "c",
        class_four,
        page_no,
        START + timedelta(days=day),
        text,
    )


def make_page_rows():
    prices = [
        "1",
        "0.00",
        "1.5",
        "1.234",
        ".5",
        "5.",
        "-1",
        "1e3",
        " 1",
        "12345678901",
        "9999999999.99",
        "",
        "１",
    ]
    titles = [
        "a|b||c",
        'quote " and \\',
        "line\u2028separator 🍵",
        "two\nlines",
        "",
        "return\rinside",
    ]
    parseable_payloads = [
        make_payload(),
        make_payload(
            *(item(f"p{i}", f"s{i}", price) for i, price in enumerate(prices))
        ),
        make_payload(*(item("t", raw_title=title, nick=title) for title in titles)),
        make_payload(item(), item(), None, item("after null")),
        make_payload(
            item(service=[]),
            item(description=[None, 1]),
            item(nick=None),
            item(without="shopcard"),
        ),
        *(
            make_payload(item(), item("bad", without=name), item("g2", "s2"))
            for name in REQUIRED_VALUES
        ),
    ]
    invalid_pages = [
        None,
        "<html>sign in</html>",
        html(make_payload(item())).replace("    g_page", "   g_page"),
        html(make_payload(item())).replace("\n    g_page", "     g_page"),
        html(make_payload(item())[:-9]) + "\n" + html(make_payload(item())),
        html('{"mods": {"itemlist": {"data": {"auctions": {}}}}}'),
        html(make_payload(item()).replace("mods", "Mods")),
    ]
    history = [
        (1, "9.90", 5),
        (2, "0", 6),
        (2, "7.00", 6),
        (3, "free", 6),
        (6, "0", 5),
        (7, "3", 5),
        (4, "7", 6),
    ]
    return [
        *(page(i, html(payload)) for i, payload in enumerate(parseable_payloads)),
        *(
            page(100 + i, text, i % 2, class_four="always fails")
            for i, text in enumerate(invalid_pages)
        ),
        *(
            page(
                200 + i,
                html(make_payload(item("g1", "s1", price, credit))),
                day,
                f"b{day % 2}",
                page_no=1,
            )
            for i, (day, price, credit) in enumerate(history)
        ),
        page(300, None, day=9),
    ]
